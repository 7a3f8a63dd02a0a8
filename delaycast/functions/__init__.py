"""Column expressions of the delay workflow: JVM-side, inside codegen."""

from delaycast.functions.scalars import (
    bucket,
    int_token,
    int_token_ok,
    route_key,
    strip_one_cr,
    text_token,
    total_departure_delay,
    weekday_flag,
)

__all__ = [
    "bucket",
    "int_token",
    "int_token_ok",
    "route_key",
    "strip_one_cr",
    "text_token",
    "total_departure_delay",
    "weekday_flag",
]
