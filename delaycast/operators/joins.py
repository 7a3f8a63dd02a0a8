"""Joins of a large table to a keyed lookup table, safe against hot keys.

A lookup table (one row per key) is broadcast only after its row count has
been checked against a bound.  Beyond the bound the join shuffles, and the
large side is spread over salt buckets so that one key holding a third of all
rows still lands in many tasks; the lookup side is replicated per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
# Salt buckets used when the lookup table is too large to broadcast.
SALT_BUCKETS = 32


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    lookup_rows: int | None = None,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``lookup``, whose key columns ``on`` are unique.

    ``lookup`` should be cheap to count (aggregated and checkpointed);
    pass ``lookup_rows`` when the count is already known.  ``how`` is one
    of ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    n = lookup.count() if lookup_rows is None else lookup_rows
    if n <= broadcast_row_limit:
        return big.join(F.broadcast(lookup), keys, how)
    salt = "__salt"
    salted_big = big.withColumn(
        salt, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets))
    )
    salted_lookup = lookup.withColumn(
        salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>"))
    )
    return salted_big.join(salted_lookup, keys + [salt], how).drop(salt)
