"""Scalar column functions.

All are built from ``pyspark.sql.functions`` so they stay in whole-stage
codegen; none calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_key(origin: str | Column = "Origin", dest: str | Column = "Dest") -> Column:
    """Directional route text: origin code followed by destination code.

    No separator is added, so different code pairs may give the same text.
    NULL when either side is NULL.
    """
    return F.concat(_col(origin), _col(dest))


def total_departure_delay(
    dep_delay: str | Column = "DepDelay", taxi_out: str | Column = "TaxiOut"
) -> Column:
    """Departure delay plus taxi-out minutes; a missing taxi-out counts as 0."""
    return _col(dep_delay) + F.coalesce(_col(taxi_out), F.lit(0))


def bucket(value: str | Column, edges: Sequence[float], name: str = "bucket") -> Column:
    """Bucket index of a value for ascending edges, as a double.

    Buckets are ``[low, high)`` except that the last one includes its upper
    edge.  A value outside the edges stops the query with an error naming
    the value; NULL stays NULL.
    """
    v = _col(value)
    edges = [float(e) for e in edges]
    if len(edges) < 2:
        raise ValueError("a bucketing needs at least two edges")
    out = F.when(v.isNull(), F.lit(None).cast("double"))
    out = out.when(
        (v < F.lit(edges[0])) | (v > F.lit(edges[-1])),
        F.raise_error(
            F.concat(
                F.lit(f"{name}: value "),
                v.cast("string"),
                F.lit(f" lies outside [{edges[0]:g}, {edges[-1]:g}]"),
            )
        ).cast("double"),
    )
    for i, high in enumerate(edges[1:-1]):
        out = out.when(v < F.lit(high), F.lit(float(i)))
    return out.otherwise(F.lit(float(len(edges) - 2)))


def weekday_flag(weekend: str | Column = "Weekend") -> Column:
    """1 for the first part of the week (Weekend = 0), otherwise 0."""
    return F.when(_col(weekend) == 0, F.lit(1)).otherwise(F.lit(0))


def strip_one_cr(line: str | Column) -> Column:
    """The text without one trailing carriage return, if it has one."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def int_token_ok(token: str | Column) -> Column:
    """True when a text field may fill an int column.

    Accepted: NULL, ``NA``, the empty text, or an optional minus followed by
    digits whose value fits in a 32-bit int.  Spaces, plus signs and other
    text are rejected.
    """
    t = _col(token)
    return (
        t.isNull()
        | t.isin("NA", "")
        | (t.rlike(r"^-?[0-9]+\z") & t.try_cast("int").isNotNull())
    )


def int_token(token: str | Column) -> Column:
    """The int value of a text field; NA, empty and invalid text give NULL."""
    t = _col(token)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("int"))


def text_token(token: str | Column) -> Column:
    """A text field as stored, with NA and the empty text read as NULL."""
    t = _col(token)
    return F.when(~t.isin("NA", ""), t)
