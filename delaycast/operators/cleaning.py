"""Cleaning operators: column drops, row filters, imputation and profiles.

Each takes and returns a DataFrame; filters and projections are declared so
Catalyst pushes them into the parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions import route_key, total_departure_delay
from delaycast.layout import (
    CANCELLATION_COLUMNS,
    FORBIDDEN_COLUMNS,
    IDENTIFIER_COLUMNS,
    KEYS,
    LAYOUT_NAMES,
)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; names the table lacks are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def drop_forbidden(df: DataFrame, names: Sequence[str] = FORBIDDEN_COLUMNS) -> DataFrame:
    """Drop the year and every column only known after take-off."""
    return drop_columns(df, names)


def drop_identifiers(df: DataFrame, names: Sequence[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop the aircraft and flight-number identifiers."""
    return drop_columns(df, names)


def keep_operated(df: DataFrame, flag: str = "Cancelled") -> DataFrame:
    """Keep rows whose cancellation flag is 0 (NULL fails), then drop the
    cancellation columns."""
    return drop_columns(df.where(F.col(flag) == 0), CANCELLATION_COLUMNS)


def impute_constant(df: DataFrame, column: str = "TaxiOut", value: int | float = 0) -> DataFrame:
    """Replace NULL (and NaN in floating columns) in one column by a constant."""
    return df.fillna(value, subset=[column])


def add_route_and_total_delay(df: DataFrame) -> DataFrame:
    """Append ``Route`` (origin then destination) and ``TotalDepDelay``."""
    return df.withColumns(
        {"Route": route_key("Origin", "Dest"), "TotalDepDelay": total_departure_delay()}
    )


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with NULL, or NaN in floating columns, in any listed column."""
    cond = None
    types = dict(df.dtypes)
    for c in columns:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.where(cond)


def move_to_end(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reorder columns so the named ones come last, in the given order."""
    rest = [c for c in df.columns if c not in names]
    return df.select(*rest, *[n for n in names if n in df.columns])


def clean_flights(
    history: DataFrame, keys: Sequence[str] = KEYS, optional: Sequence[str] = ()
) -> DataFrame:
    """The cleaned flights of a history table.

    Forbidden and identifier columns go first, then cancelled flights and the
    cancellation columns; a missing taxi-out becomes 0; route and total
    departure delay are added; last, rows missing any remaining column of the
    flight layout are dropped.  Columns dropped earlier cost no rows, nor do
    columns that aren't part of the layout.  Repeated rows stay repeated.  Key
    columns are carried at the end and never filtered on; ``optional`` columns
    (such as a label of flights still to be scored) may stay NULL.
    """
    df = drop_identifiers(drop_forbidden(history))
    df = keep_operated(df)
    df = impute_constant(df, "TaxiOut", 0)
    df = add_route_and_total_delay(df)
    df = move_to_end(df, list(keys))
    required = [c for c in df.columns if c in LAYOUT_NAMES and c not in keys and c not in optional]
    return complete_cases(df, required)


def keep_non_text(df: DataFrame, carry: Sequence[str] = ("source_file",)) -> DataFrame:
    """Keep every column whose type is not string, in order, plus carried keys."""
    numeric = [name for name, kind in df.dtypes if kind != "string"]
    return df.select(*numeric, *[c for c in carry if c not in numeric])


def stage_counts(history: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows before cleaning, after the cancellation filter and after the
    completeness filter, from one scan: ``(stage, flights)``."""
    operated = F.coalesce(F.col("Cancelled") == 0, F.lit(False))
    complete = F.coalesce(complete_condition(history, keys), F.lit(False))
    wide = history.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(operated).alias("operated"),
        F.count_if(complete).alias("complete"),
    )
    return wide.selectExpr(
        "stack(3, 'input', input, 'operated', operated, 'complete', complete) as (stage, flights)"
    )


def complete_condition(history: DataFrame, keys: Sequence[str] = KEYS, optional: Sequence[str] = ()):
    """The row condition of ``clean_flights`` as one boolean expression."""
    dropped = set(optional) | set(FORBIDDEN_COLUMNS) | set(IDENTIFIER_COLUMNS) | set(CANCELLATION_COLUMNS)
    cond = F.col("Cancelled") == 0
    for c in history.columns:
        if c not in LAYOUT_NAMES or c in dropped or c in keys or c == "TaxiOut":
            continue
        cond = cond & F.col(c).isNotNull()
    return cond


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: position, rows that are NULL and rows holding the text NA.

    One scan computes every count; the wide row is then unpivoted.
    """
    aggs = []
    for i, (name, kind) in enumerate(df.dtypes):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n{i}"))
        if kind == "string":
            aggs.append(F.count_if(F.col(name) == "NA").alias(f"t{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"t{i}"))
    wide = df.agg(*aggs)
    entries = ", ".join(
        f"'{name}', {i + 1}, n{i}, t{i}" for i, (name, _) in enumerate(df.dtypes)
    )
    return wide.selectExpr(
        f"stack({len(df.columns)}, {entries}) as (column_name, position, null_rows, na_text_rows)"
    ).select(
        "column_name",
        F.col("position").cast("int"),
        F.col("null_rows").cast("bigint"),
        F.col("na_text_rows").cast("bigint"),
    )


def repeated_rows(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows that occur at least twice, identified by their keys, with counts.

    Rows are the same only when they agree in every column (NULL agrees with
    NULL).  Instead of shuffling whole rows, the shuffle carries the keys and
    a 64-bit hash of every value and every NULL flag; partial aggregation
    runs before the shuffle.
    """
    cols = df.columns
    row_hash = F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    return (
        df.groupBy(*[F.col(k) for k in keys], row_hash.alias("_row"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*keys, "copies")
    )


def preview(df: DataFrame, order_by: Sequence[str] = KEYS, n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order: a distributed top-n, not a sort."""
    return df.orderBy(*order_by).limit(n)
