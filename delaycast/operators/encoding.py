"""Category and number encoders: frequency indexes, fixed and quantile buckets.

Fitted state is a small table (indexes) or a short list (cut points); both
are computed by distributed aggregation and applied by a checked broadcast
or a column expression, never by collecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions import bucket
from delaycast.layout import (
    DEPARTURE_PERIOD_EDGES,
    DISTANCE_BUCKETS,
    PART_OF_WEEK_EDGES,
    QUANTILE_RELATIVE_ERROR,
    WEEK_OF_MONTH_EDGES,
)
from delaycast.operators.joins import lookup_join

# Distinct values per range partition when ranking a frequency table.
_VALUES_PER_PARTITION = 1_000_000


def value_counts(df: DataFrame, columns: Sequence[str], count_name: str = "flights") -> DataFrame:
    """``(column_name, value, count)`` for every non-NULL value of each column.

    One scan: each row is unpivoted into one entry per column and partially
    aggregated before the shuffle, so a hot value costs one row per task.
    """
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    ).alias("e")
    return (
        df.select(entries)
        .select("e.column_name", "e.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def rank_by_frequency(counts: DataFrame, count_name: str = "flights") -> DataFrame:
    """Add ``index``: 0 for the most frequent value of each column, ties by
    value in binary order.

    The ranking is global per column yet distributed: rows are range
    partitioned on (column, -count, value), numbered inside each partition,
    and shifted by the sizes of the partitions before them.  The offset table
    has one row per (column, partition), a bound known in advance.
    """
    counts = counts.checkpoint(eager=True)
    distinct_values = counts.count()
    parts = max(1, -(-distinct_values // _VALUES_PER_PARTITION))
    order = [F.col("column_name"), F.col(count_name).desc(), F.col("value")]
    ranged = counts.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part", "column_name").orderBy(F.col(count_name).desc(), "value")
    # Partitions are counted and numbered from one and the same range split.
    numbered = ranged.withColumn("_pos", F.row_number().over(local)).checkpoint(eager=True)
    sizes = numbered.groupBy("column_name", "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("column_name").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return (
        numbered.join(F.broadcast(offsets.select("column_name", "_part", "_offset")), ["column_name", "_part"])
        .withColumn("index", (F.col("_offset") + F.col("_pos") - 1).cast("double"))
        .select("column_name", "value", "index", count_name)
    )


def fit_frequency_index(
    df: DataFrame, columns: Sequence[str], count_name: str = "flights"
) -> DataFrame:
    """Fitted frequency indexes: ``(column_name, value, index, count)``.

    Values compare exactly (case, spaces and Unicode form matter); NULL gets
    no index.  The result is checkpointed so later joins read it once.
    """
    return rank_by_frequency(value_counts(df, columns, count_name), count_name).checkpoint(
        eager=True
    )


@dataclass
class FrequencyIndex:
    """A fitted frequency index over several columns, applied by join."""

    table: DataFrame
    count_name: str = "flights"
    _sizes: dict[str, int] | None = None

    def sizes(self) -> dict[str, int]:
        """Distinct fitted values per column (the spare index of that column).

        One small aggregate over the fitted table, computed once.
        """
        if self._sizes is None:
            rows = self.table.groupBy("column_name").count().collect()
            self._sizes = {r["column_name"]: int(r["count"]) for r in rows}
        return self._sizes

    def apply(
        self,
        df: DataFrame,
        columns: Sequence[str],
        suffix: str = "_index",
        unseen: str = "error",
    ) -> DataFrame:
        """Append ``<column><suffix>`` for each column.

        ``unseen='keep'`` gives values absent from the fit one spare index,
        the number of fitted values of that column; ``'error'`` stops the
        query on such a value.  NULL stays NULL either way.
        """
        sizes = self.sizes()
        out = df
        for c in columns:
            lookup = self.table.where(F.col("column_name") == c).select(
                F.col("value").alias(f"__v_{c}"), F.col("index").alias(c + suffix)
            )
            out = lookup_join(
                out.withColumn(f"__v_{c}", F.col(c).cast("string")),
                lookup,
                f"__v_{c}",
                "left",
                lookup_rows=sizes.get(c, 0),
            ).drop(f"__v_{c}")
            idx = F.col(c + suffix)
            if unseen == "keep":
                spare = F.lit(float(sizes.get(c, 0)))
                filled = F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(
                    F.coalesce(idx, spare)
                )
            else:
                filled = F.when(
                    F.col(c).isNotNull() & idx.isNull(),
                    F.raise_error(F.concat(F.lit(f"unseen value in {c}: "), F.col(c).cast("string"))).cast(
                        "double"
                    ),
                ).otherwise(idx)
            out = out.withColumn(c + suffix, filled)
        return out


def quantile_cuts(
    df: DataFrame,
    column: str,
    buckets: int = DISTANCE_BUCKETS,
    relative_error: float = QUANTILE_RELATIVE_ERROR,
) -> list[float]:
    """Distinct approximate cut points at ranks j/buckets, j = 1..buckets-1.

    One distributed aggregate (a mergeable quantile sketch per partition);
    only the ``buckets - 1`` cut values reach the driver.  Each cut's rank
    lies within ``relative_error * n`` of its target.  NULL and NaN are
    ignored.  Equal cuts merge, leaving fewer buckets.
    """
    probs = [j / buckets for j in range(1, buckets)]
    accuracy = max(1, int(round(1.0 / relative_error)))
    x = F.col(column).cast("double")
    row = (
        df.where(x.isNotNull() & ~F.isnan(x))
        .agg(F.percentile_approx(x, probs, accuracy).alias("cuts"))
        .first()
    )
    values = row["cuts"] if row is not None else None
    return sorted(set(float(v) for v in values)) if values else []


def code_by_cuts(value: str | Column, cuts: Sequence[float]) -> Column:
    """Number of cut points at or below the value, as a double.

    The outer buckets are unbounded; NULL stays NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    code = F.lit(0.0)
    for cut in cuts:
        code = code + F.when(v >= F.lit(float(cut)), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(code)


def departure_period(column: str = "CRSDepTime") -> Column:
    """Scheduled departure hhmm in six 4-hour periods, 0.0 to 5.0."""
    return bucket(column, DEPARTURE_PERIOD_EDGES, "DepTimePeriod")


def week_of_month(column: str = "DayofMonth") -> Column:
    """Day of month in four weeks: 1-6, 7-13, 14-20, 21-31."""
    return bucket(column, WEEK_OF_MONTH_EDGES, "MonthWeek")


def part_of_week(column: str = "DayOfWeek") -> Column:
    """Day of week in two parts: days 1-3 give 0.0, days 4-7 give 1.0."""
    return bucket(column, PART_OF_WEEK_EDGES, "Weekend")
