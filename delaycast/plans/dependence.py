"""How strongly any two flight columns depend on each other, texts and curved relations included."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.layout import DISTANCE_BUCKETS, KEYS
from delaycast.operators import cleaning
from delaycast.operators.joins import lookup_join
from delaycast.plans.store import new_run_dir, write_table
from delaycast.session import table_path
from delaycast.sources.history import read_history

# Flights whose pairs of classes are counted at a time.
ROWS_AT_ONCE = 1 << 20
# Up to this many possible pairs of classes are counted in a table of all, else by sorting.
LARGEST_TABLE = 1 << 22


def exact_cuts(df: DataFrame, columns: Sequence[str], buckets: int = DISTANCE_BUCKETS) -> dict[str, list[int]]:
    """Distinct exact quantiles of int columns: the lowest value with at least j/buckets of the rows at or below it.

    All columns share one pass; what is ordered afterwards are distinct values.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("at")
    counts = df.select(each).groupBy("at.column", "at.value").agg(F.count("*").alias("n"))
    column = Window.partitionBy("column")
    ranked = counts.withColumns({"upto": F.sum("n").over(column.orderBy("value")), "all": F.sum("n").over(column)})
    reached = [F.min(F.when(F.col("upto") * buckets >= F.col("all") * j, F.col("value"))) for j in range(1, buckets)]
    found = ranked.groupBy("column").agg(F.array_sort(F.array_distinct(F.array(*reached))).alias("cuts")).collect()
    return {r.column: r.cuts for r in found}


def cramers_v(squares: float, r: int, k: int, n: int) -> float | None:
    """Cramer's V, corrected for what chance alone gives.

    ``squares`` is the sum of p(a,b)^2 / (p(a) p(b)) over the pairs of ``r`` and
    ``k`` classes that occur among ``n`` rows.
    """
    if n < 2:
        return None
    least = min(x - 1 - (x - 1) ** 2 / (n - 1) for x in (r, k))
    if least < 1e-9:
        return None
    return (max(squares - 1 - (r - 1) * (k - 1) / (n - 1), 0.0) / least) ** 0.5


def _counted_pairs(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of classes occurs, one batch for each first column."""
    columns = [np.concatenate([p.column(c).to_numpy() for p in parts]) for c in range(parts[0].num_columns)]
    coded = [np.unique(c, return_inverse=True) for c in columns]
    for i, (first, a) in enumerate(coded[:-1]):
        found = []
        for j, (second, b) in enumerate(coded[i + 1 :], i + 1):
            both = a * len(second) + b
            if len(first) * len(second) <= LARGEST_TABLE:
                counts = np.bincount(both)
                pairs = np.flatnonzero(counts)
                counts = counts[pairs]
            else:
                pairs, counts = np.unique(both, return_counts=True)
            found.append((np.full(len(pairs), i), np.full(len(pairs), j), first[pairs // len(second)], second[pairs % len(second)], counts))
        i_, j_, a_, b_, n = (np.concatenate(x) for x in zip(*found))
        yield pa.record_batch([i_.astype(np.int32), j_.astype(np.int32), a_, b_, n.astype(np.int64)], ["i", "j", "a", "b", "n"])


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield from _counted_pairs(waiting)
            waiting, rows = [], 0
    if waiting:
        yield from _counted_pairs(waiting)


def dependence(df: DataFrame, out_dir: str) -> DataFrame:
    """One row per pair of columns: ``col_a``, ``col_b`` and ``dependence`` from 0 to 1.

    Texts are classes as they are; numbers are classed by their deciles.  Pairs
    of classes are counted before they are shuffled, so hot values do no harm.
    """
    texts = [c for c, kind in df.dtypes if kind == "string"]
    cuts = exact_cuts(df, [c for c in df.columns if c not in texts])

    def classed(c: str):
        if c in texts:
            return F.xxhash64(c).alias(c)
        return sum((F.when(F.col(c) >= cut, 1).otherwise(0) for cut in cuts.get(c, [])), F.lit(0)).cast("long").alias(c)

    classes = df.select(*[classed(c) for c in df.columns])
    pairs = list(combinations(range(len(df.columns)), 2))
    names = df.columns
    counted = classes.mapInArrow(_pair_counts, "i int, j int, a long, b long, n long")
    joint = counted.groupBy("i", "j", "a", "b").agg(F.sum("n").alias("n"))
    joint = write_table(joint, f"{out_dir}/pairs_of_classes")
    # Each column's own counts follow from its pairs with the first other column.
    own = [joint.where((F.col("i") == 0)).groupBy(F.col("j").alias("column"), F.col("b").alias("value")).agg(F.sum("n").alias("total"))]
    own.append(joint.where("i = 0 AND j = 1").groupBy(F.col("i").alias("column"), F.col("a").alias("value")).agg(F.sum("n").alias("total")))
    single = write_table(own[0].unionByName(own[1]), f"{out_dir}/classes")
    sizes = {r.column: (r.classes, r.n) for r in single.groupBy("column").agg(F.count("*").alias("classes"), F.sum("total").alias("n")).collect()}
    for side, value in (("i", "a"), ("j", "b")):
        totals = single.select(F.col("column").alias(side), F.col("value").alias(value), F.col("total").alias(f"n_{value}"))
        joint = lookup_join(joint, totals, [side, value])
    share = F.col("n").cast("double") * F.col("n") / F.col("n_a") / F.col("n_b")
    squares = {(r.i, r.j): r.squares for r in joint.groupBy("i", "j").agg(F.sum(share).alias("squares")).collect()}
    rows = [
        (names[i], names[j], cramers_v(squares[i, j], sizes[i][0], sizes[j][0], sizes[i][1]) if squares else None)
        for i, j in pairs
    ]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, dependence double")


def column_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependence between any two columns of the cleaned flights."""
    flights = cleaning.clean_flights(read_history(spark, table_path(data_dir, "ontime_rows"))).drop(*KEYS)
    return dependence(flights, new_run_dir(spark, data_dir, "dependence"))
