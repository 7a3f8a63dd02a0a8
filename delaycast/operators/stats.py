"""Statistics as tables: correlation matrices and regression quality.

Every statistic is one distributed aggregate (partial then final); the
results come back as DataFrames, never as driver-side matrices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Count, means and population covariance of a set of columns."""

    n: float
    mean: np.ndarray
    cov: np.ndarray

    @property
    def d(self) -> int:
        return len(self.mean) - 1

    def combine(self, other: "Moments") -> "Moments":
        """Moments of the union of two disjoint row sets."""
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        cov = (self.n * self.cov + other.n * other.cov) / n + np.outer(delta, delta) * (
            self.n * other.n / (n * n)
        )
        return Moments(n, mean, cov)

    def of(self, places: Sequence[int]) -> "Moments":
        """Moments of some of the columns."""
        return Moments(self.n, self.mean[places], self.cov[np.ix_(places, places)])

    @staticmethod
    def empty(k: int) -> "Moments":
        return Moments(0.0, np.zeros(k), np.zeros((k, k)))


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moments, sums of squares and bounds of a task's complete rows: one row for each group."""
    found: dict[object, list] = {}
    with np.errstate(invalid="ignore"):  # an infinite value leaves its column without covariances
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            groups = batch.column(0).dictionary_encode(null_encoding="encode")
            complete, place = ~np.isnan(x).any(1), groups.indices.to_numpy()
            for k, group in enumerate(groups.dictionary.to_pylist()):
                rows = x[complete & (place == k)]
                if not len(rows):
                    continue
                mean = rows.mean(0)
                part = Moments(float(len(rows)), mean, (rows - mean).T @ (rows - mean) / len(rows))
                now = [part, (rows * rows).sum(0), rows.min(0), rows.max(0)]
                if group in found:
                    total, squares, low, high = found[group]
                    now = [total.combine(part), squares + now[1], np.minimum(low, now[2]), np.maximum(high, now[3])]
                found[group] = now
            kind = batch.schema.field(0).type
    if found:
        moments, squares, low, high = zip(*found.values())
        values = [[m.n for m in moments], [m.mean for m in moments], [m.cov.ravel() for m in moments], squares, low, high]
        yield pa.record_batch(
            [pa.array(list(found), kind), *(pa.array(list(v)) for v in values)], ["g", "n", "mean", "cov", "squares", "low", "high"]
        )


def _moments(df: DataFrame, exprs: Sequence[Column], group: Column) -> dict[object, list]:
    """Moments, sums of squares, least and greatest values of each group's rows without NULL or NaN.

    Each task sums up its rows in NumPy, so the work per row is the same for
    two columns and for twenty, and k x k numbers for each task and group
    reach the driver.
    """
    rows = df.select(group.alias("g"), *[e.cast("double").alias(f"v{i}") for i, e in enumerate(exprs)])
    arrays = "".join(f", {name} array<double>" for name in ("mean", "cov", "squares", "low", "high"))
    schema = f"g {rows.schema['g'].dataType.simpleString()}, n double{arrays}"
    found: dict[object, list] = {}
    with np.errstate(invalid="ignore"):
        for r in rows.mapInArrow(_task_moments, schema).collect():
            part = Moments(r["n"], np.array(r["mean"]), np.array(r["cov"]).reshape(len(exprs), len(exprs)))
            squares, low, high = (np.array(r[c]) for c in ("squares", "low", "high"))
            if r["g"] in found:
                total, s, a, b = found[r["g"]]
                part, squares, low, high = total.combine(part), s + squares, np.minimum(a, low), np.maximum(b, high)
            found[r["g"]] = [part, squares, low, high]
    return found


def grouped_moments(
    df: DataFrame, exprs: Sequence[Column], group: Column | None = None
) -> dict[object, Moments]:
    """Count, means and population covariance per group, in one pass.

    Rows with a NULL or NaN value are left out.  A variance below 1e-12 of the
    mean square counts as zero.
    """
    out: dict[object, Moments] = {}
    for g, (m, squares, _, _) in _moments(df, exprs, F.lit(0) if group is None else group).items():
        constant = np.diag(m.cov) <= 1e-12 * squares / m.n
        m.cov[constant, :] = m.cov[:, constant] = 0.0
        out[g] = m
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, long form.

    ``(col_a, col_b, corr)`` with ``len(columns)**2`` rows.  The diagonal is
    1.0; a pair with a constant column, or any pair over fewer than two
    rows, is NULL.  Rows with a NULL or NaN in any listed column are left
    out.  The rows are read once and never kept: each task sums them up,
    and only its d x d matrix reaches the driver.
    """
    cols = list(columns)
    nothing = [Moments.empty(len(cols)), None, np.zeros(len(cols)), np.zeros(len(cols))]
    total, _, low, high = _moments(df, [F.col(c) for c in cols], F.lit(0)).get(0, nothing)
    with np.errstate(invalid="ignore", divide="ignore"):
        varies = high > low
        deviation = np.sqrt(np.diag(total.cov))
        corr = total.cov / np.outer(deviation, deviation)
    np.fill_diagonal(corr, 1.0)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            known = varies[i] and varies[j] and not np.isnan(corr[i, j])
            rows.append((a, b, float(np.clip(corr[i, j], -1.0, 1.0)) if known else None))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def regression_quality(
    df: DataFrame,
    label: str | Column,
    prediction: str | Column,
    group_by: Sequence[str] = (),
    count_name: str = "flights",
) -> DataFrame:
    """R2 and RMSE of predictions, overall or per group.

    ``r2 = 1 - SSE/SST`` with SST about the mean label of the rows in the
    group (NULL when SST is 0); ``rmse = sqrt(SSE/n)``.  Rows with a NULL
    label or prediction are left out.
    """
    y = (F.col(label) if isinstance(label, str) else label).cast("double")
    p = (F.col(prediction) if isinstance(prediction, str) else prediction).cast("double")
    rows = df.select(*group_by, y.alias("_y"), p.alias("_p")).where(
        F.col("_y").isNotNull() & F.col("_p").isNotNull()
    )
    aggs = [
        F.count(F.lit(1)).alias(count_name),
        F.sum((F.col("_y") - F.col("_p")) * (F.col("_y") - F.col("_p"))).alias("_sse"),
        F.var_pop("_y").alias("_var"),
    ]
    grouped = rows.groupBy(*group_by).agg(*aggs) if group_by else rows.agg(*aggs)
    sst = F.col("_var") * F.col(count_name)
    return grouped.select(
        *group_by,
        F.col(count_name).cast("bigint").alias(count_name),
        F.when(sst > 0, 1.0 - F.col("_sse") / sst).alias("r2"),
        F.when(F.col(count_name) > 0, F.sqrt(F.col("_sse") / F.col(count_name))).alias("rmse"),
    )


def simple_regression(df: DataFrame, x: str, y: str, count_name: str = "flights") -> DataFrame:
    """Least-squares line of y on x with its quality, from one scan.

    Population moments give ``slope = cov/var(x)``; the fitted line's SSE is
    ``n var(y) (1 - r^2)``, so no second pass is needed.  Slope and every
    derived value are NULL when var(x) is 0.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    m = df.where(xd.isNotNull() & yd.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xd).alias("mx"),
        F.avg(yd).alias("my"),
        F.var_pop(xd).alias("vx"),
        F.var_pop(yd).alias("vy"),
        F.covar_pop(xd, yd).alias("cxy"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    sse = F.greatest(
        F.lit(0.0), F.col("n") * (F.col("vy") - F.col("cxy") * F.col("cxy") / F.col("vx"))
    )
    return m.select(
        F.col("n").cast("bigint").alias(count_name),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when((F.col("vx") > 0) & (F.col("vy") > 0), 1.0 - sse / (F.col("n") * F.col("vy"))).alias(
            "r2"
        ),
        F.when(F.col("vx") > 0, F.sqrt(sse / F.col("n"))).alias("rmse"),
    )


def ranked_values(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """The exact ``rank``-th smallest ``value`` of each ``part``.

    ``ranks`` has one row per part.  Values are counted in ever narrower
    intervals and only the one that holds the rank is looked into, so not even
    the largest part is sorted as a whole.  Best read ``values`` from storage.
    """
    wanted = ranks.select("part", "rank")
    inside = values.join(F.broadcast(wanted), "part")
    for width in (1.0, 1e-3, 1e-6):
        interval = F.floor(F.col("value") / width)
        upto = F.sum("n").over(Window.partitionBy("part").orderBy("interval"))
        counts = inside.groupBy("part", "rank", interval.alias("interval")).agg(F.count("*").alias("n")).withColumn("upto", upto)
        hit = counts.where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
        hit = hit.select("part", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), "interval").checkpoint(eager=True)
        inside = values.join(F.broadcast(hit), "part").where(interval == F.col("interval")).drop("interval")
    order = F.row_number().over(Window.partitionBy("part").orderBy("value"))
    return inside.withColumn("order", order).where("order = rank").select("part", "value")
