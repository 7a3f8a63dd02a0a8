"""Feature vectors and scaling by the sample standard deviation.

Vectors are ``array<double>`` columns so they stay inside SQL expressions;
fitted scale factors are a small table that is saved and reloaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def assemble(columns: Sequence[str]) -> Column:
    """The listed columns as one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


@dataclass
class ScaleFactors:
    """Mean and sample standard deviation of each feature.

    Scaling divides by the deviation and ignores the mean; a feature with
    zero or undefined deviation scales to 0.
    """

    features: list[str]
    means: list[float | None]
    stds: list[float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "ScaleFactors":
        """One distributed aggregate over the feature columns."""
        aggs = []
        for i, c in enumerate(features):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        return cls(
            list(features),
            [row[f"m{i}"] for i in range(len(features))],
            [row[f"s{i}"] for i in range(len(features))],
        )

    @classmethod
    def fit_vector(cls, df: DataFrame, vector: str, features: Sequence[str]) -> "ScaleFactors":
        """Fit on the entries of an ``array<double>`` column."""
        flat = df.select(*[F.col(vector)[i].alias(f) for i, f in enumerate(features)])
        return cls.fit(flat, features)

    def scaled(self, i: int, value: Column) -> Column:
        s = self.stds[i]
        if s is None or s == 0 or s != s:
            return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        return value.cast("double") / F.lit(float(s))

    def scale_columns(self, columns: Sequence[str] | None = None) -> Column:
        """The scaled features as one ``array<double>``."""
        cols = list(columns) if columns is not None else self.features
        return F.array(*[self.scaled(i, F.col(c)) for i, c in enumerate(cols)])

    def scale_vector(self, vector: str) -> Column:
        """Scale the entries of an ``array<double>`` column."""
        return F.array(*[self.scaled(i, F.col(vector)[i]) for i in range(len(self.features))])

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, f, self.means[i], self.stds[i]) for i, f in enumerate(self.features)
        ]
        schema = T.StructType(
            [
                T.StructField("position", T.IntegerType(), False),
                T.StructField("feature", T.StringType(), False),
                T.StructField("mean", T.DoubleType(), True),
                T.StructField("std", T.DoubleType(), True),
            ]
        )
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScaleFactors":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
        return cls([r["feature"] for r in rows], [r["mean"] for r in rows], [r["std"] for r in rows])
