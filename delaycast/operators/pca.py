"""Principal components: MLlib fits, sign-normalised axes, uncentred scores.

MLlib computes the sample covariance matrix with a distributed tree
aggregate and decomposes the small d x d matrix on the driver.  Each axis
is defined only up to sign, so it is reported with its largest-magnitude
loading positive (near-equal magnitudes: the earlier feature decides), and
scores are computed with those signs.  Scores are dot products of the
uncentred input with the axes, as MLlib's projection does.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-9


def orient(axes: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry is positive."""
    out = axes.copy()
    for i in range(out.shape[1]):
        col = out[:, i]
        top = np.abs(col).max()
        lead = int(np.flatnonzero(np.abs(col) >= top - TIE_TOLERANCE)[0])
        if col[lead] < 0:
            out[:, i] = -col
    return out


@dataclass
class FittedPCA:
    """Oriented axes (d x k) and each component's share of total variance."""

    model: PCAModel
    axes: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_model(cls, model: PCAModel) -> "FittedPCA":
        axes = orient(model.pc.toArray())
        return cls(model, axes, np.array(model.explainedVariance.toArray()))

    @classmethod
    def fit(cls, df: DataFrame, vector: str, k: int) -> "FittedPCA":
        """Fit on an ``array<double>`` column; rows with NULL are left out."""
        rows = df.where(F.col(vector).isNotNull()).select(array_to_vector(F.col(vector)).alias("_v"))
        model = PCA(k=k, inputCol="_v", outputCol="_pca").fit(rows)
        return cls.from_model(model)

    @property
    def k(self) -> int:
        return self.axes.shape[1]

    def score(self, i: int, entries: Sequence[Column]) -> Column:
        """Score on axis i as a sum of products (no vector conversion)."""
        out = F.lit(0.0)
        for w, x in zip(self.axes[:, i], entries):
            out = out + F.lit(float(w)) * x.cast("double")
        return out

    def scores(self, entries: Sequence[Column]) -> list[Column]:
        return [self.score(i, entries) for i in range(self.k)]

    def loadings_table(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        rows = [
            (i, f, float(self.axes[j, i]))
            for i in range(self.k)
            for j, f in enumerate(features)
        ]
        return spark.createDataFrame(rows, "component int, feature string, loading double")

    def shares_table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, float(v)) for i, v in enumerate(self.shares)]
        return spark.createDataFrame(rows, "component int, variance_share double")

    def save(self, path: str) -> None:
        self.model.write().save(path)

    @classmethod
    def load(cls, path: str) -> "FittedPCA":
        return cls.from_model(PCAModel.load(path))
