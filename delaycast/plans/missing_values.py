"""Filling missing values from the other values of the same flight.

The columns are taken as jointly normal.  Mean and covariance that make the
present values most likely are found by expectation-maximisation.  That needs
only counts, sums and products for each pattern of missing columns, so the
flights are read once, however many steps the search takes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.layout import KEYS
from delaycast.session import table_path
from delaycast.sources.history import read_history

FILLED_COLUMNS = ["CRSDepTime", "DepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "TaxiOut", "Distance"]
STEPS = 10_000
# The search ends when no mean or covariance moves by more, in standard deviations.
TOLERANCE = 1e-10


@dataclass
class Pattern:
    """Sums over the rows in which exactly the ``present`` columns have values."""

    present: np.ndarray
    n: int
    sums: np.ndarray
    products: np.ndarray


def pattern_of(columns: Sequence[str]) -> Column:
    """A number with one bit for each column that has a value."""
    return sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(columns)), F.lit(0))


def pattern_sums(df: DataFrame, columns: Sequence[str]) -> list[Pattern]:
    """One aggregate; at most 2 ** len(columns) rows reach the driver."""
    x = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]
    k = len(columns)
    sums = [F.sum(v).alias(f"s{i}") for i, v in enumerate(x)]
    sums += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    rows = df.groupBy(pattern_of(columns).alias("pattern")).agg(F.count("*").alias("n"), *sums).collect()
    return [
        Pattern(
            np.array([bool(r["pattern"] >> i & 1) for i in range(k)]),
            r["n"],
            np.array([r[f"s{i}"] for i in range(k)]),
            np.array([[r[f"p{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)]),
        )
        for r in rows
    ]


def expected_values(present: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and constants that give a row's expected values from those present."""
    weights = np.diag(present.astype(float))
    if present.any() and not present.all():
        inverse = np.linalg.pinv(cov[np.ix_(present, present)], rcond=1e-12, hermitian=True)
        weights[np.ix_(~present, present)] = cov[np.ix_(~present, present)] @ inverse
    return weights, np.where(present, 0.0, mean - weights @ np.where(present, mean, 0.0))


def most_likely_normal(patterns: list[Pattern]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance by expectation-maximisation; every column has a value somewhere."""
    n = sum(p.n for p in patterns)
    seen = sum(p.n * p.present for p in patterns)
    # Work in units of each column's own deviation, around its own mean.
    centre = sum(p.sums for p in patterns) / seen
    spread = np.sqrt(np.maximum(sum(np.diag(p.products) for p in patterns) / seen - centre**2, 0))
    spread[spread <= 1e-9 * np.abs(centre)] = 1.0
    scaled = []
    for p in patterns:
        shift = np.where(p.present, centre, 0.0)
        products = p.products - np.outer(p.sums, shift) - np.outer(shift, p.sums) + p.n * np.outer(shift, shift)
        scaled.append(Pattern(p.present, p.n, (p.sums - p.n * shift) / spread, products / np.outer(spread, spread)))
    mean, cov = np.zeros(len(centre)), np.eye(len(centre))
    for _ in range(STEPS):
        first, second = np.zeros_like(mean), np.zeros_like(cov)
        for p in scaled:
            weights, constant = expected_values(p.present, mean, cov)
            expected = weights @ p.sums
            first += expected + p.n * constant
            second += weights @ p.products @ weights.T + np.outer(expected, constant) + np.outer(constant, expected)
            second += p.n * np.outer(constant, constant)
            gap = np.ix_(~p.present, ~p.present)
            second[gap] += p.n * (cov - weights @ np.where(p.present[:, None], cov, 0.0))[gap]
        new_mean = first / n
        new_cov = second / n - np.outer(new_mean, new_mean)
        moved = max(np.abs(new_mean - mean).max(), np.abs(new_cov - cov).max())
        mean, cov = new_mean, new_cov
        if moved < TOLERANCE:
            break
    return centre + mean * spread, cov * np.outer(spread, spread)


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing values of the columns (as doubles) by their expected values; ``filled`` counts them.

    Present values stay.  A column without any value takes no part and stays NULL.
    """
    patterns = pattern_sums(df, columns)
    usable = np.any([p.present for p in patterns], axis=0) if patterns else np.zeros(len(columns), bool)
    kept = [c for c, ok in zip(columns, usable) if ok]
    rows = []
    if kept:
        cut = [Pattern(p.present[usable], p.n, p.sums[usable], p.products[np.ix_(usable, usable)]) for p in patterns]
        mean, cov = most_likely_normal(cut)
        for p in cut:
            weights, constant = expected_values(p.present, mean, cov)
            number = sum(1 << i for i in np.flatnonzero(p.present).tolist())
            rows.append((number, weights.tolist(), constant.tolist()))
    table = df.sparkSession.createDataFrame(rows, "pattern int, weights array<array<double>>, constants array<double>")
    known = df.withColumns({c: F.col(c).cast("double") for c in columns}).withColumn("pattern", pattern_of(kept))
    joined = known.join(F.broadcast(table), "pattern", "left")  # one row per pattern
    filled = {}
    for i, c in enumerate(kept):
        value = F.col("constants")[i]
        for j, other in enumerate(kept):
            value = value + F.col("weights")[i][j] * F.coalesce(F.col(other), F.lit(0.0))
        filled[c] = F.coalesce(F.col(c), value)
    missing = sum((F.col(c).isNull().cast("int") for c in kept), F.lit(0)).alias("filled")
    return joined.select(*[filled.get(c, F.col(c)).alias(c) for c in df.columns], missing)


def fill_missing_flight_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated flights whose missing times, delays and distances are filled from their other values."""
    flights = read_history(spark, table_path(data_dir, "ontime_rows")).where("Cancelled = 0")
    return fill_missing(flights.select(*KEYS, *FILLED_COLUMNS), FILLED_COLUMNS)
