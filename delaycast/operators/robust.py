"""Linear regression that bears outliers, fitted with the Huber loss.

Errors up to a knee count by their square, larger ones only in proportion to
their size, so a mistyped delay of thousands of minutes pulls no harder than one
just beyond the knee.  The loss is convex and quadratic wherever no row crosses
the knee: each Newton step needs one pass of plain sums, and few steps suffice.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.operators.linear import LinearModel, grouped_moments

# Knee in standard deviations of well-behaved errors: 95% as precise as least squares if no outliers exist.
KNEE = 1.345
# Standard deviation over median absolute error, for normally distributed errors.
DEVIATION_BY_MEDIAN = 1.4826
TOLERANCE = 1e-9
# The knee is final once the errors that it leads to call for nearly the same one.
SETTLED = 0.01
MAX_STEPS = 60


class Sums(NamedTuple):
    """Loss at some coefficients, its downward slope, and its curvature."""

    loss: float
    slope: np.ndarray
    curvature: np.ndarray


def _sums(df: DataFrame, inputs: Sequence[Column], label: Column, at: np.ndarray, knee: float) -> Sums:
    error = label - sum((F.lit(float(b)) * x for b, x in zip(at[1:], inputs[1:])), F.lit(float(at[0])))
    names = [f"x{i}" for i in range(len(inputs))]
    rows = df.select(error.alias("error"), *(x.alias(n) for x, n in zip(inputs, names)))
    size = F.abs("error")
    pull = F.greatest(F.lit(-knee), F.least(F.lit(knee), F.col("error")))
    loss = F.when(size <= knee, F.col("error") * F.col("error") / 2).otherwise(knee * size - knee * knee / 2)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    found = rows.agg(
        F.sum(loss),
        *(F.sum(pull * F.col(n)) for n in names),
        *(F.sum(F.when(size <= knee, F.col(names[i]) * F.col(names[j])).otherwise(0.0)) for i, j in pairs),
    ).first()
    curvature = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, found[1 + len(names) :]):
        curvature[i, j] = curvature[j, i] = value
    return Sums(found[0], np.array(found[1 : 1 + len(names)]), curvature)


def minimise_huber(df: DataFrame, inputs: Sequence[Column], label: Column, start: np.ndarray, knee: float, scale: np.ndarray) -> np.ndarray:
    """Coefficients at which the loss has no slope; ``scale`` has the sum of each input's size over all rows."""
    best, now = start, _sums(df, inputs, label, start, knee)
    for _ in range(MAX_STEPS):
        if (np.abs(now.slope) <= TOLERANCE * knee * scale).all():
            return best
        step = np.linalg.lstsq(now.curvature, now.slope, rcond=None)[0]
        after = _sums(df, inputs, label, best + step, knee)
        while after.loss > now.loss * (1 + 1e-12) and np.abs(step).max() > 1e-12:
            step = step / 4
            after = _sums(df, inputs, label, best + step, knee)
        best, now = best + step, after
    raise ArithmeticError(f"no minimum of the Huber loss within {MAX_STEPS} steps")


def fit_huber(df: DataFrame, features: Sequence[Column], label: Column, terms: Sequence[str]) -> LinearModel:
    """Fit a linear model with the Huber loss; its ``params`` tell the knee.

    The knee follows from the median error, first of the least-squares fit, then
    of each fit that bears outliers, until it settles.  ``df`` is read several times, so it should
    be a written table.  Rows with a missing value are left out.  Without rows,
    or where at least half of them lie on the fitted line, the fit stays as it is.
    """
    values = [c.cast("double") for c in (*features, label)]
    names = [f"v{i}" for i in range(len(values))]
    rows = df.select(*(v.alias(n) for v, n in zip(values, names))).where(" AND ".join(f"{n} IS NOT NULL AND NOT isnan({n})" for n in names))
    *features, label = (F.col(n) for n in names)
    moments = grouped_moments(rows, features, label).get(0)
    if moments is None or moments.n == 0:
        return LinearModel(list(terms), 0.0, [0.0] * len(terms), {"knee": 0.0})
    model = LinearModel.fit(moments, terms, 0.0, 0.0)
    inputs = [F.lit(1.0), *features]
    scale = np.array(rows.agg(*(F.sum(F.abs(x)) for x in inputs)).first(), float)
    knee = 0.0
    for _ in range(MAX_STEPS):
        error = F.abs(label - model.predict(features))
        usual = rows.agg(F.percentile_approx(error, 0.5, 10_000)).first()[0]
        settled = abs(KNEE * DEVIATION_BY_MEDIAN * usual - knee) <= SETTLED * knee
        if usual <= 1e-9 or settled:
            break
        knee = KNEE * DEVIATION_BY_MEDIAN * usual
        found = minimise_huber(rows, inputs, label, np.array([model.intercept, *model.coefficients]), knee, scale)
        model = LinearModel(list(terms), float(found[0]), [float(b) for b in found[1:]])
    model.params = {"knee": knee}
    return model
