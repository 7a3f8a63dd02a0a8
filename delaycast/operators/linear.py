"""Linear regression with an elastic-net penalty, fitted from moments.

The squared-error objective depends on the data only through the count,
the means and the covariance matrix of features and label.  One grouped
aggregate therefore yields the fit of every grid candidate on every
training fold, each held-out fold's R2, the refit on all training rows and
the holdout quality: a single distributed pass instead of one pass per fit.
Only (d+1)^2 numbers per group reach the driver, where the d-dimensional
problem is solved exactly.

The objective, with ``s_j`` the population deviation of feature j and
``sy`` that of the label, is::

    (1/2n) sum (y - b - x.beta)^2
      + lam * (alpha * sum_j s_j |beta_j| + (1 - alpha) / (2 sy) * sum_j s_j^2 beta_j^2)

i.e. the penalty acts on standardized coefficients and the L2 part is
scaled by the label deviation; the intercept is not penalised.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import stats
from delaycast.operators.stats import Moments


def grouped_moments(
    df: DataFrame, features: Sequence[Column], label: Column, group: Column | None = None
) -> dict[object, Moments]:
    """Moments of ``[features..., label]`` per group value, from one pass.

    Rows with a NULL or NaN feature or label are left out.
    """
    return stats.grouped_moments(df, list(features) + [label], group)


def _soft(z: float, t: float) -> float:
    return np.sign(z) * max(abs(z) - t, 0.0)


def solve_elastic_net(m: Moments, reg_param: float, elastic_net: float) -> tuple[float, np.ndarray]:
    """Exact minimiser of the objective above for the given moments.

    Coordinate descent finds the active set and signs; the stationarity
    equations on that set are then solved directly and checked against the
    optimality conditions, so coefficients are exact and zeros are exact.
    Constant features get coefficient 0; a constant label gives all zeros.
    """
    d = m.d
    C = m.cov[:d, :d]
    c = m.cov[:d, d]
    var = np.clip(np.diag(C), 0.0, None)
    s = np.sqrt(var)
    sy = float(np.sqrt(max(m.cov[d, d], 0.0)))
    beta = np.zeros(d)
    live = s > 0
    if m.n == 0 or not live.any() or sy == 0:
        return (float(m.mean[d]) if m.n else 0.0), beta
    lam, alpha = float(reg_param), float(elastic_net)
    l1 = lam * alpha * s
    l2 = lam * (1.0 - alpha) * var / sy
    idx = np.flatnonzero(live)
    Cl, cl, l1l, l2l = C[np.ix_(idx, idx)], c[idx], l1[idx], l2[idx]
    A = Cl + np.diag(l2l)
    b = np.zeros(len(idx))
    if alpha == 0 or lam == 0:
        b = np.linalg.lstsq(A, cl, rcond=None)[0]
    else:
        scale = max(np.abs(cl).max(), 1e-300)
        for _ in range(200000):
            biggest = 0.0
            for j in range(len(idx)):
                rho = cl[j] - A[j] @ b + A[j, j] * b[j]
                new = _soft(rho, l1l[j]) / A[j, j]
                biggest = max(biggest, abs(new - b[j]))
                b[j] = new
            if biggest <= 1e-15 * max(scale, np.abs(b).max()):
                break
        active = np.flatnonzero(b != 0)
        if len(active):
            sign = np.sign(b[active])
            exact = np.linalg.solve(A[np.ix_(active, active)], cl[active] - l1l[active] * sign)
            polished = np.zeros(len(idx))
            polished[active] = exact
            inactive = np.setdiff1d(np.arange(len(idx)), active)
            ok = np.all(np.sign(exact) == sign) and np.all(
                np.abs(cl[inactive] - Cl[np.ix_(inactive, active)] @ exact) <= l1l[inactive] * (1 + 1e-9) + 1e-12
            )
            if ok:
                b = polished
    beta[idx] = b
    intercept = float(m.mean[d] - m.mean[:d] @ beta)
    return intercept, beta


def sse_from_moments(m: Moments, intercept: float, beta: np.ndarray) -> float:
    """Sum of squared residuals of ``intercept + x.beta`` over a row set."""
    d = m.d
    C = m.cov
    w = np.concatenate([-beta, [1.0]])
    resid_var = float(w @ C @ w)
    resid_mean = float(m.mean[d] - intercept - m.mean[:d] @ beta)
    return m.n * (max(resid_var, 0.0) + resid_mean * resid_mean)


def r2_rmse_from_moments(m: Moments, intercept: float, beta: np.ndarray) -> tuple[float | None, float | None]:
    """R2 (SST about the set's mean label; None when SST is 0) and RMSE."""
    if m.n == 0:
        return None, None
    sse = sse_from_moments(m, intercept, beta)
    sst = m.n * m.cov[m.d, m.d]
    r2 = float(1.0 - sse / sst) if sst > 0 else None
    return r2, float(np.sqrt(sse / m.n))


@dataclass
class LinearModel:
    """A fitted linear model: named terms, intercept and search parameters."""

    terms: list[str]
    intercept: float
    coefficients: list[float]
    params: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, m: Moments, terms: Sequence[str], reg_param: float, elastic_net: float) -> "LinearModel":
        b, beta = solve_elastic_net(m, reg_param, elastic_net)
        return cls(list(terms), b, [float(v) for v in beta], {"reg_param": reg_param, "elastic_net": elastic_net})

    def predict(self, features: Sequence[Column]) -> Column:
        """The prediction as a column expression (stays in codegen)."""
        out = F.lit(float(self.intercept))
        for w, x in zip(self.coefficients, features):
            out = out + F.lit(float(w)) * x.cast("double")
        return out

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + list(zip(self.terms, map(float, self.coefficients)))
        return spark.createDataFrame(rows, "term string, value double")

    def save(self, spark: SparkSession, path: str) -> None:
        meta = json.dumps({"terms": self.terms, "params": self.params})
        self.table(spark).withColumn("meta", F.lit(meta)).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        rows = spark.read.parquet(path).collect()
        meta = json.loads(rows[0]["meta"])
        values = {r["term"]: r["value"] for r in rows}
        return cls(
            meta["terms"], values["intercept"], [values[t] for t in meta["terms"]], meta["params"]
        )


@dataclass
class LinearSearch:
    """Cross-validated grid search for the linear model, from fold moments."""

    candidates: list[tuple[float, float]]
    mean_r2: list[float | None]
    best: int
    model: LinearModel
    holdout: tuple[float | None, float | None] | None

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, float(r), float(a), self.mean_r2[i], i == self.best)
            for i, (r, a) in enumerate(self.candidates)
        ]
        return spark.createDataFrame(
            rows, "candidate int, reg_param double, elastic_net double, mean_r2 double, best boolean"
        )


def cross_validate(
    fold_moments: dict[int, Moments],
    terms: Sequence[str],
    candidates: Sequence[tuple[float, float]],
    test_moments: Moments | None = None,
) -> LinearSearch:
    """Mean held-out R2 of every candidate, the winner refitted on all folds.

    Ties go to the lower candidate.  A fold with undefined R2 (constant
    label) is left out of that candidate's mean.
    """
    folds = sorted(fold_moments)
    d = len(terms)
    total = Moments.empty(d + 1)
    for f in folds:
        total = total.combine(fold_moments[f])
    scores: list[float | None] = []
    for reg, alpha in candidates:
        values = []
        for f in folds:
            train = Moments.empty(d + 1)
            for g in folds:
                if g != f:
                    train = train.combine(fold_moments[g])
            b, beta = solve_elastic_net(train, reg, alpha)
            r2, _ = r2_rmse_from_moments(fold_moments[f], b, beta)
            if r2 is not None:
                values.append(r2)
        scores.append(float(np.mean(values)) if values else None)
    best = 0
    for i, s in enumerate(scores):
        if s is not None and (scores[best] is None or s > scores[best]):
            best = i
    reg, alpha = candidates[best]
    model = LinearModel.fit(total, terms, reg, alpha)
    holdout = (
        r2_rmse_from_moments(test_moments, model.intercept, np.array(model.coefficients))
        if test_moments is not None
        else None
    )
    return LinearSearch(list(candidates), scores, best, model, holdout)
