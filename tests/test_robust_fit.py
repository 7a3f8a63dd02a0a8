"""The robust fit has no slope left at its minimum, and absurd delays barely move it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.layout import FEATURES, LABEL
from delaycast.operators.robust import fit_huber
from delaycast.plans import modeling, robust_fit


def _slope(x, y, values, knee):
    """Pull of all rows on each term, as a share of the pull if all were beyond the knee."""
    x = np.column_stack([np.ones(len(x)), x])
    return np.abs(x.T @ np.clip(y - x @ values, -knee, knee)) / (knee * np.abs(x).sum(0))


def test_absurd_delays_barely_move_the_fit(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(3, 1, (4000, 2))
    y = 5 + x @ [2.0, -1.0] + rng.normal(0, 3, 4000)
    typed = y.copy()
    typed[x[:, 0].argsort()[-40:]] += 14_400  # made-up typing errors, where they tilt the line most
    fits = []
    for label in (y, typed):
        rows = [(*map(float, row), float(v)) for row, v in zip(x, label)] + [(1.0, None, 2.0), (1.0, float("nan"), 2.0)]
        model = fit_huber(spark.createDataFrame(rows, "a double, b double, y double"), [F.col("a"), F.col("b")], F.col("y"), ["a", "b"])
        fits.append(np.array([model.intercept, *model.coefficients]))
        assert _slope(x, label, fits[-1], model.params["knee"]).max() < 1e-8
    assert np.abs(fits[0] - fits[1]).max() < 0.5
    usual = np.linalg.lstsq(np.column_stack([np.ones(4000), x]), typed, rcond=None)[0]
    assert np.abs(usual - fits[0]).max() > 100


def test_few_or_equal_rows(spark):
    none = spark.createDataFrame([], "a double, y double")
    assert fit_huber(none, [F.col("a")], F.col("y"), ["a"]).coefficients == [0.0]
    line = spark.createDataFrame([(float(k), 2.0 * k + 1) for k in range(9)], "a double, y double")
    model = fit_huber(line, [F.col("a")], F.col("y"), ["a"])
    assert (model.intercept, model.coefficients[0]) == pytest.approx((1, 2))


def test_flights_leave_no_slope(spark, small_dir):
    rows = {r.term: r for r in robust_fit.robust_delay_fit(spark, small_dir).collect()}
    assert set(rows) == {"intercept", *FEATURES}
    flights = modeling.model_flights(spark, small_dir).select(*modeling.scaled_entries(), LABEL).toPandas().to_numpy(float)
    values = np.array([rows[t].value for t in ("intercept", *FEATURES)])
    assert _slope(flights[:, :-1], flights[:, -1], values, rows["intercept"].knee).max() < 1e-8
