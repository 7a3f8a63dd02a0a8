"""Reviews of the delay models against NumPy brute force and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.layout import FEATURES, KEYS, LABEL
from delaycast.operators import cleaning
from delaycast.plans import model_reviews, modeling, raw_files
from delaycast.sources.history import read_history
from tests.test_modeling import _fista_elastic_net


@pytest.fixture(scope="module")
def flights(spark, small_dir):
    history = read_history(spark, f"{small_dir}/ontime_rows.parquet").withColumn("at", F.col("Year") * 100 + F.col("Month"))
    return modeling.with_calendar(cleaning.clean_flights(history, [*KEYS, "at"])).toPandas()


def test_each_month_is_predicted_from_earlier_ones(spark, small_dir, flights):
    found = {r.Year * 100 + r.Month: r for r in model_reviews.walk_forward_monthly_error(spark, small_dir).collect()}
    months = sorted(flights["at"].unique())
    assert sorted(found) == months[1:]
    for month in (months[5], months[-1]):
        past, now = flights[flights["at"] < month], flights[flights["at"] == month]
        x, y = past[FEATURES].to_numpy(float), past[LABEL].to_numpy(float)
        between = np.cov(x.T, bias=True)
        weights = np.linalg.solve(
            between + 0.001 / y.std() * np.diag(np.diag(between)), (x - x.mean(0)).T @ (y - y.mean()) / len(y)
        )
        off = now[LABEL] - y.mean() - (now[FEATURES].to_numpy(float) - x.mean(0)) @ weights
        assert (found[month].training_flights, found[month].flights) == (len(past), len(now))
        assert found[month].rmse == pytest.approx(np.sqrt(np.mean(off**2)), rel=1e-6)


def test_features_are_added_by_least_squares_quality(spark, small_dir):
    steps = model_reviews.select_delay_features(spark, small_dir).orderBy("step").collect()
    history = read_history(spark, f"{small_dir}/ontime_rows.parquet")
    table = model_reviews.numeric_columns(history, modeling.CORRELATION_COLUMNS).toPandas()
    y = table[LABEL].to_numpy(float)
    chosen = []
    for step in steps:
        scores = {}
        for c in modeling.CORRELATION_COLUMNS:
            if c != LABEL and c not in chosen:
                x = table[[*chosen, c]].to_numpy(float)
                x = np.column_stack([np.ones(len(y)), (x - x.mean(0)) / x.std(0)])
                off = y - x @ np.linalg.lstsq(x, y, rcond=1e-9)[0]
                scores[c] = 1 - off @ off / np.sum((y - y.mean()) ** 2)
        assert step.feature == next(c for c in scores if scores[c] >= max(scores.values()) - 1e-9)
        assert step.r2 == pytest.approx(scores[step.feature], abs=1e-9)
        chosen.append(step.feature)
    assert len(chosen) == 5


def test_exact_cuts(spark):
    values = [3, 3, 3, 3, 5, 6, 7, 8, 9, 9, 10]
    rows = spark.createDataFrame([(v,) for v in values], "x int")
    expected = {float(sorted(values)[-(-len(values) * j // 10) - 1]) for j in range(1, 10)}
    assert model_reviews.exact_cuts(rows, "x") == sorted(expected)
    assert model_reviews.exact_cuts(rows.where("x > 99"), "x") == []


def test_chosen_label_gives_the_delay_model_for_its_label(spark, small_dir):
    own = model_reviews.tune_chosen_label_model(spark, small_dir, LABEL, FEATURES).dropDuplicates(KEYS)
    usual = modeling.tune_linear_delay_model(spark, small_dir).dropDuplicates(KEYS).withColumnRenamed("prediction", "usual")
    both = own.join(usual.select(*KEYS, "usual"), KEYS)
    assert both.count() == own.count()
    assert both.agg(F.max(F.abs(F.col("prediction") - F.col("usual")))).first()[0] < 1e-4


@pytest.mark.parametrize("label, features", [("Nope", ["Month"]), ("DepDelay", ["Month", "Month"]), ("Month", ["Month"])])
def test_bad_names_fail_before_reading(spark, label, features):
    with pytest.raises(ValueError):
        model_reviews.tune_chosen_label_model(spark, "/no/such/folder", label, features)


def test_hub_and_other_flights_are_all_test_rows(spark, small_dir, flights):
    rows = model_reviews.holdout_error_by_hub(spark, small_dir).collect()
    ends = [code for pair in flights[["Origin", "Dest"]].to_numpy() for code in set(pair)]
    assert {r.hub for r in rows} == {min(set(ends), key=lambda code: (-ends.count(code), code))}
    held_out = modeling.holdout_split(spark, small_dir).where("is_test").count()
    for model in modeling.MODEL_NAMES:
        assert sum(r.flights for r in rows if r.model == model) == held_out


def test_drift_is_the_largest_gap_between_shares(spark):
    rng = np.random.default_rng(3)
    past = rng.integers(0, 30, 200)
    files = {"same": past, "low": rng.integers(-20, 5, 40), "one": np.array([12])}
    counted = "feature string, value double, flights long"

    def counts(values):
        return [("x", float(v), int(n)) for v, n in zip(*np.unique(values, return_counts=True))]

    history = spark.createDataFrame(counts(past), counted)
    delivered = spark.createDataFrame([(f, *r) for f, v in files.items() for r in counts(v)], f"source_file string, {counted}")
    found = {r.source_file: r for r in model_reviews.feature_drift(history, delivered).collect()}
    for name, values in files.items():
        gaps = [abs(np.mean(values <= v) - np.mean(past <= v)) for v in range(-25, 35)]
        assert found[name].ks == pytest.approx(max(gaps))
        assert found[name].mean_shift == pytest.approx((values.mean() - past.mean()) / past.std(ddof=1))
        assert found[name].flights == len(values)
    constant = model_reviews.feature_drift(history.where("value = 3"), delivered).collect()
    assert {r.mean_shift for r in constant} == {None}


def test_deliveries_train_models_of_their_own(spark, mid_dir):
    rows = raw_files.train_and_score_deliveries(spark, mid_dir).collect()
    scored = modeling.score_deliveries(spark, mid_dir).agg(F.count(LABEL), F.count("*")).first()
    assert {r.model for r in rows} == set(modeling.MODEL_NAMES)
    assert {(r.labelled_flights, r.labelled_flights + r.scored_flights) for r in rows} == {tuple(scored)}


def test_all_models_can_be_tuned_for_a_chosen_label(spark, small_dir):
    rows = model_reviews.compare_models_for_chosen_label(spark, small_dir).collect()
    flights = modeling.clean_numeric_flights(spark, small_dir).select(*KEYS, "DepDelay").collect()
    assert sorted((r.source_file, r.line_no, r.label) for r in rows) == sorted(map(tuple, flights))
    own = model_reviews.tune_chosen_label_model(spark, small_dir).dropDuplicates(KEYS).collect()
    linear = {(r.source_file, r.line_no): r.prediction for r in own}
    assert all(r.lr_prediction == pytest.approx(linear[r.source_file, r.line_no], abs=1e-6) for r in rows)
    known = [r.label for r in rows if not r.is_test]
    assert all(min(known) <= r.dt_prediction <= max(known) for r in rows)
    train = np.array([(r.label, r.lr_prediction, r.dt_prediction, r.lr_pca_prediction) for r in rows if not r.is_test])
    errors = ((train[:, 1:] - train[:, :1]) ** 2).mean(axis=0)
    assert (errors < train[:, 0].var()).all()


def test_saved_component_model_is_the_elastic_net_of_its_scores(spark, small_dir):
    features = ["DepDelay", "Distance"]
    predicted = model_reviews.compare_models_for_chosen_label(spark, small_dir, LABEL, features).dropDuplicates(KEYS)
    flights = modeling.clean_numeric_flights(spark, small_dir).select(*KEYS, *features).dropDuplicates(KEYS)
    rows = predicted.join(flights, KEYS).toPandas()
    saved = modeling.SavedModels.load(spark, modeling.model_store(spark, small_dir).latest(f"models_{LABEL}"))
    scores = rows[features].to_numpy(float) / np.array(saved.factors.stds) @ saved.pca.axes
    model = saved.lr_pca
    assert np.allclose(model.intercept + scores @ model.coefficients, rows["lr_pca_prediction"])
    train = ~rows["is_test"].to_numpy()
    params = model.params["reg_param"], model.params["elastic_net"]
    intercept, weights = _fista_elastic_net(scores[train], rows["label"].to_numpy()[train], *params)
    # Rows that occur twice count once here.
    assert np.abs(intercept + scores @ weights - rows["lr_pca_prediction"]).max() < 0.05 * rows["label"].std()
