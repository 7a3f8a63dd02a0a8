"""Jobs without a fixed answer, checked by exact recomputation or their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.layout import FEATURES
from delaycast.plans import history_queries as h
from delaycast.plans import history_sql
from delaycast.plans import modeling
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job,column,code",
    [(h.distance_deciles, "Distance", "Distance_coded"), (h.order_price_deciles, "o_totalprice", "bucket")],
)
def test_decile_codes_follow_cuts_within_the_rank_bound(spark, small_dir, job, column, code):
    rows = [(float(r[0]), r[1]) for r in job(spark, small_dir).select(column, code).collect()]
    xs = np.sort(np.array([v for v, _ in rows]))
    n = len(xs)
    top = int(max(c for _, c in rows))
    # A cut is a data value, so it is the least value coded at or above it.
    cuts = [min(v for v, c in rows if c >= b) for b in range(1, top + 1)]
    if column == "Distance":
        table = [r["cut"] for r in h.distance_decile_cuts(spark, small_dir).orderBy("cut_no").collect()]
        assert cuts == table
    slack = max(1.0, 0.001 * n)
    for c in cuts:
        lo, hi = np.searchsorted(xs, c, "left") + 1, np.searchsorted(xs, c, "right")
        assert any(lo - slack <= k * n / 10 <= hi + slack for k in range(1, 10))
    for value, coded in rows:
        assert coded == float(sum(1 for c in cuts if c <= value))


def test_encoded_table_is_exact_given_the_cuts(spark, mid_dir):
    cuts = [r["cut"] for r in h.distance_decile_cuts(spark, mid_dir).orderBy("cut_no").collect()]
    coded = " + ".join(f"CASE WHEN Distance >= {c} THEN 1 ELSE 0 END" for c in cuts) or "0"
    sql = f"""WITH {history_sql.CLEANED_FLIGHTS_CTE},
    entries AS (
      SELECT 'UniqueCarrier' AS column_name, UniqueCarrier AS value FROM cleaned
      UNION ALL SELECT 'Origin', Origin FROM cleaned UNION ALL SELECT 'Dest', Dest FROM cleaned
      UNION ALL SELECT 'Route', Route FROM cleaned),
    counts AS (SELECT column_name, value, count(*) AS n FROM entries GROUP BY column_name, value),
    idx AS (SELECT column_name, value,
      (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::DOUBLE AS i
      FROM counts)
    SELECT source_file, line_no, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, CRSElapsedTime,
      ArrDelay, DepDelay, Distance, TaxiOut, TotalDepDelay,
      (SELECT i FROM idx WHERE column_name = 'UniqueCarrier' AND value = c.UniqueCarrier) AS UniqueCarrier_index,
      (SELECT i FROM idx WHERE column_name = 'Origin' AND value = c.Origin) AS Origin_index,
      (SELECT i FROM idx WHERE column_name = 'Dest' AND value = c.Dest) AS Dest_index,
      (SELECT i FROM idx WHERE column_name = 'Route' AND value = c.Route) AS Route_index,
      floor(least(CRSDepTime, 2399) / 400)::DOUBLE AS DepTimePeriod,
      CASE WHEN DayofMonth < 7 THEN 0.0 WHEN DayofMonth < 14 THEN 1.0 WHEN DayofMonth < 21 THEN 2.0 ELSE 3.0 END AS MonthWeek,
      CASE WHEN DayOfWeek < 4 THEN 0.0 ELSE 1.0 END AS Weekend,
      ({coded})::DOUBLE AS Distance_coded,
      CASE WHEN DayOfWeek < 4 THEN 1 ELSE 0 END AS Week
    FROM cleaned c"""
    assert_same_rows(modeling.clean_numeric_flights(spark, mid_dir), mid_dir, sql)


def test_correlation_matrix_laws(spark, small_dir):
    rows = modeling.numeric_correlation_matrix(spark, small_dir).collect()
    assert len(rows) == 21 * 21
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in rows}
    for (a, b), v in corr.items():
        assert v == corr[(b, a)]
        assert v is None or -1.0 <= v <= 1.0


def test_component_scores_are_uncorrelated(spark, small_dir):
    rows = modeling.component_label_correlation(spark, small_dir).collect()
    assert len(rows) == 36
    for r in rows:
        if r["col_a"] != r["col_b"] and r["col_a"].startswith("PCA") and r["col_b"].startswith("PCA"):
            assert abs(r["corr"]) < 1e-6


def test_principal_component_regression_closed_form(spark, small_dir):
    scores = modeling.pca_projection(spark, small_dir).collect()
    x = np.array([r[2:7] for r in scores], float)
    y = np.array([r["ArrDelay"] for r in scores], float)
    C = np.cov(x.T, bias=True)
    c = np.array([np.mean((x[:, j] - x[:, j].mean()) * (y - y.mean())) for j in range(5)])
    beta = np.linalg.solve(C + 0.001 / y.std() * np.diag(np.diag(C)), c)
    got = {r["term"]: r["value"] for r in modeling.principal_component_regression(spark, small_dir).collect()}
    assert [got[f"PCA_{i}"] for i in range(5)] == pytest.approx(beta, rel=1e-6, abs=1e-8)


def test_coefficients_reproduce_predictions(spark, small_dir):
    coef = {r["term"]: r["value"] for r in modeling.linear_model_coefficients(spark, small_dir).collect()}
    preds = modeling.tune_linear_delay_model(spark, small_dir)
    prepared = modeling.prepared_flights(spark, small_dir).dropDuplicates(["source_file", "line_no"])
    for r in preds.join(prepared.select("source_file", "line_no", "features_scaled"), ["source_file", "line_no"]).collect():
        expected = coef["intercept"] + sum(coef[f] * v for f, v in zip(FEATURES, r["features_scaled"]))
        assert r["prediction"] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_error_by_period_matches_brute_force(spark, small_dir):
    prepared = modeling.with_split(modeling.prepared_flights(spark, small_dir))
    search = modeling.linear_search(prepared, modeling.scaled_entries(), FEATURES)
    test = prepared.where("is_test").select(
        "DepTimePeriod", "ArrDelay", search.model.predict(modeling.scaled_entries()).alias("p")
    ).collect()
    got = {r["DepTimePeriod"]: r for r in modeling.holdout_error_by_departure_period(spark, small_dir).collect()}
    for period in {r["DepTimePeriod"] for r in test}:
        y = np.array([r["ArrDelay"] for r in test if r["DepTimePeriod"] == period], float)
        p = np.array([r["p"] for r in test if r["DepTimePeriod"] == period], float)
        sse = ((y - p) ** 2).sum()
        assert got[period]["flights"] == len(y)
        assert got[period]["rmse"] == pytest.approx(np.sqrt(sse / len(y)), rel=1e-9)
        sst = ((y - y.mean()) ** 2).sum()
        if sst > 0:
            assert got[period]["r2"] == pytest.approx(1 - sse / sst, rel=1e-9, abs=1e-12)


def test_embedding_axes_match_eigendecomposition(spark, small_dir):
    emb = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    rows = [r for r in emb if r["embedding"] is not None and len(r["embedding"]) == 64
            and all(v is not None and v == v for v in r["embedding"])]
    x = np.array([r["embedding"] for r in rows], float)
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    out = {r["vec_id"]: r for r in modeling.embedding_pca_projection(spark, small_dir).collect()}
    assert len(out) == len(rows)
    share = next(iter(out.values()))["share"]
    assert share == pytest.approx(list(vals[order][:8] / vals.sum()), rel=1e-6)
    scores = np.array([out[r["vec_id"]]["pca"] for r in rows])
    for i in range(8):
        axis = vecs[:, order[i]]
        axis = axis if axis[np.argmax(np.abs(axis))] > 0 else -axis
        assert scores[:, i] == pytest.approx(x @ axis, rel=1e-5, abs=1e-6)


def test_scoring_metrics_follow_from_scores(spark, small_dir):
    metrics = {r["model"]: r for r in modeling.scoring_metrics_by_model(spark, small_dir).collect()}
    assert set(metrics) == {"lr", "dt", "lr_pca"}
    assert len({m["labelled_flights"] for m in metrics.values()}) == 1
    preds = modeling.score_flight_files(spark, small_dir).where(F.col("ArrDelay").isNotNull()).collect()
    y = np.array([r["ArrDelay"] for r in preds], float)
    p = np.array([r["prediction"] for r in preds], float)
    assert metrics["lr"]["labelled_flights"] == len(y)
    assert metrics["lr"]["rmse"] == pytest.approx(np.sqrt(((y - p) ** 2).mean()), rel=1e-9)


def test_error_by_month_covers_every_test_row(spark, small_dir):
    prepared = modeling.with_split(modeling.prepared_flights(spark, small_dir))
    rows = modeling.holdout_error_by_month(spark, small_dir).collect()
    assert sum(r["flights"] for r in rows) == prepared.where("is_test").count()
    assert all(r["rmse"] >= 0 for r in rows)


def test_error_by_route_names_every_route(spark, small_dir):
    prepared = modeling.with_split(modeling.prepared_flights(spark, small_dir))
    rows = modeling.holdout_error_by_route(spark, small_dir).collect()
    assert all(r["Route"] is not None for r in rows)
    assert sum(r["flights"] for r in rows) == prepared.where("is_test").count()
    assert len({r["Route"] for r in rows}) == len(rows)


def test_monthly_scoring_adds_up_to_the_totals(spark, small_dir):
    totals = {r["model"]: r["labelled_flights"] for r in modeling.scoring_metrics_by_model(spark, small_dir).collect()}
    monthly = modeling.scoring_metrics_by_month(spark, small_dir).collect()
    for name, n in totals.items():
        assert sum(r["labelled_flights"] for r in monthly if r["model"] == name) == n
