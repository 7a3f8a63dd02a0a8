"""Retrained models learn from all merged flights and are published only where they are better."""

from delaycast.plans import ingest, modeling, retraining
from delaycast.sources.history import read_history

# Written out here, so that a fault in the library's cleaning shows.
CLEAN_FLIGHTS = """
    Cancelled = 0 AND Month IS NOT NULL AND DepTime IS NOT NULL AND CRSArrTime IS NOT NULL
    AND UniqueCarrier IS NOT NULL AND CRSElapsedTime IS NOT NULL AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL
    AND Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL
    AND CRSDepTime BETWEEN 0 AND 2400 AND DayofMonth BETWEEN 1 AND 31 AND DayOfWeek BETWEEN 1 AND 7
"""


def test_better_models_are_published(spark, small_dir):
    old = modeling.saved_models(spark, small_dir)
    rows = retraining.retrain_and_promote_models(spark, small_dir).collect()
    flights = ingest.merge_deliveries_into_history(spark, small_dir).where(CLEAN_FLIGHTS)
    history = flights.where("delivery_id IS NULL").count()
    assert [r.model for r in sorted(rows)] == sorted(modeling.MODEL_NAMES)
    assert {r.training_flights + r.judged_flights for r in rows} == {flights.count()}
    assert all(r.training_flights > history > r.judged_flights > 0 for r in rows)
    path = retraining.published_store(spark, small_dir).latest("delay_models")
    for r in rows:
        assert r.promoted == (r.new_rmse < r.old_rmse)
        published = modeling.SavedModels.load(spark, f"{path}/{r.model}")
        assert (published.lr.coefficients == old.lr.coefficients) == (not r.promoted)
    assert modeling.saved_models(spark, small_dir).lr.coefficients == old.lr.coefficients


def test_old_models_stay_without_new_files(spark, small_dir):
    history = read_history(spark, f"{small_dir}/ontime_rows.parquet")
    rows = retraining.retrain(spark, small_dir, history, history.select("source_file").distinct()).collect()
    assert {(r.judged_flights, r.old_rmse, r.new_rmse, r.promoted) for r in rows} == {(0, None, None, False)}
