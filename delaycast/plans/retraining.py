"""Retraining the delay models once new files have arrived.

New models learn from the merged history.  A tenth of the flights in new files
is kept from them, and each model is published only if it predicts those
flights better than the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.layout import KEYS, LABEL, TEST_FRACTION
from delaycast.operators import cleaning, splits, stats
from delaycast.operators.joins import lookup_join
from delaycast.plans import modeling
from delaycast.plans.ingest import merge_deliveries_into_history
from delaycast.plans.store import ArtifactStore, new_run_dir, write_table
from delaycast.session import dataset_dir, table_path
from delaycast.sources.history import read_history

REPORT_SCHEMA = (
    "model string, training_flights bigint, judged_flights bigint, old_rmse double, new_rmse double, promoted boolean"
)


def published_store(spark: SparkSession, data_dir: str) -> ArtifactStore:
    """Where published models lie: a ``SavedModels`` folder for each model name."""
    return ArtifactStore(spark, dataset_dir(spark, data_dir, "published_models"))


def retrain(spark: SparkSession, data_dir: str, merged: DataFrame, known_files: DataFrame) -> DataFrame:
    """Train on merged flights, judge old and new models, and publish the better of each pair.

    ``known_files`` has the file names (``source_file``, unique) of the history
    that the old models learnt from.  Without flights in new files there is
    nothing to judge by, and the old models stay.
    """
    out = new_run_dir(spark, data_dir, "retrain")
    old = modeling.saved_models(spark, data_dir)
    known = write_table(known_files.withColumn("known", F.lit(True)), f"{out}/known_files")
    judged = F.col("known").isNull() & splits.is_test(KEYS, TEST_FRACTION)
    flights = lookup_join(merged.where(modeling.in_range()), known, "source_file").withColumn("judged", judged).drop("known")
    training = flights.where("NOT judged").drop("judged")
    cleaned = cleaning.clean_flights(flights.where("judged").drop("judged"))
    test = write_table(cleaned.withColumn("delivery_id", F.lit(None).cast("long")), f"{out}/judged")

    store = ArtifactStore(spark, dataset_dir(spark, data_dir, "retrained_models"))
    bundle = modeling.train_and_compare(spark, data_dir, training, store, test_fraction=0.0, correlations=False)[1]
    new = modeling.SavedModels.load(spark, bundle)
    n = cleaning.clean_flights(training).count()
    rows, better = [], {}
    for name in modeling.MODEL_NAMES:
        before, after = (
            stats.regression_quality(modeling.score(models, test, name), LABEL, "prediction").first() for models in (old, new)
        )
        promoted = after.rmse is not None and after.rmse < before.rmse
        better[name] = new if promoted else old
        rows.append((name, n, after.flights, before.rmse, after.rmse, promoted))

    def publish(path: str) -> None:
        for name, models in better.items():
            models.save(spark, f"{path}/{name}")

    published_store(spark, data_dir).save("delay_models", publish)
    return write_table(spark.createDataFrame(rows, REPORT_SCHEMA), f"{out}/report")


def retrain_and_promote_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of old and retrained models on newly delivered flights, and which were published."""
    names = read_history(spark, table_path(data_dir, "ontime_rows")).select("source_file").distinct()
    return retrain(spark, data_dir, merge_deliveries_into_history(spark, data_dir), names)
