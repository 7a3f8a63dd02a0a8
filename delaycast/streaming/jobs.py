"""Streaming jobs over the delivered files of an input folder.

Each job keeps its parsed deliveries in one lasting folder per input folder.  A
run gives the stream what is new in the manifest, lets it catch up and returns
the current result; a job that was stopped goes on where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast import functions as fn
from delaycast.layout import FEATURES, LABEL
from delaycast.operators import cleaning, encoding
from delaycast.plans import modeling
from delaycast.plans.ingest import read_deliveries
from delaycast.plans.store import new_run_dir, write_table
from delaycast.session import dataset_dir
from delaycast.sources import delivered
from delaycast.streaming.deliveries import DELIVERIES_PER_BATCH, DeliveryStream

# Deliveries that the batch-by-batch ingest takes at a time.
SMALL_BATCH = 10


def _current(spark: SparkSession, data_dir: str, job: str, per_batch: int = DELIVERIES_PER_BATCH, **options) -> DataFrame:
    deliveries = read_deliveries(spark, data_dir)
    stream = DeliveryStream(spark, dataset_dir(spark, data_dir, f"{job}-stream"), **options)
    stream.give(deliveries.files, per_batch)
    return stream.catch_up(deliveries.lines)


def _flight_table(spark: SparkSession, data_dir: str, job: str, per_batch: int) -> DataFrame:
    out = new_run_dir(spark, data_dir, job)
    parsed = _current(spark, data_dir, job, per_batch)
    write_table(delivered.quarantined_lines(parsed), f"{out}/quarantine")
    return write_table(delivered.flight_rows(parsed), f"{out}/flights")


def incremental_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table after taking in new deliveries a few at a time; written with its quarantine."""
    return _flight_table(spark, data_dir, "incremental_ingest", SMALL_BATCH)


def stream_ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight table kept current as deliveries stream in; written with its quarantine."""
    return _flight_table(spark, data_dir, "stream_ingest", DELIVERIES_PER_BATCH)


def streaming_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, operated, complete and labelled delivered flights, current."""
    flights = delivered.flight_rows(_current(spark, data_dir, "stream_counts"))
    complete = cleaning.complete_condition(flights, optional=[LABEL])
    counts = {
        "parsed": F.lit(True),
        "operated": F.col("Cancelled") == 0,
        "complete": complete,
        "labelled": complete & F.col(LABEL).isNotNull(),
    }
    totals = flights.agg(*[F.count_if(condition).alias(stage) for stage, condition in counts.items()])
    return totals.unpivot([], list(counts), "stage", "flights")


def with_prediction(parsed: DataFrame, models: modeling.SavedModels) -> DataFrame:
    """Add the linear model's prediction to flights that can be scored; cleaning and range rules are those of batch scoring."""
    derived = {"TotalDepDelay": fn.total_departure_delay(), "DepTimePeriod": encoding.departure_period("CRSDepTime")}
    entries = [models.factors.scaled(i, derived.get(c, F.col(c))) for i, c in enumerate(FEATURES)]
    ready = delivered.accepted() & cleaning.complete_condition(parsed, optional=[LABEL]) & modeling.in_range()
    return parsed.withColumn("prediction", F.when(ready, models.lr.predict(entries)))


def stream_score_arriving_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved linear model, current as files arrive.

    Each saved model has a stream of its own, so after a new training all
    deliveries are scored again.
    """
    models = modeling.saved_models(spark, data_dir)
    bundle = modeling.model_store(spark, data_dir).latest("delay_models").rsplit("/", 1)[-1]
    parsed = _current(spark, data_dir, f"stream_score-{bundle}", enrich=lambda rows: with_prediction(rows, models))
    predictions = delivered.flight_rows(parsed, ("prediction",)).where("prediction IS NOT NULL")
    out = new_run_dir(spark, data_dir, "stream_score")
    return write_table(predictions.select(*modeling.DELIVERY_KEYS, LABEL, "prediction"), f"{out}/predictions")
