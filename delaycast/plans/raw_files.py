"""Training and scoring straight from folders of flight files.

The folders hold csv, bzip2 and zip files as they were delivered; no tables
have to exist.  Models are saved per training folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.layout import LABEL
from delaycast.plans import modeling
from delaycast.plans.ingest import ingest, read_deliveries
from delaycast.plans.store import ArtifactStore, new_run_dir, write_table
from delaycast.session import dataset_dir
from delaycast.sources.files import read_flight_files


def flights_of(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flights of the files in a folder, written once."""
    return read_flight_files(spark, folder, new_run_dir(spark, folder, "read_files")).flights


def train_on_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save the delay models on a folder's flights; their comparison.

    Flights whose clock or calendar values are out of range are left out.
    """
    return modeling.train_and_compare(spark, folder, flights_of(spark, folder).where(modeling.in_range()))[0]


def train_and_score(spark: SparkSession, folder: str, flights: DataFrame) -> DataFrame:
    """Train on the labelled flights of a delivery and predict the delay of the others.

    Scaler, components and models are fitted on labelled flights alone and kept
    apart from those of the flight history.  The predictions of each model are
    written below the run's folder.  Returns one row per model: how many flights
    it learnt from and predicted, its parameters, and its quality on the holdout.
    """
    out = new_run_dir(spark, folder, "train_and_score")
    ready, left_out = modeling.scorable(flights)
    write_table(left_out.agg(F.count(F.lit(1)).alias("left_out_for_range")), f"{out}/left_out")
    labelled = F.col(LABEL).isNotNull()
    counts = ready.agg(F.count_if(labelled).alias("labelled"), F.count_if(~labelled).alias("scored")).first()
    store = ArtifactStore(spark, dataset_dir(spark, folder, "delivery_models"))
    report, bundle = modeling.train_and_compare(spark, folder, flights.where(modeling.in_range() & labelled), store)
    models = modeling.SavedModels.load(spark, bundle)
    for name in modeling.MODEL_NAMES:
        write_table(modeling.score(models, ready.where(~labelled), name), f"{out}/predictions_{name}")
    sizes = [F.lit(counts[c]).cast("bigint").alias(f"{c}_flights") for c in ("labelled", "scored")]
    return report.select("model", *sizes, *report.columns[1:])


def train_and_score_files(spark: SparkSession, folder: str) -> DataFrame:
    """``train_and_score`` for the flight files in a folder."""
    return train_and_score(spark, folder, flights_of(spark, folder))


def train_and_score_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``train_and_score`` for the delivered lines in a folder of tables."""
    out = new_run_dir(spark, data_dir, "ingest")
    return train_and_score(spark, data_dir, ingest(read_deliveries(spark, data_dir), out).flights)


def score_files(spark: SparkSession, folder: str, trained_on: str, model_name: str = "lr") -> DataFrame:
    """Predicted delays of a folder's flights, by a model of another folder.

    The models are trained first if none are saved for ``trained_on``.
    """
    modeling.check_model_name(model_name)
    models = modeling.saved_models(spark, trained_on, lambda: flights_of(spark, trained_on))
    out = new_run_dir(spark, folder, f"score_{model_name}")
    return modeling.write_scores(models, flights_of(spark, folder), model_name, out)
