"""Ranges that hold the true arrival delay nine times in ten.

A model learns from some flights; how far it errs on others, by carrier, is
how wide the ranges for new flights must be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.layout import FEATURES, KEYS, LABEL, TEST_FRACTION
from delaycast.operators import cleaning, encoding, splits, stats
from delaycast.operators.joins import lookup_join
from delaycast.plans import modeling
from delaycast.plans.ingest import ingest, read_deliveries
from delaycast.plans.store import ArtifactStore, new_run_dir, write_table
from delaycast.session import dataset_dir, table_path
from delaycast.sources.history import read_history

CALIBRATION_SEED = 20170103
# One in so many training flights measures errors instead of training.
CALIBRATION_PARTS = 5
# Carriers with fewer measured flights use the errors of all carriers.
LEAST_FLIGHTS = 100
# Fewer than this can't tell a range that nine in ten flights keep to.
LEAST_IN_ALL = 9

COLUMNS = [*KEYS, "delivery_id", "role", "UniqueCarrier", LABEL]


def range_widths(errors: DataFrame) -> DataFrame:
    """Half the width of the range for each ``UniqueCarrier``; the row without a carrier is for all others.

    ``errors`` has carrier and absolute ``error`` of flights that the model
    hasn't seen.  Of n errors the one that counts is number 9 (n + 1) / 10,
    rounded up, in ascending order.
    """
    parts = F.array(F.concat(F.lit("of "), "UniqueCarrier"), F.lit("all"))
    values = errors.select(F.explode(parts).alias("part"), F.col("error").alias("value"))
    least = F.when(F.col("part") == "all", LEAST_IN_ALL).otherwise(LEAST_FLIGHTS)
    ranks = values.groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    ranks = ranks.select("part", F.expr("(9 * (n + 1) + 9) div 10").alias("rank")).checkpoint(eager=True)
    carrier = F.when(F.col("part") != "all", F.substring("part", 4, 1_000_000))
    return stats.ranked_values(values, ranks).select(carrier.alias("UniqueCarrier"), F.col("value").alias("width"))


def predict_delay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay and its range for the history and for all newly delivered flights.

    Model, scaler and widths are saved as one unit.  The ranges of delivered
    flights, and the share of test flights within theirs, are written as tables.
    """
    out = new_run_dir(spark, data_dir, "delay_ranges")
    history = read_history(spark, table_path(data_dir, "ontime_rows"))
    factors = modeling.history_statistics(history).factors
    calibrates = splits.fold(KEYS, CALIBRATION_PARTS, CALIBRATION_SEED) == 0
    role = F.when(splits.is_test(KEYS, TEST_FRACTION), "test").when(calibrates, "calibrate").otherwise("fit")
    past = cleaning.clean_flights(history).withColumns({"role": role, "delivery_id": F.lit(None).cast("long")})
    new = modeling.scorable(ingest(read_deliveries(spark, data_dir), f"{out}/ingest").flights)[0].withColumn("role", F.lit("new"))

    def featured(flights: DataFrame) -> DataFrame:
        flights = flights.withColumn("DepTimePeriod", encoding.departure_period("CRSDepTime"))
        return flights.select(*COLUMNS, factors.scale_columns(FEATURES).alias("features_scaled"))

    fit = featured(past.where(F.col("role") == "fit")).withColumns({"is_test": F.lit(False), "fold": splits.fold(KEYS)})
    model = modeling.linear_search(fit, modeling.scaled_entries(), FEATURES).model
    predicted = featured(past).unionByName(featured(new))
    predicted = write_table(
        predicted.select(*COLUMNS, model.predict(modeling.scaled_entries()).alias("prediction")), f"{out}/predictions"
    )
    errors = predicted.where("role = 'calibrate'").select("UniqueCarrier", F.abs(F.col(LABEL) - F.col("prediction")).alias("error"))
    widths = range_widths(write_table(errors, f"{out}/errors"))

    def save(path: str) -> None:
        factors.save(spark, f"{path}/scaler")
        model.save(spark, f"{path}/model")
        widths.write.parquet(f"{path}/widths")

    saved = ArtifactStore(spark, dataset_dir(spark, data_dir, "models")).save("delay_ranges", save)
    widths = spark.read.parquet(f"{saved}/widths")
    common = widths.where("UniqueCarrier IS NULL").first()
    width = F.coalesce("width", F.lit(common.width if common else None).cast("double"))
    ranged = lookup_join(predicted, widths.where("UniqueCarrier IS NOT NULL"), "UniqueCarrier").select(
        *COLUMNS, "prediction", (F.col("prediction") - width).alias("lower"), (F.col("prediction") + width).alias("upper")
    )
    write_table(ranged.where("role = 'new'"), f"{out}/delivered_ranges")
    held = F.avg(F.col(LABEL).between(F.col("lower"), F.col("upper")).cast("int"))
    write_table(ranged.where("role = 'test'").agg(F.count("*").alias("flights"), held.alias("share_within")), f"{out}/coverage")
    return ranged
