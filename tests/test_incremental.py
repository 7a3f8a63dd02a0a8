"""Streamed deliveries end equal to a full ingest, however they arrive and wherever the stream stops."""

import pytest
from pyspark.sql import functions as F

from delaycast.plans import ingest as batch
from delaycast.plans import modeling
from delaycast.sources import delivered
from delaycast.streaming import jobs
from delaycast.streaming.deliveries import DeliveryStream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def growing(spark, small_dir, tmp_path):
    """A folder whose manifest can be replaced by its first deliveries, as one file or as several."""
    folder = str(tmp_path)
    lines = spark.read.parquet(f"{small_dir}/delivered_lines.parquet")
    lines.write.parquet(f"{folder}/delivered_lines.parquet")
    files = spark.read.parquet(f"{small_dir}/delivered_files.parquet")
    rows = files.orderBy("delivered_at", "delivery_id").collect()

    def grow(upto, parts=1):
        manifest = spark.createDataFrame(rows[:upto], files.schema)
        manifest.repartition(parts).write.mode("overwrite").parquet(f"{folder}/delivered_files.parquet")
        return folder

    grow.size = len(rows)
    return grow


@pytest.mark.parametrize("job", [jobs.stream_ingest_flight_files, jobs.incremental_flight_ingest])
def test_a_rewritten_manifest_is_followed(spark, growing, job):
    for upto, parts in ((5, 1), (growing.size, 3), (growing.size, 1)):
        folder = growing(upto, parts)
        assert _rows(job(spark, folder)) == _rows(batch.ingest(batch.read_deliveries(spark, folder)).flights)


def test_a_batch_that_fails_is_repeated_without_loss_or_duplicates(spark, growing, tmp_path):
    folder = growing(growing.size)
    deliveries = batch.read_deliveries(spark, folder)
    stream = DeliveryStream(spark, f"{tmp_path}/stream")
    stream.give(deliveries.files, per_batch=4)
    late = deliveries.files.orderBy(F.desc("delivered_at")).first().delivery_id
    stop = F.when(F.col("delivery_id") == late, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("line_no"))
    stream.enrich = lambda parsed: parsed.withColumn("line_no", stop.cast("int"))
    with pytest.raises(Exception, match="stopped for the test"):
        stream.catch_up(deliveries.lines)
    resumed = DeliveryStream(spark, f"{tmp_path}/stream")
    resumed.give(deliveries.files, per_batch=2)
    parsed = resumed.catch_up(deliveries.lines)
    full = batch.ingest(deliveries)
    assert _rows(delivered.flight_rows(parsed)) == _rows(full.flights)
    assert _rows(delivered.quarantined_lines(parsed)) == _rows(full.quarantine)


def test_predictions_are_those_of_batch_scoring_after_each_training(spark, small_dir, growing):
    folder = growing(growing.size)
    spark.read.parquet(f"{small_dir}/ontime_rows.parquet").write.parquet(f"{folder}/ontime_rows.parquet")
    for _ in range(2):
        streamed, scored = (
            sorted(map(tuple, job(spark, folder).collect()), key=str)
            for job in (jobs.stream_score_arriving_flights, modeling.score_flight_files)
        )
        assert [r[:4] for r in streamed] == [r[:4] for r in scored]
        assert [r[4] for r in streamed] == pytest.approx([r[4] for r in scored])
        history = spark.read.parquet(f"{folder}/ontime_rows.parquet")
        modeling.train_and_compare(spark, folder, history.where("Month < 7"))


def test_a_long_backlog_takes_few_batches(spark, small_dir, tmp_path):
    files = spark.read.parquet(f"{small_dir}/delivered_files.parquet").limit(1)
    backlog = files.drop("delivery_id").crossJoin(spark.range(35).withColumnRenamed("id", "delivery_id"))
    stream = DeliveryStream(spark, f"{tmp_path}/stream")
    stream.give(backlog, per_batch=1)
    filled = stream.manifest().groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()
    assert sum(r.n for r in filled) == 35
    assert len(filled) <= 10
