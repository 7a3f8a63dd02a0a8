"""Structured Streaming over delivered flight files.

A stream reads each file once, so a manifest that is rewritten in place would
go unnoticed.  New manifest rows are therefore first appended to a folder of
their own, and that folder is what the stream follows.  Every micro-batch joins
its deliveries to their lines, parses them and appends them to a parquet table.
The stream's checkpoint and the table's own log see to it that each delivery
counts once, wherever the stream is stopped.

Which source counts for a file name is decided when the table is read, over all
deliveries so far: a file that is sent again retracts what it replaces.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators.joins import lookup_join
from delaycast.sources import delivered

MANIFEST_SCHEMA = "delivery_id bigint, path string, form string, delivered_at timestamp, size_bytes bigint"
# Deliveries of one micro-batch.
DELIVERIES_PER_BATCH = 100
# Each micro-batch looks through the delivered lines, so a backlog is taken in at most this many.
MOST_BATCHES = 10


@dataclass
class DeliveryStream:
    """Parsed deliveries below ``root``; ``enrich`` adds columns to every parsed line."""

    spark: SparkSession
    root: str
    enrich: Callable[[DataFrame], DataFrame] = lambda parsed: parsed

    def manifest(self) -> DataFrame:
        """Manifest rows that the stream has been given."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")

    def give(self, files: DataFrame, per_batch: int = DELIVERIES_PER_BATCH) -> None:
        """Append manifest rows that are new, oldest first, one file for each micro-batch.

        A batch has ``per_batch`` deliveries, or more if it would take over
        ``MOST_BATCHES`` batches to catch up.
        """
        columns = [F.col(c.name).cast(c.dataType) for c in self.spark.createDataFrame([], MANIFEST_SCHEMA).schema]
        files = files.select(*columns)
        files.limit(0).write.mode("ignore").parquet(f"{self.root}/manifest")
        new = files.join(self.manifest().select("delivery_id"), "delivery_id", "left_anti")
        per_batch = max(per_batch, -(-new.count() // MOST_BATCHES))
        ordered = new.orderBy("delivered_at", "delivery_id").coalesce(1)
        ordered.write.option("maxRecordsPerFile", per_batch).mode("append").parquet(f"{self.root}/manifest")

    def _parsed(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        return self.enrich(delivered.parsed_lines(delivered.classify(delivered.lines_with_sources(lines, files))))

    def catch_up(self, lines: DataFrame) -> DataFrame:
        """Process all that was given and not yet processed; returns the parsed lines that count now."""
        files = self.spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{self.root}/manifest")
        parsed = self._parsed(files, lines)
        query = (
            parsed.writeStream.format("parquet")
            .option("path", f"{self.root}/parsed")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        table = self.spark.read.schema(parsed.schema).parquet(f"{self.root}/parsed")
        sources = delivered.choose_sources(delivered.csv_sources(self.manifest(), table)).where("chosen")
        keys = sources.select("delivery_id", "member_key").checkpoint(eager=True)
        keyed = table.withColumn("member_key", delivered.member_key(F.col("member")))
        return lookup_join(keyed, keys, ["delivery_id", "member_key"], "left_semi")
