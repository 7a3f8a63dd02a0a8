"""Naming rows of a corpus whose ids may repeat or be missing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.operators.joins import lookup_join
from delaycast.session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder on shared storage and read it back.

    Later reads don't repeat the work, and lost executors take nothing along.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    """Names a text: rows with equal texts share it; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def row_key() -> Column:
    """Names a document by id and text; only repeated rows share it."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(text_key()))


def keep_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that verdicts keep, with their own columns.

    ``verdicts`` has one row per row key that needs a decision: ``row_key`` and
    ``kept``.  Of repeated rows with a kept key one stays.  Documents without a
    verdict stay as they are.
    """
    named = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    found = lookup_join(named, verdicts.select("row_key", "kept"), "row_key")
    decided = found.where("kept").dropDuplicates(["row_key"])
    return found.where("kept IS NULL").unionByName(decided).select("doc.*")
