"""The parsed flight history: one row per data line of a loaded monthly file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.layout import HISTORY_SCHEMA


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history table with the declared layout types.

    Columns are selected by name and cast to the declared types, so a table
    written with wider types still reads as the layout; Catalyst prunes and
    pushes filters through the cast-free projection when types already match.
    """
    raw = spark.read.parquet(path)
    cols = []
    for field in HISTORY_SCHEMA.fields:
        c = F.col(field.name)
        if raw.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
