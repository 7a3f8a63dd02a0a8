"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a sample takes of each class.
ROWS_PER_CLASS = 8_000


def held_out() -> Column:
    """A fifth of the documents, by the checksum of the id as text; no model is fitted on them."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return checksum % 5 == 0


def usable_labels(labels: DataFrame, column: str) -> DataFrame:
    """One 0/1 ``label`` for each labelled document outside the held-out fifth.

    Rows without id or label don't count; of contradicting labels the larger holds.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull() & ~held_out())
    return rows.groupBy("doc_id").agg(F.max(F.col(column).cast("int")).alias("label"))


def sample(labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """Up to ``rows_per_class`` documents of each label, chosen by the hash of their id.

    ``weight`` is the number of labelled documents that each one stands for, so
    that weighted rows keep the labels' shares however large the input is.
    """
    by_hash = F.xxhash64("doc_id")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    parts = [
        labels.where(F.col("label") == k)
        .orderBy(by_hash, "doc_id")
        .limit(rows_per_class)
        .withColumn("weight", F.lit(max(counts.get(k, 0) / rows_per_class, 1.0)))
        for k in (0, 1)
    ]
    return reduce(DataFrame.unionByName, parts)


def even(weights: np.ndarray) -> np.ndarray:
    """Weights with a mean of 1: a sample counts as many rows as it has."""
    return weights / weights.mean() if len(weights) else weights


def with_labels(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of sampled documents with their labels and weights; a sample is small enough to broadcast."""
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
