"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept.  Its result is
written to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaycast.llm import exact_dedup, mixing, packing, shingle_join, token_files, toxicity
from delaycast.llm.rows import written
from delaycast.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model fitted on the labelled ones."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return shingle_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each source's documents as often as its share of the mix asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences that hold the tokens of all documents, each with an end mark."""
    return packing.pack(written(token_files.token_counts(docs, token_files.read_tokenizer()), "token-counts"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of the documents in a folder of tables."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name)
    return docs
