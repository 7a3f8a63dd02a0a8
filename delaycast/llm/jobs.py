"""Corpus jobs over a folder of input tables: each applies one operator to a whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm import exact_dedup, lexical_search, line_rules, mixing, packing, quality_trees, repeated_passages, resharding
from delaycast.llm import secret_scan, shingle_join, spelling, token_files, toxicity
from delaycast.llm.rows import written
from delaycast.session import shared_dir, table_path


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "documents"))


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "labels"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 5, 2, 1 in turn and share 150% of all words; none is taken
    more than twice over.
    """
    mixed = mixing.mix(_documents(spark, source_dir), weights=(5, 2, 1), share=1.5, repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 512 to 4096 tokens that hold every document, each with an end mark."""
    # Written first, so that no task holds a tokenizer and a packer at once.
    sizes = written(token_files.token_counts(_documents(spark, source_dir), token_files.read_tokenizer(tokenizer_dir)), "token-counts")
    return packing.pack(sizes)


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_dedup.copy_groups(_documents(spark, source_dir)).drop("row_key")


def write_and_read_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files, and check sums of what the files hold."""
    tokenizer = token_files.read_tokenizer(tokenizer_dir)
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    files = token_files.write_token_files(_documents(spark, source_dir), folder, tokenizer, end_id=2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets and linked parts of credentials in every document."""
    return secret_scan.find_secrets(_documents(spark, source_dir))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, from trees fitted to the quality labels."""
    docs = _documents(spark, source_dir)
    return quality_trees.score_quality(docs, quality_trees.fit_quality(docs, _labels(spark, source_dir)), accept=0.3)


def grade_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity grade and expected severity of every document."""
    docs = _documents(spark, source_dir)
    return toxicity.grade_toxicity(docs, toxicity.fit_toxicity(docs, _labels(spark, source_dir)))


def judge_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it has enough content lines to stay."""
    docs = _documents(spark, source_dir)
    return line_rules.judge_lines(docs, line_rules.fit_lines(docs, _labels(spark, source_dir)))


def find_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of links of every document, for five-word shingles and a similarity of 0.8."""
    return shingle_join.near_copies(_documents(spark, source_dir)).select("doc_id", "class_id", "links")


def reshard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to 24 shards of nearly equal bytes, and tell where each one lies."""
    docs = _documents(spark, source_dir)
    result = resharding.reshard(docs, 24, f"{shared_dir(spark)}/shards-{uuid.uuid4().hex}")
    return resharding.read_shards(docs, result.files).select(
        "doc_id",
        resharding.row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def rank_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(_documents(spark, source_dir), spark.read.parquet(table_path(source_dir, "benchmark")), k=20)


def group_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of six letters or more that occur at least five times, with the spelling each one is a variant of."""
    return spelling.spelling_variants(spelling.word_counts(_documents(spark, source_dir)))


def cut_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps once every run of 100 bytes that occurs earlier is cut."""
    kept = repeated_passages.without_repeats(_documents(spark, source_dir), length=100)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return kept.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
