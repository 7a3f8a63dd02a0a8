"""Round trips through files, and the corpus pipeline stage by stage, on odd rows."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from delaycast.llm import jobs, line_rules, quality_trees, resharding, secret_scan, token_files, toxicity


@pytest.fixture()
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_shards_hold_all_rows_in_gapless_slots(spark, odd_documents, scratch):
    # Many rows with equal sizes beside the odd ones, in files of unequal size.
    more = spark.range(3000).selectExpr("id + 100 AS doc_id", "repeat('x', 40) AS text")
    docs = odd_documents.where("doc_id IS NULL OR doc_id != 7").unionByName(more, allowMissingColumns=True)
    docs.repartition(5, "doc_id").write.parquet(f"{scratch}/old")
    old = spark.read.schema(docs.schema).parquet(f"{scratch}/old")
    result = resharding.reshard(old, 3, f"{scratch}/new")
    shards = resharding.read_shards(old, result.files)
    assert rows_of(shards.select(old.columns)) == rows_of(old)
    sizes = []
    for r in shards.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots"), F.sum(resharding.row_size()).alias("bytes")).collect():
        assert r.slots == list(range(len(r.slots)))
        sizes.append(r.bytes)
    assert len(sizes) == 3 and max(sizes) < 1.05 * min(sizes)


def test_an_empty_corpus_has_no_shards(spark, no_documents, scratch):
    no_documents.write.parquet(f"{scratch}/none")
    docs = spark.read.schema(no_documents.schema).parquet(f"{scratch}/none")
    result = resharding.reshard(docs, 3, f"{scratch}/new")
    assert resharding.read_shards(docs, result.files).count() == 0


def test_token_files_give_back_all_ids(odd_documents, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    tokenizer = Tokenizer.from_str(text)
    files = token_files.write_token_files(odd_documents, f"{scratch}/tokens", text, end_id=2)
    found = token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("sum")).collect()
    expected = Counter()
    for r in odd_documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected[r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r["sum"]) for r in found) == expected
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    named = [r.doc_id for r in sorted(found, key=lambda r: r.start) if r.doc_id is not None]
    assert named == sorted(named)


def test_sequences_are_measured_in_tokens(spark, odd_documents, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # A made-up long text without white space.
    unbroken = spark.range(1).selectExpr("100 AS doc_id", "concat_ws('-', sequence(1, 5000)) AS text")
    docs = odd_documents.unionByName(unbroken, allowMissingColumns=True)
    docs.write.parquet(f"{scratch}/documents.parquet")
    expected = Counter()
    for r in docs.collect():
        expected[r.doc_id] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
    for packed in (jobs.pack_documents(spark, scratch), corpus_pipeline.pack_sequences(spark, docs, scratch)):
        held = Counter()
        for r in packed.collect():
            assert r.used <= r.length <= 4096
            for doc, size in zip(r.doc_ids, r.sizes):
                held[doc] += size
        assert held == expected


def test_every_odd_row_gets_a_verdict(odd_documents, no_labels):
    ids = Counter(r.doc_id for r in odd_documents.collect())
    results = [
        secret_scan.find_secrets(odd_documents),
        quality_trees.score_quality(odd_documents, quality_trees.fit_quality(odd_documents, no_labels)),
        toxicity.grade_toxicity(odd_documents, toxicity.fit_toxicity(odd_documents, no_labels)),
        line_rules.judge_lines(odd_documents, line_rules.fit_lines(odd_documents, no_labels)),
    ]
    for result in results:
        rows = result.collect()
        assert Counter(r.doc_id for r in rows) == ids
        assert all(r[c] is not None for r in rows for c in result.columns if c != "doc_id")


@pytest.mark.parametrize("table", ["odd_documents", "no_documents"])
def test_pipeline_stages_take_odd_and_empty_tables(spark, request, no_labels, scratch, table):
    docs = request.getfixturevalue(table)
    no_labels.write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, scratch)
    assert (packed.count() > 0) == (table == "odd_documents")
    assert packed.where("used > length").count() == 0
