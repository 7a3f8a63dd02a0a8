"""Exact duplicates by composable polynomial fingerprints.

Texts are equal when they are identical after lower-casing A-Z.  Each text
gets a fingerprint put together from the fingerprints of its chunks, so its
length doesn't matter.  Only texts that share a fingerprint travel, and they
are compared with one text of their group chunk by chunk; texts that differ
although their fingerprints agree form groups of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.rows import keep_rows, row_key, written
from delaycast.llm.texts import CHUNK, FIELDS, LOWER, fingerprints, slices, text_bytes
from delaycast.operators.joins import lookup_join

PRINT = ["fingerprint", "length"]


def _printed(fields: tuple, with_text: bool):
    """Adds fingerprint and length; then the digest of the lower-cased text, or the text itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            data = LOWER[data]
            found = fingerprints(data, bounds[:-1], bounds[1:], fields)
            joined = found[0].copy()
            for part in found[1:]:
                joined = joined << np.uint64(32) | part
            if with_text:
                last = batch.column("text")
            else:
                last = pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(joined.view(np.int64)), pa.array(np.diff(bounds)), last],
                ["doc_id", "row_key", "fingerprint", "length", "text" if with_text else "text_sha256"],
            )

    return run


def same_text(a: memoryview, b: memoryview) -> bool:
    """Whether two texts agree but for the case of A-Z, reading chunk by chunk until they differ."""
    return len(a) == len(b) and all(
        bytes(a[k : k + CHUNK]).lower() == bytes(b[k : k + CHUNK]).lower() for k in range(0, len(a), CHUNK)
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Says of each text whether it equals its group's; texts that don't are passed on."""
    for batch in slices(batches):
        (a, at), (b, bt) = text_bytes(batch.column("text")), text_bytes(batch.column("other"))
        a, b = memoryview(a), memoryview(b)
        same = [same_text(a[at[i] : at[i + 1]], b[bt[i] : bt[i + 1]]) for i in range(batch.num_rows)]
        texts = batch.column("text")
        left = pa.array([None if ok else texts[i].as_py() or "" for i, ok in enumerate(same)], pa.string())
        kept = [batch.column(c) for c in ("doc_id", "row_key", "fingerprint", "length")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(same), left], ["doc_id", "row_key", *PRINT, "same", "text"])


def copy_groups(docs: DataFrame, fields: tuple = FIELDS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, row_key.

    Of equal texts the row with the largest doc_id stays (a null id counts as
    smallest); of repeated rows with that id, one.  Null texts count as empty,
    and all empty texts are equal.  An empty table gives an empty result.
    ``fields`` are the moduli and bases of the fingerprint; any choice gives
    the same result.
    """
    docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key string, fingerprint long, length long"
    prints = written(docs.mapInArrow(_printed(fields, False), f"{key}, text_sha256 string"), "fingerprints")
    shared = written(prints.groupBy(PRINT).count().where("count > 1").drop("count"), "shared-fingerprints")

    # Rows whose text isn't the first of its fingerprint; there are hardly ever any.
    further = []
    texts = lookup_join(docs.mapInArrow(_printed(fields, True), f"{key}, text string"), shared, PRINT, "inner")
    while True:
        # Written first, so that the join below can split a fingerprint that very many texts share.
        one = written(texts.groupBy(PRINT).agg(F.min(F.coalesce("text", F.lit(""))).alias("other")), "first-texts")
        pairs = texts.join(one, PRINT).select("doc_id", "row_key", *PRINT, "text", "other")
        compared = written(pairs.mapInArrow(_compared, f"{key}, same boolean, text string"), "compared-texts")
        if further:
            further[-1] = compared.where("same").select("row_key", F.lit(len(further)).alias("variant")).distinct()
        texts = compared.where("NOT same").drop("same")
        if texts.isEmpty():
            break
        further.append(None)

    group = [*PRINT, "variant"]
    placed = prints.withColumn("variant", F.lit(0))
    if further:
        variants = written(reduce(DataFrame.unionByName, further), "further-variants")
        placed = lookup_join(prints, variants, "row_key").fillna(0, ["variant"])
    alone = lookup_join(placed, shared, PRINT, "left_anti").withColumns(
        {"keep_id": F.col("doc_id"), "keep_key": F.col("row_key"), "group_size": F.lit(1).cast("long"), "copy": F.lit(1)}
    )
    # Repeated rows are counted, and listed again at the end.
    rows = lookup_join(placed, shared, PRINT, "left_semi").groupBy(*group, "doc_id", "row_key", "text_sha256").count()
    best = F.max(F.struct("doc_id", "row_key")).alias("best")
    groups = written(rows.groupBy(group).agg(best, F.sum("count").alias("group_size")), "copy-groups")
    together = lookup_join(rows, groups, group, "inner").select(
        *placed.columns,
        F.col("best.doc_id").alias("keep_id"),
        F.col("best.row_key").alias("keep_key"),
        "group_size",
        F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"),
    )
    each = alone.unionByName(together)
    kept = (F.col("row_key") == F.col("keep_key")) & (F.col("copy") == 1)
    return each.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "row_key")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact duplicates, with all their columns."""
    copies = copy_groups(docs).where("group_size > 1")
    verdicts = copies.groupBy("row_key").agg(F.max("kept").alias("kept"))
    return keep_rows(docs, written(verdicts, "copy-verdicts"))
