"""Ranked lexical search: the documents that match each item best.

Items are searched in tiles.  A tile's distinct terms are its compact
vocabulary; documents are reduced to how often they hold each of these terms.
Scores are then products of dense matrices, items by terms times terms by
documents, in 64-bit floats.  The vocabulary is cut so that no partial sum
reaches 2**53, which keeps every product exact.  Each task keeps the best
documents of every item, ties included, and only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.rows import written
from delaycast.llm.texts import LOWER, cut_out, runs, slices, text_bytes

# Bytes that terms consist of: digits, letters and everything outside ASCII.
TERM = np.zeros(256, bool)
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# Items searched in one pass over the documents.
ITEMS = 1000
# Documents scored at a time.
DOCS = 2048
# A term's impact on a document's score stays below this.
IMPACT = 1_000_000
NO_ID = np.iinfo(np.int64).min

COUNTED = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"


def terms(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All terms, with A-Z lower-cased, and the n + 1 bounds of each text's terms."""
    data, bounds = text_bytes(texts)
    inside = TERM[data]
    starts, ends = runs(inside, bounds)
    return cut_out(LOWER[data], inside, ends - starts), np.searchsorted(starts, bounds)


def _occurrences(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, vocabulary index and count of each known term of a text; and all terms of each text."""
    found, bounds = terms(texts)
    at = pc.index_in(found, value_set=vocabulary)
    known = at.is_valid().to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[known]
    pairs, counts = np.unique(text * len(vocabulary) + at.drop_null().to_numpy(), return_counts=True)
    return pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1), counts, np.diff(bounds)


def _counted(vocabulary: pa.Array):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, term, counts, n = _occurrences(batch.column("text"), vocabulary)
            bounds = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (term, counts)]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])

    return run


def _document_counts(size: int):
    """How many documents hold each term, for every batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
            yield pa.record_batch([pa.array(np.arange(size, dtype=np.int32)), pa.array(held)], ["term", "documents"])

    return run


def exact_tiles(weights: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Cut a matrix of items by terms into tiles whose products with any impacts stay below 2**53.

    A term that is too heavy by itself is spread over several tiles.
    """
    most = (1 << 53) // IMPACT - 1
    rest, first = weights.copy(), 0
    while first < rest.shape[1]:
        sums = np.cumsum(rest[:, first:], axis=1).max(axis=0)
        last = first + int(np.searchsorted(sums, most, "right"))
        if last == first:
            part = np.minimum(rest[:, first : first + 1], most)
            rest[:, first : first + 1] -= part
            yield slice(first, first + 1), part.astype(np.float64)
        else:
            yield slice(first, last), rest[:, first:last].astype(np.float64)
            first = last


def _best(item: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each item: highest score first, equal scores by id."""
    order = np.lexsort((doc_id, -score, item))
    item = item[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    order = order[rank < k]
    return item[rank < k], doc_id[order], score[order]


def _scored(weights: np.ndarray, documents: int, all_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = list(exact_tiles(weights))
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in (b.slice(first, DOCS) for b in batches for first in range(0, b.num_rows, DOCS)):
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())])
            doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 75 + 25 * batch.column("n").to_numpy() * documents // max(all_terms, 1)
            impacts = np.zeros((weights.shape[1], batch.num_rows))
            impacts[term, doc] = 1_000_000_000 * tf // (1000 * tf + 12 * length[doc])
            scores = sum((part @ impacts[at]).astype(np.int64) for at, part in tiles)
            least = np.ones((len(weights), 1), np.int64)
            if batch.num_rows > k:  # a document as good as the k-th best may still win by its id
                least = np.maximum(np.partition(scores, -k, axis=1)[:, [-k]], 1)
            item, at = np.nonzero(scores >= least)
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()[at]
            new = item, ids, scores[item, at]
            best = _best(*(np.concatenate(x) for x in zip(best, new)), k)
        ids = pa.array(best[1], mask=best[1] == NO_ID)
        yield pa.record_batch([pa.array(best[0].astype(np.int32)), ids, pa.array(best[2])], ["item", "doc_id", "score"])

    return run


def _search_tile(docs: DataFrame, items: list, id_type: str, k: int) -> DataFrame:
    """The best documents of a bounded list of items."""
    spark = docs.sparkSession
    texts = pa.array([r.text for r in items], pa.string())
    vocabulary = terms(texts)[0].unique()
    item, term, counts, _ = _occurrences(texts, vocabulary)
    counted = written(docs.select("doc_id", "text").mapInArrow(_counted(vocabulary), COUNTED), "term-counts")
    documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.mapInArrow(_document_counts(len(vocabulary)), "term int, documents long")
    df = {r.term: r.documents for r in held.groupBy("term").agg(F.sum("documents").alias("documents")).collect()}
    rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df.get(t, 0) + 1))) for t in range(len(vocabulary))]
    weights = np.zeros((len(items), len(vocabulary)), np.int64)
    weights[item, term] = counts * np.array(rarity, np.int64)[term]

    found = counted.where(F.size("terms") > 0).mapInArrow(_scored(weights, documents, all_terms, k), FOUND)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], f"item int, item_id {id_type}")
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Returns item_id, rank, doc_id and score, in integers throughout; only
    scores above 0 count, and equal scores rank by ascending doc_id, a null id
    first.  Null and empty texts have no terms: such items find nothing and
    such documents aren't found.  Repeated rows are ranked each for itself.
    Documents are read once for every ``ITEMS`` items.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    wanted = items.select("item_id", "text")
    tiles = -(-wanted.count() // ITEMS)
    if tiles < 2:
        found = [_search_tile(docs, rows, id_type, k) for rows in [wanted.collect()] if rows]
    else:
        tile = F.pmod(F.xxhash64("item_id", "text"), F.lit(tiles))
        found = [_search_tile(docs, rows, id_type, k) for t in range(tiles) if (rows := wanted.where(tile == t).collect())]
    empty = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found, empty)
