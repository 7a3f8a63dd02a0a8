"""Documents whose sets of five-word shingles are similar, found with a MinHash LSH forest.

Every text gets one label per tree: a sequence of MinHash values.  Each tree is a
trie of these labels, and texts on one branch are candidates.  The search starts
with long prefixes, that is with small branches high up, and shortens them: each
time only texts from different twigs of a branch are new to each other.  It ends
once links as close to the similarity limit as any pair seen so far are found with
the target recall.  Candidates are verified exactly, on their whole shingle sets.

Equal texts are one node.  Branches with the same texts are searched once, and
large branches in blocks, each pair of blocks apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.components import components
from delaycast.llm.rows import keep_rows, text_key, written
from delaycast.llm.texts import LOWER, mixed, slices, span_hashes, spans, text_bytes, windows
from delaycast.operators.joins import lookup_join

WORDS = 5
SIMILARITY = 0.8
TREES = 16
# Values in a label: the longest prefix that texts are matched by.
DEPTH = 5
RECALL = 0.999
# Pairs this little below the similarity limit also tell that links close to it are likely.
MARGIN = 0.05
# Seeing no pair close to the limit counts only where each would be seen with this probability.
SURE = 0.99
# Texts of a large branch that are compared with another such block at a time.
BLOCK = 256


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five lower-cased words, and the text of each.

    A text of one to four words has one shingle, an empty one none.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends = spans(data, bounds)
    words = np.searchsorted(starts, bounds)
    hashes = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
    found, places = windows(hashes, words, WORDS)
    short = np.diff(words)[text] < WORDS
    place = np.arange(len(hashes)) - words[text]
    salted = mixed(hashes[short] + place[short].astype(np.uint64))
    firsts = np.flatnonzero(place[short] == 0)
    whole = np.add.reduceat(salted, firsts) if len(firsts) else salted
    all_found, of = np.concatenate([found, mixed(whole)]), np.concatenate([text[places], text[short][firsts]])
    order = np.argsort(of, kind="stable")
    return all_found[order], of[order]


def labels(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and the labels of all trees of each, as bytes."""
    texts, firsts = np.unique(text, return_index=True)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = mixed(np.arange(1, 2 * TREES * DEPTH + 1)).astype(np.uint32) | np.uint32(1)
    out = np.zeros((len(texts), TREES * DEPTH), ">u2")
    for k in range(out.shape[1]) if len(texts) else ():
        value = short * factors[2 * k]
        value ^= value >> np.uint32(15)
        value *= factors[2 * k + 1]
        least = np.minimum.reduceat(value, firsts)
        out[:, k] = (least * np.uint32(2654435761)) >> np.uint32(16)
    return texts, out


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, found = labels(*shingles(batch.column("text")))
        at = np.full(batch.num_rows, -1)
        at[texts] = np.arange(len(texts))
        kept = pa.array([found[k].tobytes() if k >= 0 else None for k in at], pa.binary())
        yield pa.record_batch([batch.column("doc_id"), batch.column("key"), kept], ["doc_id", "key", "label"])


def chance(similarity: float, prefix: int) -> float:
    """Probability that two texts of some similarity share a prefix in at least one tree."""
    return 1 - (1 - similarity**prefix) ** TREES


def _candidates(texts: DataFrame, prefix: int) -> DataFrame:
    """For each text with new company on a branch: its branches and twigs, one branch of each set of equal ones.

    A twig is what a branch was at the prefix before; texts on the same twig have been compared.
    At the longest prefix every text is a twig of its own.
    """
    width = 2 * DEPTH
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    each = texts.select("key", "label", tree)
    branch, twig = (F.xxhash64("tree", F.expr(f"substring(label, tree * {width} + 1, {2 * n})")) for n in (prefix, prefix + 1))
    each = each.select("key", "tree", branch.alias("branch"), (F.xxhash64("key") if prefix == DEPTH else twig).alias("twig"))
    mark = F.xxhash64("key")
    sizes = each.groupBy("tree", "branch").agg(
        F.count("*").alias("n"), F.bit_xor(mark).alias("x"), F.min(mark).alias("m"), F.min("twig").alias("low"), F.max("twig").alias("high")
    )
    one = sizes.where("low < high").groupBy("n", "x", "m").agg(F.min(F.struct("tree", "branch")).alias("one"))
    kept = written(one.select("one.branch", "n"), "branches")
    found = lookup_join(each, kept, "branch", "inner").groupBy("key")
    return written(found.agg(F.collect_list(F.struct("tree", "branch", "twig", "n")).alias("branches")), "candidates")


def _pairs_of_blocks(docs: DataFrame, texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The texts to compare, once for each pair of blocks they are in."""
    keyed = docs.select(text_key().alias("key"), "text")
    bodies = lookup_join(keyed, candidates.select("key"), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    rows = bodies.join(candidates, "key").join(texts.select("key", "copies", "label"), "key")
    rows = rows.select("key", "copies", "label", "text", F.explode("branches").alias("at"))
    blocks = F.ceil(F.col("at.n") / BLOCK)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key"), blocks))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return rows.select("at.branch", low, high, "block", "at.twig", "at.tree", "label", "key", "copies", "text")


class _Group:
    """The texts of one pair of blocks of one branch, sorted by block and twig, and the links found between them."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, copies: np.ndarray, twigs: np.ndarray, tree: int, prefix: int):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        known, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(known), np.int32)
        self.labels, self.copies, self.twigs = labels, copies, twigs
        self.tree, self.prefix = tree, prefix
        n = len(sets)
        self.links = np.zeros(n, np.int64)
        self.root = list(range(n))
        self.least = 1.0

    def top(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def search(self, split: int | None, similarity: float) -> None:
        """Compare all texts on different twigs: within one block, or those before ``split`` with the others."""
        n = len(self.links)
        for i in range(n if split is None else split):
            if split is None:
                self.compare(i, int(np.searchsorted(self.twigs, self.twigs[i], "right")), n, similarity)
            else:
                same, after = (split + int(np.searchsorted(self.twigs[split:], self.twigs[i], side)) for side in ("left", "right"))
                self.compare(i, split, same, similarity)
                self.compare(i, after, n, similarity)

    def compare(self, i: int, first: int, last: int, similarity: float) -> None:
        """Link text i to those from ``first`` to ``last``, unless the pair was met before or is met in an earlier tree."""
        if first >= last:
            return
        mine = self.flat[self.starts[i] : self.starts[i] + self.sizes[i]]
        self.mark[mine] = 1
        at, end = self.starts[first], self.starts[last - 1] + self.sizes[last - 1]
        shared = np.add.reduceat(self.mark[self.flat[at:end]], self.starts[first:last] - at)
        self.mark[mine] = 0
        alike = shared / (self.sizes[i] + self.sizes[first:last] - shared)
        close = alike[alike >= similarity - MARGIN]
        self.least = min(self.least, close.min(initial=1.0))
        others = first + np.flatnonzero(alike >= similarity)
        same = self.labels[others] == self.labels[i]
        new = same[:, :, : self.prefix].all(2).argmax(1) == self.tree
        if self.prefix < DEPTH:
            new &= ~same[:, :, : self.prefix + 1].all(2).any(1)
        others = others[new]
        if len(others):
            self.links[i] += self.copies[others].sum()
            self.links[others] += self.copies[i]
            for j in others.tolist():
                a, b = sorted((self.top(i), self.top(j)))
                self.root[b] = a


def _verified(prefix: int, similarity: float):
    """Exact links within whole groups, and the least similarity close to the limit; rows arrive sorted by group, block and twig."""

    def groups(rows: pa.RecordBatch, cuts: list[int]) -> pa.RecordBatch:
        sets: list[np.ndarray] = []
        for part in slices([rows]):
            hashes, text = shingles(part.column("text"))
            sets += [np.unique(s) for s in np.split(hashes, np.searchsorted(text, np.arange(1, part.num_rows)))]
        labels = np.frombuffer(b"".join(rows.column("label").to_pylist()), ">u2").reshape(-1, TREES, DEPTH)
        low, high, block, twig, tree, copies = (rows.column(c).to_numpy() for c in ("low", "high", "block", "twig", "tree", "copies"))
        out, least = [], 1.0
        for a, b in zip(cuts, cuts[1:]):
            group = _Group(sets[a:b], labels[a:b], copies[a:b], twig[a:b], tree[a], prefix)
            group.search(int(np.searchsorted(block[a:b], high[a])) if low[a] < high[a] else None, similarity)
            out += [(a + i, group.links[i], a + group.top(i)) for i in np.flatnonzero(group.links)]
            least = min(least, group.least)
        node, links, root = (np.array(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
        keys = rows.column("key")
        # The last row names no text; it has the least similarity.
        node, root = (pa.array([*k.tolist(), None], pa.int64()) for k in (node, root))
        leasts = pa.array([*[None] * (len(node) - 1), least], pa.float64())
        counts = pa.array([*links.tolist(), 0], pa.int64())
        return pa.record_batch([keys.take(node), counts, keys.take(root), leasts], ["node", "links", "other", "least"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in slices(batches):
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            group = np.stack([rows.column(c).to_numpy() for c in ("branch", "low", "high")])
            cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1
            if len(cuts):
                yield groups(rows.slice(0, cuts[-1]), [0, *cuts.tolist()])
                waiting = [rows.slice(cuts[-1])]
        if waiting:
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            yield groups(rows, [0, rows.num_rows])

    return run


def _links(docs: DataFrame, texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links of all prefixes, from the longest to the first that reaches the recall."""
    found, least = [], 1.0
    for prefix in range(DEPTH, 0, -1):
        rows = _pairs_of_blocks(docs, texts, _candidates(texts, prefix))
        dealt = rows.repartition("branch", "low", "high").sortWithinPartitions("branch", "low", "high", "block", "twig")
        links = written(dealt.mapInArrow(_verified(prefix, similarity), "node binary, links long, other binary, least double"), "links")
        found.append(links.where("node IS NOT NULL").drop("least"))
        least = min(least, links.agg(F.min("least")).first()[0] or 1.0)
        if chance(similarity, prefix) >= SURE and chance(max(least, similarity), prefix) >= recall:
            break
    return reduce(DataFrame.unionByName, found)


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, links, key, kept_key.

    ``links`` counts the other documents whose shingle sets have at least the
    given Jaccard similarity, copies included.  ``class_id`` is the least doc_id
    among all documents joined by links, directly or through others.  A text of
    one to four words has one shingle; null and empty texts have none, link to
    nothing and are classes of their own.  ``key`` names the text, ``kept_key``
    the text of the document with the class's id.  A recall that no prefix can
    reach for the given similarity is refused.
    """
    if chance(similarity, 1) < max(recall, SURE):
        raise ValueError(f"links of similarity {similarity} can't be found with a recall of {recall}: at most {chance(similarity, 1):.4f}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", text_key().alias("key"), "text")
    rows = written(keyed.mapInArrow(_labelled, f"doc_id {kind}, key binary, label binary"), "labels")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    filled = rows.where("label IS NOT NULL").groupBy("key")
    texts = written(filled.agg(F.first("label").alias("label"), F.count("*").alias("copies"), first), "texts")

    links = _links(docs, texts, similarity, recall)
    counts = links.groupBy(F.col("node").alias("key")).agg(F.sum("links").alias("links"))
    roots = components(links.select("node", "other")).withColumnRenamed("node", "key")
    linked = texts.drop("label").join(counts.join(roots, "key"), "key", "left").where("links IS NOT NULL OR copies > 1")
    linked = written(linked.withColumn("root", F.coalesce("root", "key")), "linked-texts")
    classes = written(linked.groupBy("root").agg(F.min("first").alias("best")), "roots")
    found = lookup_join(linked, classes, "root").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "best"
    )
    placed = lookup_join(rows.drop("label"), written(found, "classes"), "key")
    return placed.select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        "key",
        F.coalesce("best.key", "key").alias("kept_key"),
    )


def drop_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """One document of each class, that with the least doc_id, with all its columns."""
    found = near_copies(docs, **settings).where("links > 0")
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("key") == F.col("kept_key"))
    name = F.concat_ws(":", F.col("doc_id").cast("string"), F.hex("key"))
    return keep_rows(docs, written(found.select(name.alias("row_key"), kept.alias("kept")).distinct(), "near-copies"))
