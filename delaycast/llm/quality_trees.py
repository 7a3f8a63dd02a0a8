"""Text quality from document statistics, by histogram gradient-boosted trees.

Trees are grown on binned statistics of a bounded labelled sample: each level
sums gradients by node, statistic and bin, and takes the best cut.  All trees
have the same depth and lie in flat arrays, so scoring a batch of documents is
one array lookup per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from delaycast.llm.labelled import ROWS_PER_CLASS, even, held_out, sample, usable_labels, with_labels
from delaycast.llm.texts import repeats, slices, span_hashes, spans, text_bytes, totals, windows

BINS = 32
DEPTH = 4
TREES = 80
RATE = 0.15
# Added to the sum of second derivatives of a leaf.
SHRINK = 2.0

SYMBOLS = b"#*$%&|<>"
CLASSES = {
    "symbols": SYMBOLS,
    "exclamations": b"!",
    "stops": b".,;:?",
    "upper": bytes(range(65, 91)),
    "digits": b"0123456789",
    "lines": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
    "markup": b"{}[]()=_\\/~^@",
}
STATISTICS = [*CLASSES, "length", "word_length", "longest_word", "new_words", "repeated_windows", "repeated_lines"]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; all zero for an empty one."""
    data, bounds = text_bytes(texts)
    size = np.maximum(np.diff(bounds), 1)
    columns = []
    for members in CLASSES.values():
        member = np.zeros(256, np.uint8)
        member[list(members)] = 1
        columns.append(totals(member[data], bounds) / size)
    starts, ends = spans(data, bounds)
    words = np.searchsorted(starts, bounds)
    text = np.repeat(np.arange(len(size)), np.diff(words))
    count = np.maximum(np.diff(words), 1)
    hashes = span_hashes(data, starts, ends)
    longest = np.zeros(len(size))
    np.maximum.at(longest, text, ends - starts)
    pairs, places = windows(hashes, words, 3)
    lines = np.zeros(256, bool)
    lines[10] = True
    line_starts, line_ends = spans(data, bounds, lines)
    line_text = np.searchsorted(bounds, line_starts, "right") - 1
    columns += [
        np.log1p(np.diff(bounds)),
        totals(ends - starts, words) / count,
        np.log1p(longest),
        1 - np.bincount(text, repeats(hashes, text)[1], len(size)) / count,
        np.bincount(text[places], repeats(pairs, text[places])[0], len(size)) / count,
        np.bincount(line_text, repeats(span_hashes(data, line_starts, line_ends), line_text)[1], len(size))
        / np.maximum(np.bincount(line_text, minlength=len(size)), 1),
    ]
    return np.stack(columns, axis=1) * (np.diff(bounds) > 0)[:, None]


class Trees(NamedTuple):
    """Trees of one depth, node k's children at 2k + 1 and 2k + 2."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (rows[each, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Fit trees to weighted 0/1 labels; with one class or no rows the score is constant."""
    inner = 2**depth - 1
    rate = (weights @ labels + 1) / (weights.sum() + 2)
    start = float(np.log(rate / (1 - rate)))
    if len(np.unique(labels)) < 2:
        return Trees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    width = rows.shape[1]
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], "left") for f in range(width)], axis=1)
    total = np.full(len(rows), start)
    found: list[tuple] = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = weights * (labels - p), weights * p * (1 - p)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * width + np.arange(width)) * BINS + binned).ravel()
            shape = (nodes, width, BINS)
            g, h = (np.bincount(cell, np.repeat(x, width), nodes * width * BINS).reshape(shape).cumsum(2) for x in (slope, bend))
            rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = g**2 / (h + SHRINK) + rest_g**2 / (rest_h + SHRINK)
            gain[:, :, -1] = g[:, :, -1] ** 2 / (h[:, :, -1] + SHRINK)
            best = gain.reshape(nodes, -1).argmax(1)
            f, b = best // BINS, best % BINS
            feature[first : first + nodes] = f
            cut[first : first + nodes] = np.where(b < BINS - 1, cuts[f, np.minimum(b, BINS - 2)], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, bend))
        leaf = RATE * g / (h + SHRINK)
        total += leaf[node - inner]
        found.append((feature, cut, leaf))
    return Trees(start, *(np.stack(x) for x in zip(*found)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = statistics(batch.column("text"))
        values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.record_batch([batch.column("label"), batch.column("weight"), values], ["label", "weight", "row"])


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> Trees:
    """Trees for ``labels.quality``, fitted on up to ``rows_per_class`` documents of each label."""
    chosen = with_labels(docs, sample(usable_labels(labels, "quality"), rows_per_class))
    found = chosen.select("label", "weight", "text").mapInArrow(_measured, "label int, weight double, row array<double>").toArrow()
    rows = found.column("row").combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    y, weights = (found.column(c).to_numpy() for c in ("label", "weight"))
    order = np.lexsort((*rows.T, y))  # the order in which rows arrive doesn't matter
    return grow(rows[order], y[order].astype(float), even(weights[order]))


def _scored(trees: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = trees.score(statistics(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(score)], ["doc_id", "held_out", "score"])

    return run


def score_quality(docs: DataFrame, trees: Trees, accept: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), and predicted, 1 from ``accept`` on.

    Only the text counts.  Null texts count as empty, and empty texts have a score too.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = rows.mapInArrow(_scored(trees), f"doc_id {kind}, held_out boolean, score double")
    return scored.selectExpr("*", f"cast(score >= {accept} AS int) AS predicted")
