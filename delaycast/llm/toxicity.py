"""Grades of toxicity by cumulative-link ordinal regression.

One set of weights over words, their beginnings and, where words run together,
their characters serves all grades; the grades differ only in their thresholds: P(grade > k) = s(weights . x - cut[k])
with ascending cuts.  The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.labelled import ROWS_PER_CLASS, even, sample, usable_labels, with_labels
from delaycast.llm.rows import written
from delaycast.llm.texts import LOWER, mixed, slices, span_hashes, spans, text_bytes, windows

# Features are hashed into this many places.
PLACES = 1 << 20
# Beginnings of words, in bytes; the last also stands for whole words up to that length.
BEGINNINGS = (4, 5, 6, 7, 8)
# Words with more bytes than this, or in scripts that may lack spaces, are also read in runs of so many characters.
LONG = 24
RUNS = (2, 3, 4)
# Features that tell toxic from other documents best, of which the weights are fitted.
FEATURES = 3_000
STEPS = 400
PENALTY = 1e-4

LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def character_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short runs of characters within words that may hold several, and the word of each."""
    # Characters of three bytes or more begin at 0xE0: among them are all scripts written without spaces.
    wide = np.concatenate([[0], np.cumsum(data >= 0xE0)])
    words = np.flatnonzero((ends - starts > LONG) | (wide[ends] > wide[starts]))
    sizes = ends[words] - starts[words]
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(word)) + np.repeat(starts[words] - np.cumsum(sizes) + sizes, sizes)
    letters = data[at]
    firsts = np.flatnonzero((letters & 0xC0) != 0x80)
    if not len(firsts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(letters)) - np.repeat(firsts, np.diff([*firsts, len(letters)]))
    characters = np.add.reduceat(letters.astype(np.uint64) << (8 * place).astype(np.uint64), firsts)
    bounds = np.searchsorted(word[firsts], np.arange(len(words) + 1))
    found = [windows(characters, bounds, n) for n in RUNS]
    hashes = np.concatenate([mixed(h + np.uint64(n)) for n, (h, _) in zip(RUNS, found)])
    return hashes, words[word[firsts]][np.concatenate([first for _, first in found])]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and text of every word, its beginnings and its runs of characters, and the number of words of each text."""
    data, bounds = text_bytes(texts)
    starts, ends = spans(data, bounds, ~LETTERS)
    text = np.searchsorted(bounds, starts, "right") - 1
    words = np.bincount(text, minlength=len(bounds) - 1)
    data = LOWER[data]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    letters = padded[starts[:, None] + np.arange(8)]
    letters[np.arange(8) >= (ends - starts)[:, None]] = 0
    found, of = [], []
    for k in BEGINNINGS:
        part = letters.copy()
        part[:, k:] = 0
        here = (ends - starts > k) | (k == 8)
        key = mixed(part[here].view(np.uint64).ravel() + np.uint64(k))
        found.append((key >> np.uint64(44)).astype(np.int64))
        of.append(text[here])
    longer = ends - starts > 8
    runs, word = character_runs(data, starts, ends)
    for hashes, texts_of in ((span_hashes(data, starts[longer], ends[longer]), text[longer]), (runs, text[word])):
        found.append((hashes >> np.uint64(44)).astype(np.int64))
        of.append(texts_of)
    return np.concatenate(found), np.concatenate(of), words


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that have a feature, summed over the task."""
    having = np.zeros((2, PLACES), np.int64)
    for batch in slices(batches):
        label = batch.column("label").to_numpy()
        found, text, _ = features(batch.column("text"))
        once = np.unique(text * PLACES + found)
        for k in (0, 1):
            having[k] += np.bincount(once[label[once // PLACES] == k] % PLACES, minlength=PLACES)
    used = np.flatnonzero(having.sum(0))
    yield pa.record_batch([pa.array(used), *(pa.array(h[used]) for h in having)], ["feature", "other", "toxic"])


def telling_features(docs: DataFrame, n: int = FEATURES) -> np.ndarray:
    """Features by how much more often the toxic documents of a labelled sample have them than the others."""
    counts = docs.select("label", "text").mapInArrow(_counted, "feature long, other long, toxic long")
    summed = counts.groupBy("feature").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5))
    totals = docs.groupBy().agg(F.sum("label").alias("t"), F.count("*").alias("n")).first()
    usual = float(np.log(((totals.t or 0) + 0.5) / ((totals.n - (totals.t or 0)) + 0.5)))
    weight = (F.col("toxic") * (ratio - usual)).alias("weight")
    best = summed.select("feature", weight).where("weight > 3").orderBy(F.desc("weight"), "feature").limit(n)
    return np.sort(np.array([r.feature for r in best.collect()], np.int64))


class Grades(NamedTuple):
    """Weights of the features, shared by all grades, and the grades' cuts."""

    features: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def inputs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sparse inputs: text, place in ``features``, and the feature's weight in the text."""
        found, text, words = features(texts)
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        known = self.features[place] == found
        cell, count = np.unique(text[known] * len(self.features) + place[known], return_counts=True)
        text, place = np.divmod(cell, len(self.features))
        return text, place, np.log1p(count * 100 / (words[text] + 20))

    def above(self, text: np.ndarray, place: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """P(grade > k) for each text and k."""
        level = np.bincount(text, self.weights[place] * value, n)
        return 1 / (1 + np.exp(np.clip(self.cuts - level[:, None], -60, 60)))


def fit_cumulative_link(
    model: Grades, text: np.ndarray, place: np.ndarray, value: np.ndarray, grades: np.ndarray, weights: np.ndarray
) -> Grades:
    """Maximum penalised likelihood of weighted texts by gradient steps (Adam); cuts stay in order."""
    top = len(model.cuts)
    beyond = grades[:, None] > np.arange(top)
    share = np.clip(weights @ beyond / weights.sum(), 1e-3, 1 - 1e-3)
    first = np.log(1 / share - 1)
    # A first cut and the logs of the steps to the next ones.
    x = np.concatenate([model.weights, first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    width, n = len(model.features), len(grades)
    for step in range(1, STEPS + 1):
        cuts = x[width] + np.concatenate([[0], np.cumsum(np.exp(x[width + 1 :]))])
        now = Grades(model.features, x[:width], cuts)
        p = np.concatenate([np.ones((n, 1)), now.above(text, place, value, n), np.zeros((n, 1))], axis=1)
        row = np.arange(n)
        likely = np.maximum(p[row, grades] - p[row, grades + 1], 1e-12)
        bend = p * (1 - p)
        # Derivatives of -log likelihood by the level and by each cut.
        by_level = -weights * (bend[row, grades] - bend[row, grades + 1]) / likely
        by_cut = np.zeros((n, top + 2))
        by_cut[row, grades] += weights * bend[row, grades] / likely
        by_cut[row, grades + 1] -= weights * bend[row, grades + 1] / likely
        by_cut = by_cut[:, 1:-1].sum(0) / n
        steps = np.exp(x[width + 1 :]) * (by_cut.sum() - np.cumsum(by_cut)[:-1])
        slope = np.concatenate([np.bincount(place, by_level[text] * value, width) / n + PENALTY * x[:width], [by_cut.sum()], steps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return now


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> Grades:
    """Fit three grades: 0 other documents, 1 toxic ones, 2 those dense with telling words.

    ``labels.toxic`` marks toxic documents.  Features are chosen and weights
    fitted on up to ``rows_per_class`` documents of each label.  Of the toxic
    documents in the sample, those with more telling features for their length
    than the median have grade 2.
    """
    rows = with_labels(docs, written(sample(usable_labels(labels, "toxic"), rows_per_class), "toxic-sample"))
    chosen = telling_features(rows)
    model = Grades(chosen, np.zeros(len(chosen)), np.array([2.0, 4.0]))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, place, value = model.inputs(batch.column("text"))
            at = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            small = place.astype(np.int32), value.astype(np.float32)
            lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(x)) for x in small]
            kept = [batch.column(c) for c in ("doc_id", "label", "weight")]
            yield pa.record_batch([*kept, *lists], ["doc_id", "label", "weight", "place", "value"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, label int, weight double, place array<int>, value array<float>"
    found = rows.select("doc_id", "label", "weight", "text").mapInArrow(measured, schema).toArrow()
    found = found.sort_by("doc_id").combine_chunks()
    label = found.column("label").to_numpy().astype(np.int64)
    if not len(chosen) or len(np.unique(label)) < 2:
        return model  # nothing to tell grades apart: every document has the lowest
    place, value = (found.column(c).combine_chunks() for c in ("place", "value"))
    text = np.repeat(np.arange(len(label)), place.value_lengths().to_numpy())
    place, value = place.flatten().to_numpy(), value.flatten().to_numpy()
    density = np.bincount(text, value, len(label))
    grades = label + ((label == 1) & (density > np.median(density[label == 1])))
    return fit_cumulative_link(model, text, place, value, grades, even(found.column("weight").to_numpy()))


def _graded(model: Grades):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            above = model.above(*model.inputs(batch.column("text")), batch.num_rows)
            grade = (above >= 0.5).sum(1).astype(np.int32)
            columns = [pa.array(grade), pa.array(above.sum(1)), pa.array(above[:, 0])]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.record_batch([*(batch.column(n) for n in names), *columns], [*names, "grade", "expected_severity", "toxic_probability"])

    return run


def grade_toxicity(docs: DataFrame, model: Grades, reject: float = 0.4) -> DataFrame:
    """One row per document: doc_id, grade, expected_severity (0 to 2), toxic_probability and toxic.

    A document is toxic if the probability of a grade above 0 is at least
    ``reject``.  Null and empty texts have the lowest grade.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, grade int, expected_severity double, toxic_probability double"
    graded = docs.select("doc_id", "text").mapInArrow(_graded(model), schema)
    return graded.withColumn("toxic", F.col("toxic_probability") >= reject)


def drop_toxic(docs: DataFrame, model: Grades, reject: float = 0.4) -> DataFrame:
    """The documents that aren't toxic, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            above = model.above(*model.inputs(batch.column("text")), batch.num_rows)
            yield batch.filter(pa.array(above[:, 0] < reject))

    return docs.mapInArrow(run, docs.schema)
