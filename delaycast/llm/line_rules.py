"""Quality rules that read a document as a sequence of lines.

Counts over the whole text reject documents that are too short or repeat
themselves.  For the others, a linear-chain conditional random field marks
every line as content or boilerplate: a line's own looks, those usual in its
text and its neighbours' marks decide together, and Viterbi decoding finds the
best sequence.  A document stays if enough of its words are in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from delaycast.llm.labelled import even, sample, usable_labels, with_labels
from delaycast.llm.quality_trees import SYMBOLS
from delaycast.llm.texts import mixed, repeats, slices, span_hashes, spans, text_bytes, totals, windows

# Documents of each label that the field is fitted on.
ROWS_PER_CLASS = 3_000
# Neighbouring lines of one document that take part in fitting.
LINES_PER_DOCUMENT = 200
# How often lines are told apart again within their documents.
ROUNDS = 4
STEPS = 150
PENALTY = 1e-3
# Least share of words in content lines, in hundredths.
CONTENT_SHARE = 50

NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True


def _member(characters: bytes) -> np.ndarray:
    out = np.zeros(256, np.uint8)
    out[list(characters)] = 1
    return out


SYMBOL = _member(SYMBOLS)
UPPER, DIGIT, STOP = _member(bytes(range(65, 91))), _member(b"0123456789"), _member(b".!?:;")
EXCLAMATION, FIRST_BYTE = _member(b"!"), _member(bytes(range(128)) + bytes(range(192, 256)))


class Lines(NamedTuple):
    """The lines with words of a batch of texts."""

    text: np.ndarray  # number of the text
    words: np.ndarray
    looks: np.ndarray  # one row of numbers per line


class Counts(NamedTuple):
    """Counts over whole texts."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    def failed(self) -> np.ndarray:
        """Fewer than 50 words, or more than half of them in repeated passages."""
        return (self.n_words < 50) | (100 * self.n_repeat_words > 50 * self.n_words)


def measure(texts: pa.Array) -> tuple[Counts, Lines]:
    data, bounds = text_bytes(texts)
    n = len(bounds) - 1
    starts, ends = spans(data, bounds)
    words = np.searchsorted(starts, bounds)
    word_text = np.repeat(np.arange(n), np.diff(words))
    letters = totals(FIRST_BYTE[data], np.stack([starts, ends], axis=1).ravel())[::2] if len(starts) else np.zeros(0)

    triples, places = windows(span_hashes(data, starts, ends), words, 3)
    again = places[repeats(triples, word_text[places])[0]]
    covered = np.zeros(len(starts), np.uint8)
    for k in range(3):
        covered[again + k] = 1

    line_starts, line_ends = spans(data, bounds, NEWLINE)
    first_word = np.searchsorted(starts, line_starts)
    in_line = np.searchsorted(starts, line_ends) - first_word
    line_starts, line_ends, first_word, in_line = (x[in_line > 0] for x in (line_starts, line_ends, first_word, in_line))
    text = word_text[first_word]
    before = repeats(span_hashes(data, line_starts, line_ends), text)[1]
    counts = Counts(
        np.diff(words),
        np.bincount(word_text, letters, n).astype(np.int64),
        totals(SYMBOL[data], bounds),
        np.bincount(text, before, n).astype(np.int64),
        totals(covered, words),
    )

    size = line_ends - line_starts
    cuts = np.stack([line_starts, line_ends], axis=1).ravel()
    shares = [totals(kind[data], cuts)[::2] / size for kind in (SYMBOL, UPPER, DIGIT, EXCLAMATION)] if len(size) else [np.zeros(0)] * 4
    looks = [
        np.ones(len(size)),
        *(np.minimum(10 * share, 3) for share in shares),
        STOP[data[line_ends - 1]],
        in_line < 4,
        size / in_line > 12,
        before,
        np.minimum(np.log1p(in_line) / 3, 2),
    ]
    own = np.stack(looks, axis=1).astype(float)
    each = np.maximum(np.bincount(text, minlength=n), 1)
    usual = [(np.bincount(text, look, n) / each)[text] for look in own.T[1:]]
    return counts, Lines(text, in_line, np.column_stack([own, *usual]))


# Numbers of a line: a constant, its own looks, and the means of these over its text.
OWN_LOOKS = 10
LOOKS = 2 * OWN_LOOKS - 1


class Field(NamedTuple):
    """Scores of content over boilerplate (label 1 over 0) by a line's looks, and of neighbouring labels."""

    looks: np.ndarray
    next: np.ndarray  # label of a line x label of the next

    def steps(self, lines: Lines) -> tuple[np.ndarray, list[np.ndarray]]:
        """Scores of both labels for all lines; and, for each place in a text, the lines at that place.

        Texts with more lines come first, so each step's lines continue the first ones of the step before.
        """
        scores = np.stack([np.zeros(len(lines.text)), lines.looks @ self.looks], axis=1)
        _, first, count = np.unique(lines.text, return_index=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        first, count = first[order], count[order]
        active = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), "left")
        return scores, [first[:m] + t for t, m in enumerate(active)]

    def decode(self, lines: Lines) -> np.ndarray:
        """The best label of every line (Viterbi)."""
        scores, steps = self.steps(lines)
        came = np.zeros((len(scores), 2), np.int8)
        for past, at in zip(steps, steps[1:]):
            ways = scores[past[: len(at)]][:, :, None] + self.next
            came[at] = ways.argmax(1)
            scores[at] += ways.max(1)
        labels = scores.argmax(1)
        for past, at in zip(reversed(steps[:-1]), reversed(steps[1:])):
            labels[past[: len(at)]] = came[at, labels[at]]
        return labels

    def expected(self, lines: Lines, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content for every line, and expected numbers of neighbouring labels, by the lines' weights."""
        scores, steps = self.steps(lines)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for past, at in zip(steps, steps[1:]):
            ahead[at] += np.logaddexp.reduce(ahead[past[: len(at)]][:, :, None] + self.next, axis=1)
        pairs = np.zeros((2, 2))
        for past, at in zip(reversed(steps[:-1]), reversed(steps[1:])):
            past = past[: len(at)]
            later = scores[at] + behind[at]
            behind[past] = np.logaddexp.reduce(self.next + later[:, None, :], axis=2)
            both = ahead[past][:, :, None] + self.next + later[:, None, :]
            both -= np.logaddexp.reduce(both.reshape(len(at), 4), axis=1)[:, None, None]
            pairs += np.tensordot(weights[at], np.exp(both), 1)
        total = ahead + behind
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -60, 60))), pairs


def fit_field(lines: Lines, labels: np.ndarray, weights: np.ndarray) -> Field:
    """Maximum penalised likelihood of the lines' labels by gradient steps (Adam); a text's lines weigh the same."""
    same_text = lines.text[1:] == lines.text[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:-1][same_text], labels[1:][same_text]), weights[1:][same_text])
    width = lines.looks.shape[1]
    x = np.zeros(width + 4)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        content, pairs = Field(x[:width], x[width:].reshape(2, 2)).expected(lines, weights)
        slope = np.concatenate([lines.looks.T @ (weights * (content - labels)), (pairs - seen).ravel()]) / weights.sum() + PENALTY * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Field(x[:width], x[width:].reshape(2, 2))


def mark_lines(lines: Lines, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Labels of lines, learned from labels of whole texts.

    A text's label says what most of its words are.  So lines take their text's
    label first; then those that look like the other kind change sides, the
    surest first, as long as more than half of the text's words stay.
    """
    whole = labels[lines.text]
    alone = Lines(np.arange(len(whole)), lines.words, lines.looks[:, :OWN_LOOKS])
    allowed = np.bincount(lines.text, lines.words, len(labels))[lines.text] / 2
    now = whole
    for _ in range(ROUNDS):
        content = fit_field(alone, now, weights[lines.text]).expected(alone, np.ones(len(whole)))[0]
        doubt = np.where(whole == 1, 1 - content, content)
        order = np.lexsort([-doubt, lines.text])
        words = np.cumsum(lines.words[order])
        firsts = np.searchsorted(lines.text[order], lines.text[order])
        used = np.empty(len(whole))
        used[order] = words - np.concatenate([[0], words])[firsts]
        now = np.where((doubt > 0.5) & (used < allowed), 1 - whole, whole)
    return now


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, lines = measure(batch.column("text"))
        bounds = np.searchsorted(lines.text, np.arange(batch.num_rows + 1))
        spare = np.maximum(np.diff(bounds) - LINES_PER_DOCUMENT, 0)
        skipped = (mixed(np.diff(bounds)) % (spare + 1).astype(np.uint64)).astype(np.int64)
        place = np.arange(len(lines.text)) - (bounds[:-1] + skipped)[lines.text]
        used = (place >= 0) & (place < LINES_PER_DOCUMENT)
        at = np.searchsorted(lines.text[used], np.arange(batch.num_rows + 1)).astype(np.int32)
        numbers = np.column_stack([lines.looks, lines.words])[used]
        looks = pa.ListArray.from_arrays(pa.array(at * (LOOKS + 1)), pa.array(numbers.ravel()))
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "label", "weight")), looks], ["doc_id", "label", "weight", "looks"])


def fit_lines(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> Field:
    """Fit the field on up to ``rows_per_class`` documents of each quality label.

    Quality 1 means that most words of a document are content, 0 that most are
    boilerplate; ``mark_lines`` finds which.  Of a long document up to
    ``LINES_PER_DOCUMENT`` neighbouring lines take part, from a place that its
    number of lines decides.  Without both labels all lines are content.
    """
    rows = with_labels(docs, sample(usable_labels(labels, "quality"), rows_per_class)).select("doc_id", "label", "weight", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(_seen, f"doc_id {kind}, label int, weight double, looks array<double>").toArrow().sort_by("doc_id")
    label = found.column("label").to_numpy()
    if len(np.unique(label)) < 2:
        return Field(np.eye(LOOKS)[0], np.zeros((2, 2)))
    looks = found.column("looks").combine_chunks()
    text = np.repeat(np.arange(len(label)), looks.value_lengths().to_numpy() // (LOOKS + 1))
    numbers = looks.flatten().to_numpy().reshape(-1, LOOKS + 1)
    lines = Lines(text, numbers[:, LOOKS], numbers[:, :LOOKS])
    weights = even(found.column("weight").to_numpy())
    return fit_field(lines, mark_lines(lines, label, weights), weights[text])


def _judged(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, lines = measure(batch.column("text"))
            content = np.bincount(lines.text, lines.words * field.decode(lines), batch.num_rows)
            failed = counts.failed()
            kept = ~failed & (100 * content >= CONTENT_SHARE * counts.n_words)
            share = content / np.maximum(counts.n_words, 1)
            columns = [batch.column("doc_id"), *(pa.array(c) for c in (*counts, failed, kept, share))]
            yield pa.record_batch(columns, ["doc_id", *Counts._fields, "base_failed", "kept", "content_share"])

    return run


def judge_lines(docs: DataFrame, field: Field) -> DataFrame:
    """One row per document with its counts, base_failed, kept and content_share.

    Words are runs of characters other than ASCII white space; word_chars are
    the characters in them.  n_dup_lines are lines with a word that are equal
    to an earlier one; n_repeat_words are the words in three-word passages
    that occur twice or more.  Null and empty texts have no words and fail.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in Counts._fields)
    schema = f"doc_id {kind}, {numbers}, base_failed boolean, kept boolean, content_share double"
    return docs.select("doc_id", "text").mapInArrow(_judged(field), schema)
