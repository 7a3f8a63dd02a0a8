"""Groups of spelling variants: words that differ by one inserted, deleted or replaced letter.

Every word's bigrams are put in one order, rarest first, and its first
``PREFIX`` bigrams are its prefix.  Of these, dynamic programming picks two
that don't overlap and are rarest together: the pivots.  One edit spoils at
most one pivot, so two near words always share a pivot of the one and a prefix
bigram of the other.  The edit then lies wholly on one side of that bigram;
everything on its other side agrees, and so does half of what is left on the
edit's side.  These equal parts, with their positions, are the keys by which
pivots are looked up among prefixes.  All pairs found are verified.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.rows import written
from delaycast.llm.texts import LOWER, cut_out, runs, slices, text_bytes

# Bigrams of a word's prefix; of any three, two don't overlap.
PREFIX = 3
# Spelling mistakes to make up: one letter goes from every run whose checksum this number divides.
MISTAKE = 199
# The checksum of longer runs is computed one by one.
LONG_RUN = 64

CRC = np.array([zlib.crc32(bytes([k]), 0xFFFFFFFF) ^ 0xFFFFFFFF for k in range(256)], np.uint32)
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def letters(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of A-Z, a-z and U+00C0 to U+00FF, which are 0xC3 and one byte more."""
    inside = LETTER[data]
    lead = data == 0xC3
    inside |= lead
    inside[1:] |= lead[:-1]
    return inside


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes, going on from the seed of each."""
    lengths = ends - starts
    state = seeds ^ np.uint32(0xFFFFFFFF)
    at = np.flatnonzero(lengths <= LONG_RUN)
    for k in range(LONG_RUN):
        at = at[lengths[at] > k]
        if not len(at):
            break
        now = state[at]
        state[at] = CRC[(now ^ data[starts[at] + k]) & np.uint32(255)] ^ (now >> np.uint32(8))
    state ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths > LONG_RUN):
        state[i] = zlib.crc32(data[starts[i] : ends[i]], int(seeds[i]))
    return state


def _without_letter(word: str, checksum: int) -> str:
    k = checksum % len(word)
    return word[:k] + word[k + 1 :]


def _counted(mistake: int, least_length: int):
    """Words of each slice of texts and how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            inside = letters(data)
            starts, ends = runs(inside, bounds)
            data = LOWER[data]
            leads = np.concatenate([[0], np.cumsum(data == 0xC3)])
            long_enough = ends - starts - (leads[ends] - leads[starts]) >= least_length
            ids = pc.fill_null(batch.column("doc_id").cast(pa.string()), "").to_pylist()
            seeds = np.array([zlib.crc32(f"{i}:".encode()) for i in ids], np.uint32)
            text = np.searchsorted(bounds, starts[long_enough], "right") - 1
            sums = checksums(data, starts[long_enough], ends[long_enough], seeds[text])
            words = cut_out(data, inside, ends - starts).filter(pa.array(long_enough))
            wrong = sums % np.uint32(mistake) == 0
            changed = [_without_letter(w, int(h)) for w, h in zip(words.filter(pa.array(wrong)).to_pylist(), sums[wrong])]
            changed = [w for w in changed if len(w) >= least_length]
            words = pa.concat_arrays([words.filter(pa.array(~wrong)), pa.array(changed, pa.large_string())])
            counts = words.value_counts()
            yield pa.record_batch([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])

    return run


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5, mistake: int = MISTAKE) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all documents (``doc_id``, ``text``).

    From some runs of letters, chosen by a checksum of document and run, one
    letter is deleted, so that there are known misspellings to find.
    """
    found = docs.select("doc_id", "text").mapInArrow(_counted(mistake, least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def prefix_grams(word: str, order: dict[str, int]) -> list[tuple[int, int]]:
    """Rank and position of the word's rarest bigrams, ``PREFIX`` of them and all that equal the last."""
    grams = sorted((order[word[i : i + 2]], i) for i in range(len(word) - 1))
    last = grams[min(PREFIX, len(grams)) - 1][0]
    return [g for g in grams if g[0] <= last]


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two bigrams that don't overlap and whose ranks have the least sum.

    Goes through the bigrams by position and keeps the rarest one that ends
    before each.
    """
    by_place = sorted((i, rank) for rank, i in grams)
    best, chosen = None, None
    rarest, passed = None, 0
    for i, rank in by_place:
        while by_place[passed][0] + 2 <= i:
            if rarest is None or by_place[passed][1] < rarest[1]:
                rarest = by_place[passed]
            passed += 1
        if rarest is not None and (best is None or rarest[1] + rank < best):
            best, chosen = rarest[1] + rank, (rarest[0], i)
    return chosen


def equal_parts(word: str, length: int, place: int, before: bool) -> list[str]:
    """What a near word of ``length`` letters shares with this one if the bigram at ``place`` is in both.

    ``before`` says that the edit lies before the bigram, else after it.  Of
    the letters on that side one half or the other is free of the edit; there
    is one key for each half.
    """
    if before:
        kept = len(word) - place
        half = (length - kept) // 2
        rest = length - kept - half
        return [f"{length}<{kept}<{word[:half]}<{word[place:]}", f"{length}>{kept}>{word[place - rest if place > rest else 0:]}"]
    kept = place + 2
    half = (length - kept) // 2
    rest = length - kept - half
    return [f"{length}({kept}({word[: kept + half]}", f"{length}){kept}){word[:kept]}){word[max(len(word) - rest, kept):]}"]


def _keys(order: dict[str, int], pivotal: bool):
    """Keys of each word's pivots, or of its prefix for near words of every possible length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                grams = prefix_grams(word, order)
                if pivotal:
                    first, second = pivots(grams)
                    found = equal_parts(word, len(word), first, False) + equal_parts(word, len(word), second, True)
                else:
                    lengths = range(len(word) - 1, len(word) + 2)
                    found = {x for _, i in grams for n in lengths for side in (False, True) for x in equal_parts(word, n, i, side)}
                keys += found
                rows += [row] * len(found)
            at = pa.array(rows, pa.int64())
            yield pa.record_batch([pa.array(keys, pa.string()), batch.column("word").take(at), batch.column("n").take(at)], ["key", "word", "n"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each word one edit away: ``word``, ``other`` and ``other_n``.

    ``words`` has distinct words of at least four letters and their counts ``n``.
    """
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    # At most the square of the alphabet's size.
    counts = words.select(gram.alias("gram")).groupBy("gram").count().collect()
    order = {r.gram: k for k, r in enumerate(sorted(counts, key=lambda r: (r["count"], r.gram)))}

    def keyed(pivotal: bool) -> DataFrame:
        found = words.mapInArrow(_keys(order, pivotal), "key string, word string, n long")
        return found.select(F.xxhash64("key").alias("key"), "word", "n")

    a, b = keyed(True).alias("a"), keyed(False).alias("b")
    near = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & near)
    one = pairs.selectExpr("a.word AS word", "b.word AS other", "b.n AS other_n")
    return one.unionByName(pairs.selectExpr("b.word AS word", "a.word AS other", "a.n AS other_n")).distinct()


def _by_word(words: DataFrame, known: DataFrame) -> DataFrame:
    """Add what is known of each word.

    Both sides grow with the vocabulary, so both are shuffled: a broadcast table
    would have to pass through the driver's memory.
    """
    return words.join(known.hint("merge"), "word", "left")


def _last_forms(words: DataFrame) -> DataFrame:
    """Follow forms to the last; every step looks twice as far ahead as the one before."""
    roots = written(words.where("form IS NOT NULL").selectExpr("word", "form AS root"), "forms")
    while True:
        ahead = _by_word(roots.withColumnRenamed("word", "start").withColumnRenamed("root", "word"), roots)
        further = written(ahead.selectExpr("start AS word", "coalesce(root, word) AS root", "root IS NOT NULL AS moved"), "forms")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: Column | int = 5) -> DataFrame:
    """Groups words (``word``, ``n``) around their most frequent spelling.

    ``form`` is the near word that occurs most often, if at least ``ratio``
    times as often as the word itself; of equals, the first in code-point
    order.  ``root`` is where forms lead in the end.  ``n_near`` counts near
    words.  No words give no rows.
    """
    words = written(words, "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    joined = _by_word(words, near).withColumn("form_n", -F.col("best.less"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    formed = written(
        joined.select(
            "word",
            F.when(frequent, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    rooted = _by_word(formed, _last_forms(formed))
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
