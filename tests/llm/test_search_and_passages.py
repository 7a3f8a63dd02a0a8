"""Ranked search, spelling variants and repeated passages against brute force, through their jobs."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from delaycast.llm import jobs, lexical_search, repeated_passages, spelling

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: shared and periodic passages, copies, ties, misspellings, letters outside ASCII."""
    rng = random.Random(5)
    stems = ["frü", "hling", "winter", "straße", "garten", "Éclair", "ab", "o"]
    words = ["".join(rng.choices(stems, k=rng.randint(1, 3))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    rows = []
    for k in range(120):
        text = " ".join(rng.choices(words, k=rng.randint(1, 60)))
        if k % 3 == 0:
            text = text[:30] + passage[k % 7 :] + text[30:]
        if k % 10 == 0:
            text += "ab!! " * k + "=" * k * 3
        rows.append((k, text))
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, rows[7][1].upper()), (203, ""), (204, None), (205, "x" * 250_000)]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables with extra columns whose names the jobs use themselves."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in _texts()], "doc_id long, text string, row string, n int, place int")
    docs.repartition(5).write.parquet(f"{path}/documents.parquet")
    rng = random.Random(7)
    items = [(k, " ".join(rng.choices((_texts()[k][1] or "nothing").split() or [""], k=6))) for k in range(0, 120, 9)]
    items += [(900, None), (901, ""), (902, "absent words only")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _terms(text):
    return [w.translate(LOWER) for w in re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")]


@pytest.mark.parametrize("items_at_once", [1000, 4])
def test_ranks_equal_brute_force(spark, folder, monkeypatch, items_at_once):
    monkeypatch.setattr(lexical_search, "ITEMS", items_at_once)
    docs = [(i, Counter(_terms(t))) for i, t in _texts()]
    filled = sum(bool(c) for _, c in docs)
    total = sum(sum(c.values()) for _, c in docs)
    held = Counter(w for _, c in docs for w in c)
    expected = []
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        found = []
        for i, counts in docs:
            length = 75 + 25 * sum(counts.values()) * filled // total
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * held[w] + 1)))
                * (10**9 * counts[w] // (1000 * counts[w] + 12 * length))
                for w in _terms(item.text)
                if w in counts
            )
            if score:
                found.append((-score, i))
        expected += [(item.item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:20], 1)]
    assert sorted(map(tuple, jobs.rank_documents(spark, folder).collect())) == sorted(expected)


def test_heavy_terms_are_spread_so_that_sums_stay_exact():
    weights = np.array([[5, 3 << 40, 1], [0, 7, 1 << 33]])
    tiles = list(lexical_search.exact_tiles(weights))
    summed = np.zeros_like(weights)
    for at, part in tiles:
        assert part.sum(axis=1).max() * lexical_search.IMPACT < 1 << 53
        summed[:, at] += part.astype(np.int64)
    assert (summed == weights).all()


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def _variants(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in form.items() if counts[v] >= 5 * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None))
    return rows


def test_words_equal_brute_force(spark, folder):
    counts = Counter()
    for i, text in _texts():
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            checksum = zlib.crc32(f"{i}:{word}".encode())
            if checksum % 199 == 0:
                word = word[: checksum % len(word)] + word[checksum % len(word) + 1 :]
            counts[word] += len(word) >= 6
    counts = {w: n for w, n in counts.items() if n >= 5}
    assert len(counts) > 20
    assert set(map(tuple, jobs.group_spellings(spark, folder).collect())) == _variants(counts)


def test_every_near_word_is_found(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(700)}
    counts = {w: rng.choice([1, 2, 9, 10, 60, 60, 400]) for w in words}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert set(map(tuple, found.collect())) == _variants(counts)


def _without_repeats(texts):
    seen, rows = set(), set()
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            gone[k : k + 100] |= window in seen
            seen.add(window)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
        rows.add((i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("crowd, step, block, broadcast", [(2000, 1 << 17, 4 << 20, 1 << 26), (3, 1000, 5000, 0)])
def test_passages_equal_brute_force(spark, folder, monkeypatch, crowd, step, block, broadcast):
    for name, value in (("CROWD", crowd), ("STEP", step), ("BLOCK", block), ("BROADCAST_BYTES", broadcast)):
        monkeypatch.setattr(repeated_passages, name, value)
    assert set(map(tuple, jobs.cut_repeated_passages(spark, folder).collect())) == _without_repeats(_texts())


def test_suffixes_are_in_order():
    text = np.frombuffer(b"banana bandana aaaaaaaabaaaaaaa" + bytes([repeated_passages.END]), np.uint8)
    windows = np.arange(len(text)) < len(text) - 8
    order = repeated_passages.suffix_order(text, windows, 8)
    found = [text[k : k + 8].tobytes() for k in order if windows[k]]
    assert found == sorted(text[k : k + 8].tobytes() for k in np.flatnonzero(windows))


def test_odd_rows(spark, odd_documents, no_documents):
    """Repeated rows count as one document; a null id comes first; nothing in, nothing out."""
    rows = repeated_passages.without_repeats(odd_documents).collect()
    assert len(rows) == 12
    gone = {(r.doc_id, r.n_bytes): sum(s.end - s.start for s in r.repeats) for r in rows}
    size = next(r.n_bytes for r in rows if r.doc_id == 1)
    assert gone[None, size] == 0 and gone[1, size] == gone[2, size] == size and gone[4, size + 4] == size
    assert repeated_passages.without_repeats(no_documents).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(no_documents)).count() == 0
    items = spark.createDataFrame([(1, "common1 end"), (1, "common1 end"), (None, "words")], "item_id long, text string")
    assert lexical_search.search(no_documents, items).count() == 0
    assert lexical_search.search(odd_documents, items.limit(0)).count() == 0
    ranked = [(r.item_id, r.rank, r.doc_id) for r in lexical_search.search(odd_documents, items, k=4).collect()]
    assert sorted(ranked, key=str) == sorted([*[(1, k, d) for k, d in ((1, 4), (2, None), (3, 1), (4, 2))] * 2, (None, 1, 8)], key=str)


def test_no_table_of_words_is_broadcast(spark, capsys):
    spelling.spelling_variants(spark.createDataFrame([("walking", 50), ("walkng", 5)], "word string, n long")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
