"""Batch scans against plain Python over single texts."""

import os
import random
import re

import numpy as np
import pyarrow as pa

from delaycast.llm.line_rules import Field, Lines, fit_field, mark_lines, measure
from delaycast.llm.packing import best_fit
from delaycast.llm.resharding import capacities, transfers
from delaycast.llm.secret_scan import KINDS, linked_spans, plain_spans
from delaycast.llm.texts import CHUNK, FIELDS, fingerprints, spans, text_bytes
from delaycast.llm.token_files import TextEncoder, pack_block, unpack_block


def test_fingerprints_of_long_spans_are_put_together_from_chunks():
    data = np.frombuffer(random.Random(1).randbytes(3 * CHUNK + 17), np.uint8)
    cuts = np.array([0, 5, CHUNK - 1, 3 * CHUNK + 2, len(data)])
    found = fingerprints(data, cuts[:-1], cuts[1:])
    for k, (prime, base) in enumerate(FIELDS):
        for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            expected = 0
            for byte in reversed(data[a:b].tolist()):
                expected = (expected * base + byte + 1) % prime
            assert found[k, n] == expected


def test_spans_stay_within_texts():
    texts = ["a b", "", None, "cd", " \n", "é f"]
    data, bounds = text_bytes(pa.array(texts))
    found = [bytes(data[a:b]).decode() for a, b in zip(*spans(data, bounds))]
    assert found == ["a", "b", "cd", "é", "f"]


def test_blocks_of_ids_round_trip():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 50257, 4096), np.full(7, 9), np.array([2**32 - 1, 0]), rng.zipf(1.3, 999) % 2**32):
        assert (unpack_block(pack_block(ids.astype(np.uint32))) == ids).all()


def test_joined_words_have_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read(), 2)
    rng = random.Random(5)
    parts = ["a", "word", " ", "  ", "\n", "\r\n", "\t", "'s", "é", " ", "　", "<|endoftext|>", "12", "!?", "日本", "\x1c", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + [None]
    ids, counts = encoder.encode(pa.array(texts))
    at = 0
    for text, n in zip(texts, counts):
        assert ids[at : at + n].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at += n


def test_bins_hold_every_piece_and_are_as_short_as_their_contents():
    sizes = np.random.default_rng(2).integers(1, 65, 500)
    bins, lengths = best_fit(sizes, (16, 32, 64), lambda n: n + 4)
    used = np.bincount(bins, sizes)
    assert (used <= lengths).all()
    assert all(length == min(x for x in (16, 32, 64) if x >= u) for length, u in zip(lengths, used))
    assert lengths.sum() < 1.03 * sizes.sum()


def test_flows_move_no_more_than_they_must():
    assert transfers([10, 10], [10, 5, 5]) == [(0, 0, 10), (1, 1, 5), (1, 2, 5)]
    for old, shards in (([30, 50, 20], 5), ([9, 1, 1, 1], 2), ([7, 7, 8], 3)):
        new = capacities(old, shards, 0.1)
        flow = transfers(old, new)
        assert sum(new) == sum(old) and len(new) == shards
        assert [sum(f[2] for f in flow if f[1] == j) for j in range(shards)] == new
        kept = sum(min(a, b) for a, b in zip(old, new))
        assert sum(f[2] for f in flow if f[0] != f[1]) == sum(old) - kept
    assert capacities([100, 101, 99], 3, 0.05) == [100, 101, 99]


def test_parts_of_credentials_count_only_together():
    # Made-up credentials for the test.
    def kinds(text):
        plain = plain_spans(text)
        return [KINDS[s[1]] for s in sorted(plain + linked_spans(text, plain))]

    assert kinds("user: somebody wrote this") == []
    assert kinds("user: somebody\nkey Xy12Zt90Qw34Er56Ab78") == ["account", "random"]
    assert kinds("user: somebody\n\nkey Xy12Zt90Qw34Er56Ab78") == []
    assert kinds("see https://example.org/page for more") == []
    assert kinds('api_key = "abcdef" at https://example.org') == ["assign", "endpoint"]
    inside = "secret=" + "ab12" * 6 + ".Xy12Zt90Qw34Er56"
    assert kinds("user: somebody " + inside) == ["account", "assign", "hex"]
    assert kinds("secret:token:abcdef") == [] and kinds("secret:abc") == []


def test_counts_of_lines_and_repeated_passages():
    text = "a b c d\na b c x\n\n  \na b c d\nend # é"
    counts, lines = measure(pa.array([text, None, ""]))
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    assert counts.n_words.tolist() == [len(words), 0, 0]
    assert counts.word_chars[0] == sum(map(len, words))
    assert (counts.n_symbols[0], counts.n_dup_lines[0], counts.n_repeat_words[0]) == (1, 1, 11)
    assert lines.words.tolist() == [4, 4, 4, 3]


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(4)
    lines = Lines(np.repeat([0, 2, 3], [5, 1, 3]), np.ones(9, int), rng.normal(size=(9, 2)))
    field = Field(np.array([1.0, -0.5]), rng.normal(size=(2, 2)))
    score = lines.looks @ field.looks
    found = field.decode(lines)
    for text in (0, 2, 3):
        at = np.flatnonzero(lines.text == text)
        ways = [[(k >> i) & 1 for i in range(len(at))] for k in range(2 ** len(at))]
        total = [sum(s * w for s, w in zip(score[at], way)) + sum(field.next[a, b] for a, b in zip(way, way[1:])) for way in ways]
        assert found[at].tolist() == ways[int(np.argmax(total))]


def test_lines_are_marked_by_labels_of_whole_texts():
    # Made-up texts of 12 lines: most lines of a good text are prose, most of a bad one are rows of symbols and digits.
    rng = np.random.default_rng(6)
    texts, labels, marks = [], [], []
    for k in range(400):
        label = k % 2
        kinds = rng.permutation([label] * 9 + [1 - label] * 3)
        prose = [" ".join(f"word{w}" for w in "abcdefghijkl"[: rng.integers(6, 12)]) + "." for _ in kinds]
        texts.append("\n".join(p if kind else "$ 10 | % 20 | # 30" for kind, p in zip(kinds, prose)))
        labels.append(label)
        marks.append(kinds)
    _, lines = measure(pa.array(texts))
    known, weights = np.concatenate(marks), np.ones(len(texts))
    found = mark_lines(lines, np.array(labels), weights)
    assert (found == known).mean() > 0.99
    assert (fit_field(lines, found, weights[lines.text]).decode(lines) == known).mean() > 0.99
