"""Fewest bytes moved between shards, parts of credentials that must not complete themselves, and words read whole."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa

from delaycast.llm import jobs, toxicity
from delaycast.llm.resharding import capacities, heirs_first, transfers
from delaycast.llm.secret_scan import linked_spans, plain_spans


def test_no_assignment_of_shards_moves_less():
    rng = random.Random(1)
    for _ in range(200):
        sizes = {f"file-{k}": rng.choice([0, 10, 10, 100, rng.randint(1, 99)]) for k in range(rng.randint(1, 5))}
        shards = rng.randint(1, 5)
        old = [sizes[name] for name in heirs_first(sizes)]
        new = capacities(old, shards, slack=0)
        moved = sum(size for i, j, size in transfers(old, new) if i != j)
        slots = [*old, *[0] * shards]
        best = max(sum(map(min, chosen, new)) for chosen in permutations(slots, shards))
        assert moved == sum(old) - best


def test_resharding_bears_columns_of_its_own_names(spark, tmp_path):
    rows = [(k, "text " * k, "x", k) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, Slot int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.reshard_documents(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(50)) and {r.shard for r in found} <= set(range(24))


def test_only_separate_parts_complete_each_other():
    """All credentials here are made up for the test."""

    def linked(text):
        return [text[a:b] for a, _, b in linked_spans(text, plain_spans(text))]

    assert linked("see https://example.com/Article/2021/FooBarFooBar for more") == []
    assert linked("login: MyLongUserName2024x") == []
    found = linked("go to https://example.com/Article/2021/Foo as login: someone with Zx81kQ02mmPw44Lt9aBc")
    assert any("Zx81kQ02mmPw44Lt9aBc" in part for part in found) and any("example.com" in part for part in found)


def test_words_are_read_to_their_ends():
    found, text, _ = toxicity.features(pa.array(["unquestionably", "unquestionable", "Unquestionably"]))
    first, second, third = (set(found[text == k].tolist()) for k in range(3))
    assert first == third and len(first - second) == 1


def test_a_marked_passage_is_found_in_texts_without_spaces(spark):
    # Made-up texts: random characters, a third of them with the same four in their midst.
    random = np.random.default_rng(5)
    signs = ["".join(chr(0x4E00 + c) for c in row) for row in random.integers(0, 3000, (900, 60))]
    rows = [(k, s[:30] + "龘龙龚龛" + s[30:] if k % 3 == 0 else s) for k, s in enumerate(signs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    graded = toxicity.grade_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 600").collect()
    assert all(r.toxic == (r.doc_id % 3 == 0) for r in graded)
