"""Corpus operators on odd rows and against brute force."""

import random
from collections import Counter, defaultdict

import pytest

from delaycast.llm import exact_dedup, line_rules, mixing, packing, quality_trees, secret_scan, shingle_join, toxicity


def test_equal_texts_form_groups_whatever_the_fingerprint(odd_documents):
    # The second fingerprint has three values only, so that different texts share one.
    for fields in (exact_dedup.FIELDS, ((3, 2),)):
        rows = exact_dedup.copy_groups(odd_documents, fields).collect()
        assert len(rows) == 12
        groups = defaultdict(list)
        for r in rows:
            groups[r.text_sha256].append(r)
        assert sorted(len(g) for g in groups.values()) == [1, 1, 1, 1, 3, 5]
        for group in groups.values():
            best = max((r.doc_id for r in group if r.doc_id is not None), default=None)
            assert {r.keep_id for r in group} == {best} and {r.group_size for r in group} == {len(group)}
            assert [r.doc_id for r in group if r.kept] == [best]


def test_one_document_of_each_group_stays_with_its_columns(odd_documents):
    kept = exact_dedup.drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 7, 8, 8]


def test_near_copies_match_brute_force(odd_documents):
    rows = [r.asDict() for r in shingle_join.near_copies(odd_documents).collect()]
    assert len(rows) == 12
    links = Counter((r["doc_id"], r["links"]) for r in rows)
    # Five equal texts (one in capitals) and one with a word more.
    assert links == Counter({(1, 5): 1, (2, 5): 2, (3, 5): 1, (4, 5): 1, (None, 5): 1, (5, 0): 1, (6, 0): 1, (None, 0): 1, (7, 0): 1, (8, 0): 2})
    assert {r["class_id"] for r in rows if r["links"]} == {1}
    assert Counter(r.doc_id for r in shingle_join.drop_near_copies(odd_documents).collect()) == Counter([1, 5, 6, None, 7, 8, 8])


def test_sources_meet_their_targets(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('word ', cast(1 + id % 7 AS int)) AS text", "CASE id % 4 WHEN 0 THEN null WHEN 1 THEN 'b' ELSE 'a' END AS source"
    )
    rows = mixing.mix(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.times <= 2
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)
    total = sum(r["size"] for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    small = {r.doc_id: r.times for r in mixing.mix(docs, share=0.5).collect()}
    assert all(small[r.doc_id] <= r.times for r in rows)


def test_sequences_hold_every_token_once(odd_documents):
    sizes = odd_documents.select("doc_id", (mixing.word_count() + 1).alias("size"))
    rows = packing.pack(sizes, (16, 64, 256)).collect()
    held = Counter()
    for r in rows:
        assert r.used == sum(r.sizes) <= r.length
        for doc, size in zip(r.doc_ids, r.sizes):
            held[doc] += size
    expected = Counter()
    for r in sizes.collect():
        expected[r.doc_id] += r["size"]
    assert held == expected


def test_empty_tables_give_empty_results(no_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        exact_dedup.copy_groups(no_documents),
        shingle_join.near_copies(no_documents),
        mixing.mix(no_documents),
        packing.pack(no_documents.selectExpr("doc_id", "1 AS size")),
        secret_scan.find_secrets(no_documents),
        quality_trees.score_quality(no_documents, quality_trees.fit_quality(no_documents, labels)),
        toxicity.grade_toxicity(no_documents, toxicity.fit_toxicity(no_documents, labels)),
        line_rules.judge_lines(no_documents, line_rules.fit_lines(no_documents, labels)),
    ]
    assert [r.count() for r in results] == [0] * 8


def test_models_tell_held_out_documents_apart(spark):
    # Made-up texts: every third has an insult, every fifth is full of symbols.
    docs = spark.range(1200).selectExpr(
        "id AS doc_id",
        """concat_ws(' ', transform(sequence(1, 60), k -> concat('w', cast(hash(id, k) % 500 AS string), if(id % 5 = 0, '$#', ''))),
           if(id % 3 = 0, 'nitwitted', 'fine')) AS text""",
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 != 0) AS quality", "int(doc_id % 3 = 0) AS toxic")
    scored = quality_trees.score_quality(docs, quality_trees.fit_quality(docs, labels)).where("held_out")
    assert all(r.predicted == (r.doc_id % 5 != 0) for r in scored.collect())
    graded = toxicity.grade_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all(r.toxic for r in graded if r.doc_id % 3 == 0)
    assert sum(r.toxic for r in graded if r.doc_id % 3) <= 0.01 * len(graded)
    judged = line_rules.judge_lines(docs, line_rules.fit_lines(docs, labels)).collect()
    assert all(r.kept == (r.doc_id % 5 != 0) for r in judged)


def test_models_keep_the_shares_of_labels_that_a_sample_evens_out(spark):
    # Made-up texts: every third is full of symbols and has a rude word, but only a fifth of those is labelled as bad.
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        """concat_ws(' ', transform(sequence(1, 60), k -> concat('w', cast(k AS string), if(id % 3 = 0, '$#', ''))),
           if(id % 3 = 0, 'nitwitted', 'fine')) AS text""",
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 15 != 0) AS quality", "int(doc_id % 15 = 0) AS toxic")
    graded = toxicity.grade_toxicity(docs, toxicity.fit_toxicity(docs, labels, 60)).where("doc_id % 3 = 0").collect()
    assert sum(r.toxic_probability for r in graded) / len(graded) == pytest.approx(0.2, abs=0.08)
    scored = quality_trees.score_quality(docs, quality_trees.fit_quality(docs, labels, 60)).where("doc_id % 3 = 0").collect()
    assert sum(r.score for r in scored) / len(scored) == pytest.approx(0.8, abs=0.08)
    judged = line_rules.judge_lines(docs, line_rules.fit_lines(docs, labels, 60)).collect()
    assert all(r.content_share == 1 for r in judged)


def test_a_large_group_hides_no_links_near_the_similarity_limit(spark):
    # Made-up texts: 1000 pairs with 40 of 50 shingles in common, beside 200 texts that differ in their last word only.
    pairs = spark.range(2000).selectExpr(
        "id AS doc_id",
        """concat_ws(' ', transform(sequence(1, 49), k -> concat('p', cast(id div 2 AS string), 'w', cast(k AS string),
           if(k > 44, cast(id % 2 AS string), '')))) AS text""",
    )
    group = spark.range(2000, 2200).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 200), k -> concat('g', cast(k AS string))), id) AS text")
    links = {r.doc_id: r.links for r in shingle_join.near_copies(pairs.union(group)).collect()}
    assert [links[k] for k in range(2000)] == [1] * 2000
    assert all(links[k] == 199 for k in range(2000, 2200))


def _linked(texts, similarity):
    """Links and class of each text, by comparing all pairs."""
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in (t.split() for t in texts)]
    links, root = Counter(), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared >= similarity * (len(a) + len(sets[j]) - shared) - 1e-9:
                links.update((i, j))
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root] if old != new else root
    return {k: (root[k], links[k]) for k in range(len(texts))}


@pytest.mark.parametrize("similarity, edits", [(0.8, 3), (0.5, 7)])
def test_links_equal_a_comparison_of_all_pairs(spark, similarity, edits):
    # Made-up texts: 60 groups of 8 with a few words changed, and one of 600 that fills several blocks.
    rng = random.Random(3)
    texts = []
    for group, size in enumerate([8] * 60 + [600]):
        base = [f"g{group}w{k}" for k in range(70)]
        for _ in range(size):
            words = list(base)
            for at in rng.sample(range(70), rng.randrange(edits)):
                words[at] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.links) for r in shingle_join.near_copies(docs, similarity).collect()}
    expected = _linked(texts, similarity)
    missed = sum(expected[k][1] - found[k][1] for k in expected)
    assert all(found[k][1] <= expected[k][1] for k in expected)
    assert missed <= 0.001 * sum(n for _, n in expected.values())
    assert sum(found[k][0] != expected[k][0] for k in expected) <= 0.001 * len(texts)


def test_a_recall_out_of_reach_is_refused(no_documents):
    with pytest.raises(ValueError, match="at most"):
        shingle_join.near_copies(no_documents, similarity=0.2)
