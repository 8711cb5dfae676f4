"""One row of each group of near duplicates stays, whatever the ids are."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from clickpulse.llm import near_dedup
from tests.llm.test_operators import prose


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    near = f"{a} more"
    made = [(1, a), (1, a), (2, near), (2, b), (None, c), (None, c), (None, d), (7, d), (8, None), (8, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (2, b), (None, c), (7, d), (8, None), (8, None)])
    judged = near_dedup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in judged) == Counter(
        [(1, 1, True), (1, 1, False), (2, 1, False), (2, 2, True), (None, None, True), (None, None, False)]
        + [(None, 7, False), (7, 7, True), (8, 8, True), (8, 8, True)]
    )


def test_similar_pairs_pass_the_signature_test_and_boilerplate_does_not():
    rng = np.random.default_rng(9)
    least, similar, alike = near_dedup.least_agreement(80), 0, 0
    for _ in range(300):
        pool = rng.integers(0, 2**63, 1000, dtype=np.uint64)
        # 800 of 1000 shingles shared, and 300 of 1000.
        ours = near_dedup.signatures([pool[:900], pool[100:], np.concatenate([pool[:300], pool[300:650]]), np.concatenate([pool[:300], pool[650:]])])
        similar += len(near_dedup.agreeing_links(np.arange(2), ours[:2], least)[0])
        alike += len(near_dedup.agreeing_links(np.arange(2), ours[2:], least)[0])
    assert (similar, alike) == (300, 0)


def test_four_word_shingles_equal_comparison_of_all_pairs_at_the_threshold(spark):
    rng = random.Random(10)
    made = []
    for _ in range(40):
        words = prose(rng, rng.randint(3, 90)).split(" ")
        for _ in range(5):
            near = list(words)
            for _ in range(rng.randint(0, 4)):
                near[rng.randrange(len(near))] = "changed"
            made.append(" ".join(near))
    sets = []
    for text in made:
        words = text.split(" ")
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))})
    top = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top[a], top[b]))
                top = [low if t == high else t for t in top]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(top))
