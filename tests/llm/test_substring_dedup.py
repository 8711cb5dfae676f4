"""Repeated passages do not depend on what stands next to a text in its batch."""

from __future__ import annotations

import random

import numpy as np

from clickpulse.llm import substring_dedup
from tests.llm.test_operators import prose


def test_cuts_do_not_depend_on_the_text_before():
    rng = random.Random(6)
    for _ in range(300):
        text = prose(rng, 30).encode()
        alone = substring_dedup.chunk_ends(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        before = prose(rng, rng.randint(1, 9)).encode()[: rng.randint(1, 40)]
        both = np.frombuffer(before + text, np.uint8)
        behind = substring_dedup.chunk_ends(both, np.array([0, len(before), len(both)])) - len(before)
        assert behind[behind > 0].tolist() == alone.tolist()


def test_exact_copies_behind_different_texts_are_whole_repeats(spark):
    rng = random.Random(7)
    copies = [prose(rng, 18)[:90] for _ in range(40)]
    texts = [t for copy in copies for t in (prose(rng, 5), copy)] + [t for copy in copies for t in (prose(rng, 7), copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in substring_dedup.repeated_passages(docs).collect()}
    assert found == {81 + 2 * k: [(0, len(copy))] for k, copy in enumerate(copies)}
