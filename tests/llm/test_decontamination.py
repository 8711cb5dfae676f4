"""Short benchmark items, repeated passages and benchmarks of several parts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickpulse.llm import decontamination
from tests.llm.test_operators import prose


def leaks_of(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return sorted(map(tuple, decontamination.with_leaks(docs, bench).select("doc_id", F.inline("leaks")).collect()))


def test_items_of_every_length_are_found_whole(spark):
    rng = random.Random(13)
    items = [prose(rng, n) for n in range(1, 16)]
    texts = [f"{prose(rng, 20)} {item}, {prose(rng, 9)}" for item in items] + items[:2] + [prose(rng, 300)]
    found = leaks_of(spark, texts, items)
    assert found == [(k, k, 20, k + 1, k + 1) for k in range(2, 15)] + [(15, 0, 0, 1, 1), (16, 1, 0, 2, 2)]


def test_changed_words_in_short_items(spark):
    rng = random.Random(14)
    items, texts, expected = [], [], []
    for n in range(5, 13):
        for changed in (1, 2, 3):
            for _ in range(8):
                words = prose(rng, n).split(" ")
                items.append(" ".join(words))
                for k in rng.sample(range(n), changed):
                    words[k] = "changed"
                if n >= 9 and (n - changed) / n >= 0.8:
                    expected.append((len(texts), len(texts), 6, n, n - changed))
                texts.append(f"{prose(rng, 6)} {' '.join(words)} {prose(rng, 6)}")
    assert leaks_of(spark, texts, items) == expected


def test_one_leak_for_each_place(spark):
    found = leaks_of(spark, ["0 " * 600], ["0 " * 60])
    assert [(first, n) for _, _, first, n, _ in found] == [(60 * k, 60) for k in range(10)]


def test_a_benchmark_of_several_parts_gives_the_same_leaks(spark, monkeypatch):
    rng = random.Random(15)
    items = [prose(rng, 20) for _ in range(12)]
    texts = [f"{prose(rng, 5)} {item}" for item in items]
    whole = leaks_of(spark, texts, items)
    monkeypatch.setattr(decontamination, "PART_BYTES", 800)
    assert len(whole) == 12 and leaks_of(spark, texts, items) == whole
