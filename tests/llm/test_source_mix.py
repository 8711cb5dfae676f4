"""The source mix: targets by plain arithmetic, columns with the same names as its own, and the columns it adds."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clickpulse.llm.source_mix import mix_sources, training_order


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Share out the words by weight; what a source can't take goes to the others until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents of five sources of very different sizes, one of them missing."""
    sources = ["b", "a", "a", "a", "Z", None, "é"]
    rows = [(k, "w " * (k % 23 * (9 if k % 7 == 0 else 1)), sources[k % 7], k, f"t{k}", k / 2) for k in range(700)]
    rows += [(900, None, "a", 1, "t", 0.0), (None, "x y", "a", 2, "t", 0.0), rows[5], rows[5]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, trend string, target double")


def test_targets_equal_plain_sharing(docs):
    sizes = {}
    for r in docs.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    found = {r.source: r for r in mix_sources(docs).select("source", "source_size", "target").distinct().collect()}
    expected = plain_targets(sizes)
    assert {s: r.source_size for s, r in found.items()} == sizes
    assert {s: r.target for s, r in found.items()} == {s: pytest.approx(t) for s, t in expected.items()}


def test_the_training_order_keeps_columns_with_any_name(docs):
    mixed = training_order(docs)
    assert mixed.schema == docs.schema
    taken = mix_sources(docs).groupBy("doc_id", "trend").agg(F.sum(F.size("positions")).alias("n")).where("n > 0")
    rows = mixed.groupBy("doc_id", "trend").agg(F.count("*").alias("n"), F.count_distinct("size", "target").alias("kinds"))
    assert sorted(map(tuple, rows.drop("kinds").collect()), key=repr) == sorted(map(tuple, taken.select("doc_id", "trend", "n").collect()), key=repr)
    assert {r.kinds for r in rows.collect()} == {1}
    assert mix_sources(docs).columns == ["doc_id", "text", "source", "trend", "size", "source_size", "target", "taken", "positions"]
