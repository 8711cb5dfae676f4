"""The corpus pipeline from end to end: what each stage takes away, and odd rows and empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, trend string, size int"


def prose(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def stored_tables(spark, folder, rows, items) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    """Made-up documents: 60 clean ones, near copies, a benchmark leak, missing texts and repeated rows."""
    rng = random.Random(12)
    clean = [(k, prose(rng, "abcdefgh" if k % 2 else "nopqrstu", 80), "xx" if k % 2 else "yy", "ab"[k % 3 == 0], f"t{k}", k) for k in range(60)]
    item = prose(rng, "abcdefgh", 30)
    copies = [(100 + k, clean[k][1] + " more", "xx", "a", "t", 1) for k in range(5)]
    leak = (200, f"{prose(rng, 'abcdefgh', 50)} {item}", "xx", "a", "t", 1)
    odd = [(300, None, "xx", None, None, None), (301, "", None, "a", "t", 1), (302, "12 !", "xx", "a", "t", 1), clean[7], clean[7]]
    folder = stored_tables(spark, tmp_path, clean + copies + [leak] + odd, [(1, item), (2, None)])
    found = corpus_pipeline.run(spark, folder)
    rows = found.collect()
    assert {"doc_id", "text", "lang", "source", "trend", "size", "shard", "slot"} <= set(found.columns)
    kept = {r.doc_id for r in rows}
    # The mix takes one and a half times the words, so nearly every document once and half of them twice.
    assert kept <= set(range(60)) and len(kept) >= 50 and 75 <= len(rows) <= 105
    assert all((r.text, r.trend, r["size"]) == (clean[r.doc_id][1], f"t{r.doc_id}", r.doc_id) for r in rows)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None)] * 3])
def test_nothing_to_keep(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, stored_tables(spark, tmp_path, rows, [])).collect() == []
