"""Quality counts against a plain count, and the reach of the rule on stop words."""

from __future__ import annotations

import random
import re

from clickpulse.llm import quality_rules


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    inside = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_report_equals_a_plain_count(spark, tmp_path):
    rng = random.Random(16)
    texts = [None, "", *["".join(rng.choices(["a ", "b ", "é ", "𝒳 ", "#", "\n", "\t", "a b c d e ", "\r", "\x1c"], k=rng.randint(1, 60))) for _ in range(400)]]
    made = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    made.write.parquet(str(tmp_path / "documents.parquet"))
    for r in quality_rules.quality_report(spark, str(tmp_path)).collect():
        counts = plain_counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, repr(texts[r.doc_id])
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0]) and not (r.kept and r.base_failed)


def test_stop_words_count_only_for_languages_with_a_list(spark):
    text = " ".join(f"sana{k}" for k in range(150))
    made = spark.createDataFrame([(1, text, "fi"), (2, text, "en"), (3, text, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.quality.failed for r in quality_rules.judge_quality(made).collect()}
    assert found == {1: [], 2: ["stop_word_ratio"], 3: ["stop_word_ratio"]}
    assert quality_rules.judge_quality(made.drop("lang")).first().quality.failed == ["stop_word_ratio"]
