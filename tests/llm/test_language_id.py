"""Language models without any language, and with more than one block of them."""

from __future__ import annotations

import random

import numpy as np

from clickpulse.llm import language_id


def test_nothing_is_recognised_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    assert [(r.lang_pred, r.score) for r in language_id.with_language(docs, model).collect()] == [("und", 0.0)] * 2
    assert language_id.keep_known_languages(docs, model).count() == 0


def test_more_languages_than_a_block_holds(spark):
    rng = random.Random(9)
    # Made-up languages, each with three letters of its own.
    made = [(" ".join("".join(rng.choices([chr(0x4E00 + 3 * k + i) for i in range(3)], k=5)) for _ in range(20)), f"l{k:03}") for k in range(300)]
    docs = spark.createDataFrame(made, "text string, lang string")
    model = language_id.fit_languages(docs)
    assert len(model.languages) == 300
    assert all(r.lang == r.lang_pred for r in language_id.with_language(docs, model).collect())


def test_blocks_do_not_change_the_scores(monkeypatch):
    log_p = np.log(np.random.default_rng(1).dirichlet(np.ones(language_id.BUCKETS), 7))
    model = language_id.LanguageModel(tuple("abcdefg"), np.hstack([log_p, np.zeros((7, 1))]).astype(np.float32))
    texts = ["one text", "another one", None, "12", "x"]
    whole = model.predict(texts)
    monkeypatch.setattr(language_id, "BLOCK_LANGUAGES", 3)
    parts = model.predict(texts)
    assert parts.language.tolist() == whole.language.tolist() and np.allclose(parts.score, whole.score)


def test_emoji_are_no_letters():
    model = language_id.LanguageModel(("a", "b"), np.zeros((2, language_id.BUCKETS + 1), dtype=np.float32))
    assert model.predict(["😀 🎉🎉", "𝒳", "𠀀"]).language.tolist() == ["und", "a", "a"]
