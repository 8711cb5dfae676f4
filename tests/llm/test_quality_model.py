"""The quality network against a plain loop, numeric slopes and held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickpulse.llm import quality_model as qm

SCHEMA = "doc_id long, text string, score string, predicted string, label int"


def plain_score(model: qm.QualityModel, text: bytes) -> float:
    size = len(text) + qm.WIDTH - 1
    blocks = size // qm.BLOCK + 1
    padded = [0] * (qm.WIDTH - 1) + list(text) + [0] * (blocks * qm.BLOCK - len(text))
    answers = np.array(
        [sum(model.tables[k][padded[i + qm.WIDTH - 1 - k]] for k in range(qm.WIDTH)) for i in range(blocks * qm.BLOCK)]
    )
    at, chunks = 0, []
    while True:
        chunks.append(np.maximum(answers[at * qm.BLOCK : (at + qm.CHUNK_BLOCKS) * qm.BLOCK].max(axis=0), 0))
        at += qm.CHUNK_BLOCKS - 1
        if at + 1 >= blocks:
            return 1 / (1 + np.exp(-(np.mean(chunks, axis=0) @ model.weights + model.bias[0])))


def made_up(rng: random.Random, good: bool) -> str:
    """Invented text: plain words, or the same words with signs behind them."""
    words = ["".join(rng.choices("abcdefghij é", k=rng.randint(2, 8))) for _ in range(rng.randint(1, 300))]
    return " ".join(w if good else w + rng.choice(["$$$", "!!", " |"]) for w in words)


@pytest.fixture(scope="module")
def random_model():
    rng = np.random.default_rng(1)
    return qm.QualityModel(
        rng.normal(0, 1, (qm.WIDTH, 256, qm.FILTERS)).astype(np.float32), rng.normal(0, 1, qm.FILTERS), np.array([0.1])
    )


def test_scores_equal_a_plain_loop(random_model):
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 256, n, dtype=np.uint8) for n in (0, 1, 59, 60, 61, 64, 188, 252, 253, 256, 300, 9000)]
    together = random_model.score(texts)
    assert np.allclose(together, [plain_score(random_model, t.tobytes()) for t in texts], atol=1e-5)
    assert np.allclose(together, [random_model.score([t])[0] for t in texts], atol=1e-6)


def test_slopes_equal_differences_of_the_loss(random_model):
    rng = np.random.default_rng(3)
    texts, labels = [rng.integers(0, 40, n, dtype=np.uint8) for n in (0, 50, 700)], np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        p = random_model.score(texts)
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    tables, weights, bias = random_model.gradients(texts, labels)
    for values, slopes, step in ((random_model.weights, weights, 1e-4), (random_model.bias, bias, 1e-4), (random_model.tables, tables, 1e-2)):
        for at in np.argsort(-np.abs(slopes), axis=None)[:3]:
            place = np.unravel_index(at, slopes.shape)
            before = values[place]
            values[place] = before + step
            higher = loss()
            values[place] = before - step
            lower = loss()
            values[place] = before
            assert (higher - lower) / (2 * step) == pytest.approx(slopes[place], rel=0.1, abs=1e-4)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(k, made_up(rng, k % 2 == 0), "s", "p", (k + 1) % 2) for k in range(400)]
    rows += [(500, None, "s", "p", 1), (501, "", "s", "p", None), (None, "x" * 300_000, None, None, 0), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", "label").where("doc_id < 250")
    model = qm.fit_quality(*qm.labelled_sample(docs, labels))
    found = qm.with_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    unseen = [r for r in found if r["doc_id"] and 250 <= r["doc_id"] < 400]
    assert np.mean([r["predicted"] == r["label"] for r in unseen]) > 0.95
    assert len({r["score"] for r in found if not r["text"]}) == 1


def test_nothing_to_learn_from_or_to_score(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = qm.fit_quality(*qm.labelled_sample(empty, empty.select("doc_id", "label")))
    assert qm.with_quality(empty, model).collect() == []
    assert model.score([np.zeros(0, dtype=np.uint8)])[0] == pytest.approx(0.5)
