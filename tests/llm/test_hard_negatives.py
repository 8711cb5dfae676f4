"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score string"


def expected(rows, positives=5, negatives=10):
    kept = [
        (k, vec_id, [math.floor(256 * float(np.float32(x))) for x in vector], label)
        for k, (vec_id, vector, label, *_) in enumerate(rows)
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for n, anchor_id, vector, label in kept:
        if anchor_id % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), vec_id, k, own) for k, vec_id, v, own in kept if k != n)
        for score, positive_id, *_ in [s for s in scored if s[3] == label][:positives]:
            near = [s for s in scored if s[3] != label and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            out += [(anchor_id, positive_id, rank, s[1], -score, -s[0]) for rank, s in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with ties, a frequent label, a rare one, short, missing and endless numbers."""
    rng = np.random.default_rng(8)
    rows = []
    for k in range(900):
        vector = rng.normal(0, 0.2, 20) * np.where(np.arange(20) < 6, 2, 0.4)
        if k % 9 == 0:
            vector = np.round(vector * 2) / 2
        rows.append((k, vector.tolist(), int(rng.choice([0, 0, 0, 1, 2, 3])), "p", "s"))
    rows[890:] = [(k, v, 77, "p", "s") for k, v, *_ in rows[890:]]
    odd = [None, [], [1.0], [float("nan")] * 20, [0.1, None], [float("inf")] * 20, [-0.5] * 20]
    rows += [(1000 + 10 * k, v, 1, "p", "s") for k, v in enumerate(odd)]
    return rows + [(None, [0.1] * 20, 1, "p", "s"), (2000, [0.1] * 20, None, "p", "s"), (2010, [0.3] * 20, 5, "p", "s")]


@pytest.mark.parametrize("blocks", [(1 << 14, 1 << 13), (400, 60)])
def test_hard_negatives_equal_a_full_comparison(spark, rows, blocks, monkeypatch):
    monkeypatch.setattr(hn, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", blocks[1])
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_no_vectors_and_no_anchors(spark, rows):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert hn.hard_negatives(spark.createDataFrame(rows[:50], SCHEMA), F.lit(False)).collect() == []


def test_the_index_leaves_out_light_dimensions_and_loses_no_pair():
    rng = np.random.default_rng(9)
    anchors, rows = rng.normal(0, 1, (40, 32)) * np.geomspace(4, 0.01, 32), rng.normal(0, 1, (500, 32))
    rows /= np.sqrt((rows**2).sum(axis=1)).max()
    anchors /= np.sqrt((anchors**2).sum(axis=1)).max()
    suffix = np.append(np.sqrt(np.cumsum(rows[:, ::-1] ** 2, axis=1)[:, ::-1]).max(axis=0), 0)
    thresholds = np.linspace(0.2, 0.5, 40)
    index = hn.Index(anchors, suffix, thresholds)
    assert index.lists[0][1] > index.lists[-1][1] == 0
    found = set(zip(*map(np.ndarray.tolist, index.candidates(rows.astype(np.float32))), strict=True))
    wanted = set(zip(*map(np.ndarray.tolist, np.nonzero(anchors @ rows.T >= thresholds[:, None])), strict=True))
    assert wanted <= found and len(found) < 0.5 * 40 * 500
