"""Hard negatives on small made-up vectors, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorlens.llm import hard_negatives as hard

ROWS = "vec_id long, embedding array<float>, label int, shard string, vector string"  # extra columns with clashing names
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def _brute_force(ids, labels, x):
    """Every anchor (id divisible by 10) against all rows, in whole numbers of any size."""
    want = set()
    x = np.array([[int(v) for v in np.floor(256 * row.astype(float))] for row in x], dtype=object)
    for i in np.flatnonzero(ids % 10 == 0):
        scores = [int(s) for s in x @ x[i]]
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            want |= {(ids[i], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(fits[:5])}
    return want


def _mined(spark, ids, labels, x, odd=()):
    rows = [(int(i), v.tolist(), int(c), "s", None) for i, v, c in zip(ids, x, labels, strict=True)]
    found = hard.hard_negatives(spark.createDataFrame(rows + list(odd), ROWS), F.col("vec_id") % 10 == 0)
    return {tuple(r) for r in found.select(COLUMNS).collect()}


@pytest.mark.parametrize("grouped", [False, True])
def test_equals_brute_force_over_several_shards(spark, monkeypatch, grouped):
    monkeypatch.setattr(hard, "SHARD_ROWS", 300)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 6))
    if grouped:  # rows in tight groups, so that most of a tree lies outside the windows
        x = rng.normal(size=(9, 6))[np.arange(900) % 9] * 3 + x / 50
    x = x.astype(np.float32)
    x[200:420] = x[200]  # one common vector, more often than a leaf holds rows
    ids, labels = np.arange(900), rng.integers(0, 3, 900)
    odd = [  # made up for the test: rows that take no part, and a repeated one
        (None, [9.0] * 6, 0, "s", None), (5000, None, 0, "s", None), (5010, [float("nan")] * 6, 0, "s", None),
        (5020, [None] * 6, 0, "s", None), (5030, [9.0] * 6, None, "s", None), (3, x[3].tolist(), int(labels[3]), "s", None),
    ]
    want = _brute_force(ids, labels, x)
    assert len(want) > 100
    assert _mined(spark, ids, labels, x, odd) == want


def test_large_numbers_stay_exact(spark):
    x = np.random.default_rng(6).normal(size=(60, 2)).astype(np.float32) * np.float32(2e6)
    ids, labels = np.arange(60), np.arange(60) % 2
    want = _brute_force(ids, labels, x)
    assert max(r[4] for r in want) > 2**53
    assert _mined(spark, ids, labels, x) == want


def test_shorter_vectors_end_in_zeros(spark):
    x = [np.float32([4, 0, 0]), np.float32([4]), np.float32([4, 9]), np.float32([3.5, 1, 1]), np.float32([])]
    got = _mined(spark, np.array([10, 1, 2, 3, 4]), [0, 0, 1, 1, 1], x)
    full = 4 * 256 * 4 * 256
    assert got == {(10, 1, 1, 2, full, full), (10, 1, 2, 3, full, full * 7 // 8)}


def test_tables_without_anchors_or_negatives(spark):
    assert _mined(spark, np.array([]), [], []) == set()
    assert _mined(spark, np.array([1, 2]), [0, 0], np.ones((2, 3), np.float32)) == set()
    assert _mined(spark, np.array([10, 20]), [0, 0], np.ones((2, 3), np.float32)) == set()
