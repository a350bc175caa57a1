"""Hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tablesync.llm import hard_negatives

SCHEMA = "vec_id long, vector array<float>, label int, score string"


def brute_force(rows, every: int) -> set[tuple]:
    usable = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(float(np.float32(x)) * 256) for x in vector])
        usable[vec_id] = min(usable.get(vec_id, row), row)
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in usable.items() if i != anchor)
        for below, positive in [(s, i) for s, i in scores if usable[i][0] == label][:5]:
            inside = [(-s, i) for s, i in scores if usable[i][0] != label and 80 * -below <= 100 * -s <= 100 * -below]
            found |= {(anchor, positive, rank, i, -below, s) for rank, (s, i) in enumerate(inside[:5], 1)}
    return found


def made_up_rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 12)) * 0.3
    rows = [(i, (centres[i % 40] + rng.normal(size=12) * 0.1).round(2).tolist(), int(rng.integers(0, 3)), "") for i in range(900)]
    rows += [(i, rows[i - 900][1], 2, "same vector, other label") for i in range(900, 930)]
    odd = [(1000, None, 1, ""), (1010, [1.0] * 12, None, ""), (1020, [float("nan")] * 12, 1, ""), (1030, [None] * 12, 1, ""), (None, [1.0] * 12, 1, "")]
    return rows + odd + [(1040, [0.0] * 12, 1, ""), (1050, [], 1, ""), (1060, [0.5, 0.5], 1, ""), (0, [9.0] * 12, 2, "repeated id"), rows[20]]


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    for size in (hard_negatives.BLOCK_ROWS, 64):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", size)
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
        want = brute_force(rows, 10)
        assert len(found) == len(want) > 1000
        assert {tuple(r) for r in found} == want


def test_large_components_keep_exact_scores(spark):
    rows = [(0, [3e5, 1.0], 1, ""), (1, [3e5, 2.0], 1, ""), (2, [3e5, 1.0], 2, "")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).first()
    assert (found.positive_score, found.negative_score) == (76_800_000**2 + 256 * 512, 76_800_000**2 + 256 * 256)


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
