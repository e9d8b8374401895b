"""Hard negatives against a search over all rows, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablekit.llm import hard_negatives


@pytest.mark.parametrize("low, high", [(-256, 256), (0, 2), (-5, 0), (-(2**12), 2**20), (-(2**24), 2**24), (7, 8)])
def test_packed_scores_are_exact(low, high):
    rng = np.random.default_rng(1)
    anchors, rows = rng.integers(low, high, (9, 17)), rng.integers(low // 2, high, (31, 17))
    assert (hard_negatives.packed_scores(anchors, rows) == anchors @ rows.T).all()


def brute(rows):
    last = 2**63 - 1
    whole = [
        (last if i is None else i, label, [math.floor(256 * x) for x in v], place)
        for place, (i, v, label) in enumerate(rows)
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, label, a, place in whole:
        if anchor == last or anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, own == label) for i, own, v, p in whole if p != place)
        for s, positive, same in [x for x in scored if x[2]][:5]:
            near = [(n, i) for n, i, other in scored if not other and 50 * -s <= 100 * -n <= 95 * -s][:3]
            found += [(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(tuple(None if x == last else x for x in row) for row in found)


def test_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + 0.4 * rng.normal(size=6)).tolist(), int(rng.integers(0, 4)) if i % 3 else 1) for i in range(400)]
    rows += [(1000 + i, [0.5] * 6, i % 2) for i in range(120)]  # one very common vector
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [math.nan] * 6, 1), (2030, [math.inf], 1), (2040, [1.0] * 6, None)]
    rows += [(2050, [2.0], 3), (20, rows[20][1], rows[20][2]), (2060, [1.0] * 6, 77)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    found = hard_negatives.mine_negatives(vectors, vectors["vec_id"] % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows)
    assert hard_negatives.mine_negatives(vectors.limit(0), vectors["vec_id"] % 10 == 0).count() == 0
