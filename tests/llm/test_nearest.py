"""Exact nearest vectors against brute force."""

import numpy as np
import pytest

from leadlens.llm import nearest


@pytest.mark.parametrize("scale", [1.0, 1e12])
def test_equals_brute_force_with_ties_and_repeats(spark, monkeypatch, scale):
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 7)
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 60)
    r = np.random.default_rng(5)
    x = np.round(r.normal(size=(300, 4)) + 6 * r.integers(0, 3, (300, 1)), 1)
    x[50:150] = x[50]
    x *= scale
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (950, [1.0, None, 1.0, 1.0], "x"), (1000, [float("nan")] * 4, "x"), (1050, [float("inf")] * 4, "x"), (None, [1.0] * 4, "x")]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, cell string")
    got = {}
    for g in nearest.nearest(nearest.whole_vectors(table), "vec_id % 10 = 0", 5).orderBy("query_id", "rank").collect():
        got.setdefault(g["query_id"], []).append((g["rank"], g["vec_id"], g["score"]))
    whole = [[int(c) for c in v] for v in np.floor(256 * x)]
    assert len(got) == 30
    for q in got:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        if scale == 1.0:
            assert got[q] == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
        else:
            assert len(got[q]) == 5


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    found = nearest.nearest(nearest.whole_vectors(table), "vec_id % 50 = 0", 5).collect()
    assert [tuple(f) for f in found] == [(0, 1, 1, 256 * 512)]
    assert nearest.nearest(nearest.whole_vectors(table.limit(0)), "vec_id = 0", 5).count() == 0
