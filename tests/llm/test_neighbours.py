"""Neighbours against brute force: exact distances, order and recall."""

from __future__ import annotations

import numpy as np
import pytest

from docsnap.llm import neighbours


def brute(vectors, query, k=10):
    ids = np.array([i for i in vectors if i != query])
    scores = np.sqrt(((np.array([vectors[i] for i in ids]) - vectors[query]) ** 2).sum(1))
    return [(int(ids[j]), scores[j]) for j in np.lexsort((ids, scores))[:k]]


@pytest.mark.parametrize(("clusters", "block"), [(1, 100), (40, 100), (40, 20_000)])
def test_recall_with_many_and_few_parts(spark, monkeypatch, clusters, block):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", block)
    rng = np.random.default_rng(clusters)
    points = rng.normal(size=(3000, 24)) + 6 * rng.normal(size=(clusters, 24))[rng.integers(0, clusters, 3000)]
    vectors = dict(enumerate(points))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(df, df.where("vec_id % 20 = 0")).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        assert r.score == pytest.approx(np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id]), abs=1e-12)
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20)) and all(len(f) == 10 for f in found.values())
    hits = [len({i for i, _ in f} & {i for i, _ in brute(vectors, q)}) for q, f in found.items()]
    assert np.mean(hits) >= 9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [0.0, 2.0]), (8, [0.0, 2.0]), (9, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, part int")
    got = sorted(tuple(r) for r in neighbours.nearest(df, df).where("query_id in (0, 4, 8)").collect())
    far = 5**0.5
    assert got == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 8, far), (8, 1, 0, far), (8, 2, 1, far), (8, 3, 2, far)]
    assert neighbours.nearest(df.limit(0), df).collect() == []


def test_parts_are_balanced():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(800, 2))
    parts = neighbours.balanced_parts(neighbours._near(points, points, 11), 8, rng)
    assert np.bincount(parts).tolist() == [100] * 8
