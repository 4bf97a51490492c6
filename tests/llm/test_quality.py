"""Quality scores on held-out rows, and the fit against plain numpy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from docsnap.llm import quality


@pytest.fixture(scope="module")
def tables(spark):
    # Invented texts: sentences are good; shouting, tables and noise are bad.
    rng = random.Random(5)
    words = "the river runs under an old bridge and many boats pass it every day in summer".split()
    docs, labels = [], []
    for i in range(1200):
        text = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        good = i % 4 > 0
        if good:
            text = " ".join(text).capitalize() + "."
        elif i % 8:
            text = " | ".join(text)
        else:
            text = "!! ".join(text).upper()
        docs.append((i, text, "x"))
        labels.append((i, int(good), 0))
    docs += [(5000, None, "x"), (5001, "", "x"), (None, "A quiet river runs under the bridge.", None), (3, docs[3][1], "x")]
    labels += [(7, None, 1), (99999, 1, 0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_held_out_documents_are_told_apart(tables):
    docs, labels = tables
    rows = quality.quality_scores(docs, labels).collect()
    assert len(rows) == docs.count()
    want = {r.doc_id: r.quality for r in labels.collect() if r.quality is not None}
    for r in rows:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    held = [r for r in rows if r.held_out and r.doc_id in want]
    assert np.mean([r.predicted == want[r.doc_id] for r in held]) > 0.98


def test_filter_agrees_with_the_scores_and_keeps_columns(tables):
    docs, labels = tables
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    want = sorted(str(r.doc_id) for r in quality.quality_scores(docs, labels).where("predicted = 1").collect())
    assert sorted(str(r.doc_id) for r in kept.collect()) == want


def test_normal_equations_equal_one_fit_in_memory(spark):
    rng = np.random.default_rng(0)
    stats, label = rng.uniform(size=(200, len(quality.STATISTICS))), rng.integers(0, 2, 200)
    df = spark.createDataFrame([(s.tolist(), float(y)) for s, y in zip(stats, label, strict=True)], "stats array<double>, label double").repartition(5)
    model = quality.QualityModel(stats.mean(0), stats.std(0), rng.normal(size=(stats.shape[1], quality.FEATURES)), rng.uniform(size=quality.FEATURES))
    x = model.features(stats)
    want = np.linalg.solve(x.T @ x + quality.PENALTY * np.eye(x.shape[1]), x.T @ label)
    model.weights = quality._ridge(df, model)
    assert np.allclose(x @ model.weights, x @ want, atol=1e-6)


def test_nothing_to_learn_from(spark, tables):
    docs, labels = tables
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(docs.limit(0), labels).collect() == []
