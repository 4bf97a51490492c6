"""The mix against a plain water-filling of the targets and its own promises."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from docsnap.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cap, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(most * sizes[s] for s in capped)
        out = {s: most * sizes[s] if s in capped else rest * weight[s] / sum(weight[f] for f in free) for s in names}
        above = {s for s in free if out[s] > most * sizes[s] + 1e-9}
        if not above:
            return out
        capped |= above


def made(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        source = rng.choice(["hot"] * 6 + ["a", "b", "é", "c", None])
        rows.append((i, source, " ".join(["w"] * rng.randint(0, 60)), "x"))
    rows += [(9000, "only empty", None, "x"), (9001, "one", "single words here\x0b x", "x"), (None, "a", "no id", "x"), (5, "hot", "again", "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, copies string")


def test_plan_keeps_its_promises(spark):
    docs = made(spark)
    rows = mixing.mixing_plan(docs).collect()
    texts = docs.collect()
    sizes, by_id = defaultdict(int), {}
    for d in texts:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
        sizes[d.source] += size
        by_id.setdefault(d.doc_id, []).append((d.source, size))
    want = plain_targets(sizes)
    taken = defaultdict(int)
    assert len(rows) == len(texts)
    for r in rows:
        source = next(s for s, size in by_id[r.doc_id] if size == r["size"])
        assert r.source_size == sizes[source] and abs(r.target - want[source]) < 1e-6 * (1 + want[source])
        assert r.taken <= 3 * r["size"]
        taken[source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 60, source
    assert sorted(map(tuple, mixing.mixing_plan(docs.repartition(7)).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_documents_are_repeated_whole(spark):
    docs = made(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = Counter(r.doc_id for r in mixed.collect())
    plan = {r.doc_id: r.taken // r["size"] for r in mixing.mixing_plan(docs).collect() if r["size"] and r.doc_id not in (5, None)}
    assert {i: counts[i] for i in plan} == plan


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mixing_plan(empty).collect() == mixing.mixed_documents(empty).collect() == []
