"""Ranked search against scores worked out one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from docsnap.llm import search
from docsnap.llm.search import ranked_documents


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs if terms_of(text)]
    n, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item_id for t in terms_of(text)}
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted & c.keys())
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:50], 1)]
    return sorted(rows)


def compare(spark, docs, items):
    found = ranked_documents(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, items)


def made_up(seed, n):
    rng = random.Random(seed)
    words = [f"{a}{i}" for i in range(40) for a in ("w", "É", "W")] + ["the", "The,", "x-y", "字"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(1, 60))) for _ in range(n)]
    return rng, texts


def test_agrees_with_brute_force(spark):
    _, texts = made_up(1, 700)
    docs = [*enumerate(texts), (9001, texts[3]), (9002, texts[3]), (9003, None), (9004, ""), (9005, "... !"), (9006, "the " * 5000)]
    compare(spark, docs, [*enumerate(made_up(2, 30)[1]), (50, "the the"), (51, None), (52, "nowhere"), (53, texts[3]), (1, "字")])


def test_several_blocks_of_items_and_shards(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEMS", 7)
    monkeypatch.setattr(search, "SHARD", 64)
    monkeypatch.setattr(search, "STAGE_SHARES", [0.1, 1.0])
    compare(spark, list(enumerate(made_up(3, 500)[1])), list(enumerate(made_up(4, 40)[1])))


def test_empty_tables_and_missing_ids(spark):
    compare(spark, [], [(1, "word")])
    compare(spark, [(1, "word")], [])
    docs = spark.createDataFrame([(None, "one two"), (5, "one two"), (6, "three")], "doc_id bigint, text string")
    found = ranked_documents(docs, spark.createDataFrame([(1, "one")], "item_id bigint, text string")).collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 5), (2, None)]
