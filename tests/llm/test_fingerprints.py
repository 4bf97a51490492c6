"""Fingerprints against plain votes, and the search against all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from docsnap.llm import fingerprints as fp


def plain(text):
    words = (text or "").lower().split()
    votes, total = Counter(), 0
    for a, b in zip(words, [*words[1:], None], strict=False):
        h = xxhash.xxh64_intdigest(a.encode(), 42)
        h = h if b is None else xxhash.xxh64_intdigest(b.encode(), h)
        weight = len(a) + len(b or "")
        total += weight
        votes.update({i: weight for i in range(64) if h >> i & 1})
    return sum(1 << i for i in range(64) if 2 * votes[i] > total)


def test_fingerprints_equal_plain_votes(spark):
    texts = [None, "", " \n ", "one", "One  two", "one\ttwo", "two one", "É été É", "a b " * 3000, " lead and trail "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.bits % 2**64 for r in fp.text_fingerprints(docs, ["doc_id"]).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert got[4] == got[5] != got[6]


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (1, 4), (2, 5)])
def test_search_equals_all_pairs(spark, radius, blocks):
    rng = random.Random(blocks)
    values = {0, 2**64 - 1}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(8):
            values.add(at)
            at ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))})
    prints = spark.createDataFrame([(fp._signed(v),) for v in values], "bits long")
    pairs = [(r.a % 2**64, r.b % 2**64) for r in fp.pairs_within(prints, radius, blocks).collect()]
    want = {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= radius}
    assert len(pairs) == len(want) and set(map(frozenset, pairs)) == want


def test_counts_of_near_texts(spark):
    docs = spark.createDataFrame([(1, 0), (2, 0), (3, 7), (4, 15), (5, -1)], "doc_id long, bits long")
    got = {r.doc_id: (r.near_texts, r.copies) for r in fp.count_near(docs).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (2, 1), 4: (1, 1), 5: (0, 1)}
    assert fp.count_near(docs.limit(0)).collect() == []
