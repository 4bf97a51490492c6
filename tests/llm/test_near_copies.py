"""Near copies against a brute-force comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from docsnap.llm import near_copies as nc
from docsnap.llm.components import components


def plain_fingerprint(text, k=3):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(values, radius):
    """values: {id: fingerprint} -> {id: least reachable id}."""
    left, out = set(values), {}
    while left:
        group, queue = set(), [min(left)]
        while queue:
            at = queue.pop()
            if at in group:
                continue
            group.add(at)
            queue += [o for o in left - group if bin(values[o] ^ values[at]).count("1") <= radius]
        out |= dict.fromkeys(group, min(group))
        left -= group
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["Alpha", "béta", "GAMMA", "ÉTÉ", "delta", "mu", "nu", "xi", "rho", "tau"]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "one two"), (5, "One TWO"), (6, "É x y")]
    for i in range(40):
        base = [rng.choice(words) for _ in range(120)]
        rows.append((100 + 10 * i, " ".join(base)))
        for j in range(1, 4):
            base[rng.randrange(120)] = "edited"
            rows.append((100 + 10 * i + j, "\n".join(base)))
    return rows


def test_components_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in nc.near_copies(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts}
    groups = plain_components(prints, 3)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i, _ in texts}
    kept = nc.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_links_join_the_same_groups_as_all_pairs(spark, radius):
    rng = random.Random(radius)
    values = {0, (1 << 64) - 1}
    for _ in range(30):
        at = rng.getrandbits(64)
        for _ in range(12):
            values.add(at)
            at ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))})
    values = sorted(values)
    texts = spark.createDataFrame([(nc._signed(v),) for v in values], "bits long")
    links = [(r.a % 2**64, r.b % 2**64) for r in nc.fingerprint_links(texts, radius).collect()]
    assert all(bin(a ^ b).count("1") <= radius for a, b in links)
    want = plain_components(dict(zip(values, values, strict=True)), radius)
    root = {v: v for v in values}
    for _ in values:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == want


def test_long_runs_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nc, "BLOCK", 8)
    import pyarrow as pa

    rng = random.Random(1)
    bits = np.array([rng.getrandbits(6) | (i << 32) for i in range(30)], np.uint64)
    masks = nc.blanked_segments(3)
    stream = [pa.RecordBatch.from_arrays([pa.array(np.full(len(p), 64, np.int64)), pa.array(p.view(np.int64))], names=["entry", "bits"])
              for p in (bits[:3], bits[3:20], bits[20:])]
    stream.append(pa.RecordBatch.from_arrays([pa.array([128], pa.int64()), pa.array([5], pa.int64())], names=["entry", "bits"]))
    out = pa.Table.from_batches(list(nc._match(iter(stream), 3, masks))).to_pylist()
    passed_on = [r for r in out if r["b"] is None]
    assert [r["a"] for r in passed_on] == bits.view(np.int64).tolist()
    found = spark.createDataFrame([tuple(r.values()) for r in out], nc.FOUND)
    links = [(r.a, r.b) for r in nc._large_entries(found, 3).collect()]
    want = plain_components({int(b): int(b) for b in bits}, 3)
    root = {int(b): int(b) for b in bits}
    for _ in bits:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 4), (200, 201)]
    roots = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in roots:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(51)), list(range(100, 140)), [200, 201]]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nc.near_copies(empty).collect() == []
    assert nc.without_near_copies(empty).collect() == []


def test_rows_that_share_an_id_or_lack_one_are_judged_by_their_texts(spark):
    """Every group keeps a document, although ids repeat or are missing."""
    first, second, third, fourth = ("one small red fox ran off", "seven grey seas lay still", "nobody counts old wooden spoons", "late trains wait for rain")
    rows = [(3, first), (5, first), (5, second), (5, second), (9, second), (None, third), (None, third), (None, fourth), (None, None), (None, None)]
    kept = nc.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(3, first), (5, second), (None, third), (None, fourth), (None, None)], key=repr)
