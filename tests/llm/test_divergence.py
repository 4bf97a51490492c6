"""Source divergence against the sums written out term by term."""

from __future__ import annotations

import random
import re
from collections import Counter

from docsnap.llm.divergence import source_divergence


def shares(count, total, terms):
    return 1 + 1_000_000_000 * (count + 2) // (total + 2 * terms)


def apart(p, q):
    return (p - q) * (p - q) // (p + q)


def brute_force(docs):
    uses, documents, groups = Counter(), Counter(), set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses.update((lang, source, w) for w in words)
        documents.update((lang, w) for w in set(words))
    rows = []
    for lang, source in groups:
        kept = [w for (at, w), n in documents.items() if at == lang and n >= 10]
        peers = [s for at, s in groups if at == lang]
        total = {s: sum(uses[lang, s, w] for w in kept) for s in peers}
        p = {s: {w: shares(uses[lang, s, w], total[s], len(kept)) for w in kept} for s in peers}
        q = {w: shares(sum(uses[lang, s, w] for s in peers), sum(total.values()), len(kept)) for w in kept}
        pairs = [(sum(apart(p[source][w], p[s][w]) for w in kept), s) for s in peers if s != source]
        terms = [(apart(p[source][w], q[w]), w) for w in kept if uses[lang, source, w] and p[source][w] > q[w]]
        for part, found, limit in (("pair", pairs, None), ("term", terms, 10)):
            ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
            rows += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(rows)


def compare(spark, docs):
    frame = spark.createDataFrame(docs, "text string, lang string, source string").repartition(5)
    assert sorted(tuple(r) for r in source_divergence(frame).collect()) == brute_force(docs)


def test_agrees_with_brute_force(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in "abÉçñ字" for b in ("", "a", "Bé", "z")] + ["don't", "x1y", "A b", "İ"]
    docs = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30))), rng.choice(["en", "fr", None]), f"s{min(rng.randrange(9), 4)}") for _ in range(400)]
    compare(spark, [*docs, ("", "en", "empty"), (None, "en", None), ("word", "de", "s1"), ("other", "de", "s2"), ("alone " * 9, "es", "s1"), *[("w0rd", "it", "s1")] * 12])


def test_one_source_and_no_rows(spark):
    compare(spark, [("one two", "en", "a")] * 10)
    compare(spark, [])
