"""Sketch accuracy, contact linking against a brute-force union-find, and
held-out accuracy of the specialty model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import sql_rows
from docsnap.functions import rules
from docsnap.operators import analytics, linking, specialty_model
from docsnap.schemas import LISTING
from docsnap.sources.tables import listing_history, staged_rows


def test_distinct_estimate_within_five_percent(spark, small_dir):
    exact = dict(sql_rows(small_dir, """
        select city.id, count(distinct (platform.id, practitioner_id)) from listing_history group by 1"""))
    got = {r.city_id: r.distinct_listings for r in analytics.approx_distinct_by_city(listing_history(spark, small_dir)).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_login_age_quantiles_rank_bound(spark, small_dir):
    history = listing_history(spark, small_dir)
    never = dt.datetime(1900, 1, 1)
    rows = history.where(F.col("last_login").isNotNull()).select("snapshot_ts", "last_login").collect()
    ages: dict = {}
    for r in rows:
        if r.last_login != never:
            ages.setdefault(r.snapshot_ts, []).append((r.snapshot_ts - r.last_login).total_seconds() / 86400)
    out = {r.snapshot_ts: r for r in analytics.login_age_quantiles(history).collect()}
    assert set(out) == set(ages)
    for ts, values in ages.items():
        values.sort()
        n = len(values)
        assert out[ts].n == n
        for q, got in ((0.5, out[ts].p50), (0.9, out[ts].p90)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def _brute_force(snapshot_rows):
    by_contact = {}
    nodes = set()
    for r in snapshot_rows:
        node = f"{r.platform.id}|{r.practitioner_id}"
        nodes.add(node)
        contacts = [p.strip() for p in (r.phone or "").split(", ") if p.strip()]
        contacts = ["tel:" + c for c in contacts]
        if (r.email or "").strip():
            contacts.append("mail:" + r.email.strip().lower())
        for c in contacts:
            by_contact.setdefault(c, []).append(node)
    pairs = [(ns[0], n) for ns in by_contact.values() for n in ns[1:]]
    find = _union_find(pairs)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {n: (min(groups[find(n)]), len(groups[find(n)])) for n in nodes}


def test_linking_matches_union_find(spark, small_dir):
    history = listing_history(spark, small_dir)
    newest = history.select(F.max("snapshot_ts")).first()[0]
    expected = _brute_force(history.where(F.col("snapshot_ts") == newest).collect())
    got = {f"{r.platform_id}|{r.practitioner_id}": (r.person, r.group_size)
           for r in linking.link_by_contact(history).collect()}
    assert got == expected


def test_linking_hot_contact_and_chains(spark):
    # Made-up listings: one phone shared by many listings, a chain linked
    # through alternating phone and email, and a listing with no contact.
    ts = dt.datetime(2025, 1, 1)

    def row(pid, phone, email):
        return (pid, ("sta_a", "Actif"), "", "", ("s", ""), ("p", ""), ("c", ""), None, phone, "", "",
                email, None, None, ts, ("plt_x", "X"))

    rows = [row(f"hot{i:03d}", "+212600000000", "") for i in range(60)]
    rows += [row("c1", "+2121", ""), row("c2", "+2121, +2122", ""), row("c3", "+2122", "A@x.example "),
             row("c4", "", " a@x.example"), row("alone", "", "")]
    history = spark.createDataFrame(rows, LISTING)
    got = {r.practitioner_id: (r.person, r.group_size) for r in linking.link_by_contact(history).collect()}
    assert got["hot059"] == ("plt_x|hot000", 60)
    assert {got[k] for k in ("c1", "c2", "c3", "c4")} == {("plt_x|c1", 4)}
    assert got["alone"] == ("plt_x|alone", 1)


def test_specialty_model_held_out_accuracy(spark, small_dir):
    rules_list = rules.load_specialty_rules(spark, small_dir)
    labelled = specialty_model.labelled_texts(staged_rows(spark, small_dir), rules_list)
    known = labelled.where(F.col("category").isNotNull())
    train, test = known.randomSplit([0.7, 0.3], seed=7)
    model = specialty_model.train(train)
    scored = specialty_model.predict(model, test.select("text", F.col("category").alias("truth")))
    rows = scored.select("truth", "predicted_category").collect()
    assert rows
    accuracy = sum(r.truth == r.predicted_category for r in rows) / len(rows)
    assert accuracy >= 0.8


def test_persons_by_platform_count_matches_union_find(spark, small_dir):
    history = listing_history(spark, small_dir)
    newest = history.select(F.max("snapshot_ts")).first()[0]
    groups = _brute_force(history.where(F.col("snapshot_ts") == newest).collect())
    platforms: dict = {}
    for node, (person, _) in groups.items():
        platforms.setdefault(person, set()).add(node.split("|")[0])
    expected: dict = {}
    for ps in platforms.values():
        expected[len(ps)] = expected.get(len(ps), 0) + 1
    got = {r.platforms: r.persons for r in linking.persons_by_platform_count(linking.link_by_contact(history)).collect()}
    assert got == expected
