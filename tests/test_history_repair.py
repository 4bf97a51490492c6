"""Validity periods, the repaired history and the person directory."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from docsnap.operators import periods
from docsnap.operators.changes import greatest_rows, platform_snapshots
from docsnap.operators.consolidation import consolidated
from docsnap.operators.linking import last_listing_states, person_directory
from docsnap.schemas import DIMENSIONS, LISTING, LISTING_COLUMNS
from docsnap.sources.tables import listing_history


@pytest.fixture(params=["small_dir", "odd_dir"])
def history(spark, request):
    return listing_history(spark, request.getfixturevalue(request.param))


def test_every_snapshot_can_be_rebuilt_from_the_periods(history):
    found = periods.validity_periods(history).checkpoint()
    rebuilt = periods.rebuilt_snapshots(found, platform_snapshots(history))
    stored = greatest_rows(history, ["snapshot_ts", F.col("platform.id"), "practitioner_id"]).select("r.*")
    assert rows_of(rebuilt) == rows_of(stored.select(*LISTING_COLUMNS))
    assert found.agg(F.sum("snapshots")).first()[0] == stored.count()
    assert found.count() < stored.count()


def listing(ts, phone, practitioner="7", platform="plt_1", **changed):
    """A made-up stored row."""
    import datetime as dt
    pair = lambda value: {"id": f"x_{value}", "label": value}
    row = {"practitioner_id": practitioner, "status": pair("Actif"), "first_name": "Nadia", "last_name": "Test", "gender": pair("non renseigné"),
           "specialty": pair("Cardiologie"), "city": pair("Rabat"), "birth_date": None, "phone": phone, "whatsapp": "", "landline": "", "email": "",
           "activity_window_days": None, "last_login": None, "snapshot_ts": dt.datetime(2025, 1, ts), "platform": {"id": platform, "label": platform}}
    return tuple((row | changed)[c] for c in LISTING_COLUMNS)


def test_periods_follow_the_calendar_of_the_platform(spark):
    rows = [listing(1, "a"), listing(3, "a"), listing(4, "b"), listing(6, "b"),  # day 2 skipped the platform, day 5 missed the listing
            listing(5, "z", practitioner="8"), listing(2, "z", platform="plt_2")]
    found = periods.validity_periods(spark.createDataFrame(rows, LISTING))
    own = found.where("practitioner_id = '7' and platform.id = 'plt_1'").orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to.day, r.snapshots, r.is_current, r.phone) for r in own] == [
        (1, 3, 2, False, "a"), (4, 4, 1, False, "b"), (6, 6, 1, True, "b")]


def brute_force_persons(states):
    """Union-find over the contacts of all listings."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys, reached = [], defaultdict(lambda: {"phones": set(), "emails": set()})
    for s in states:
        key = f"{s.platform.id}|{s.practitioner_id}"
        keys.append(key)
        phones = {p.strip() for p in (s.phone or "").split(",")} - {""}
        emails = {(s.email or "").strip().lower()} - {""}
        reached[key] = {"phones": phones, "emails": emails}
        root(("key", key))
        for contact in [("p", p) for p in phones] + [("e", e) for e in emails]:
            parent[root(("key", key))] = root(contact)
    groups = defaultdict(list)
    for key in keys:
        groups[root(("key", key))].append(key)
    return {min(members): (len(members), *["|".join(sorted(set().union(*[reached[m][kind] for m in members]))) for kind in ("phones", "emails")])
            for members in groups.values()}


def test_person_directory_agrees_with_union_find(history):
    states = last_listing_states(history).collect()
    assert len(states) == history.select("platform.id", "practitioner_id").distinct().count()
    rows = person_directory(history).collect()
    assert {r.person: (r.listings, r.phones, r.emails) for r in rows} == brute_force_persons(states)
    assert sum(r.listings for r in rows) == len(states)
    assert not any("non renseigné" in f"{r.platforms}|{r.cities}|{r.specialties}".split("|") for r in rows)


def test_a_long_chain_of_listings_is_one_person(spark):
    order = list(range(1000))
    random.Random(4).shuffle(order)
    rows = [listing(1, f"+2126{i:08d},+2126{i + 1:08d}", practitioner=str(order[i]), city={"id": "v", "label": f"Ville {i % 3}"}) for i in range(1000)]
    found = person_directory(spark.createDataFrame([*rows, listing(1, "", practitioner="alone")], LISTING)).collect()
    assert Counter(r.listings for r in found) == {1000: 1, 1: 1}
    person = max(found, key=lambda r: r.listings)
    assert (person.person, person.cities, person.phones.count("|")) == ("plt_1|0", "Ville 0|Ville 1|Ville 2", 1000)


def test_repair_deals_rows_out_by_listing_before_sorting_them(spark, small_dir):
    """A dimension has few values, so a shuffle by label would fill few tasks;
    and whole files would be sorted by an aggregation before the shuffle."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        plan = consolidated(listing_history(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == len(DIMENSIONS) and "SortMergeJoin" not in plan
    assert plan.rindex("SortAggregate") < plan.index("Exchange hashpartitioning(snapshot_ts")
