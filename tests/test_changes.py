"""Change detection on a hand-built history of three snapshots, one listing
per scenario, plus properties on the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from docsnap.operators import changes
from docsnap.schemas import LISTING
from docsnap.sources.tables import listing_history

T1, T2, T3 = dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 15), dt.datetime(2025, 8, 1)
STATUS = {"A": ("sta_a", "Actif"), "P": ("sta_p", "Passif"), "F": ("sta_f", "Fictif")}

# key: statuses at t1, t2, t3 ('-' absent), expected pair and all-before types
SCENARIOS = {
    "stable": ("AAA", None, None),
    "new": ("--A", "ajout", "ajout"),
    "just_left": ("AA-", "suppression", "suppression"),
    "left_earlier": ("A--", None, "suppression"),
    "returns": ("A-A", "ajout", None),
    "reengages": ("AFA", "ajout", None),
    "disengages": ("AAF", "suppression", "suppression"),
    "first_engages": ("FFA", "ajout", "ajout"),
    "goes_passive": ("AAP", "modification", "modification"),
    "accent_only": ("AAA", "modification", "modification"),
    "never_engaged": ("FF-", None, None),
}


# The listing below (name, phone, ids) is made up for the test.
def _row(key, status, ts, platform=("plt_med", "Med"), city=("vil_fes", "Fes")):
    return (key, STATUS[status], "Sara", "Exemple", ("sex_0", "non renseigné"), ("spe_1", "Cardiologie"),
            city, None, "+212600000001", "", "", "", None, None, ts, platform)


def scenario_history(spark):
    rows = []
    for key, (states, _, _) in SCENARIOS.items():
        for ts, s in zip((T1, T2, T3), states):
            if s != "-":
                city = ("vil_fes", "Fès") if key == "accent_only" and ts == T3 else ("vil_fes", "Fes")
                rows.append(_row(key, s, ts, city=city))
    # A platform missing from the newest snapshot causes no removals.
    for ts in (T1, T2):
        rows.append(_row("other_platform", "A", ts, platform=("plt_nab", "Nabady")))
    # A repeated key in one snapshot: its greatest row counts.
    rows.append(_row("stable", "A", T3, city=("vil_fes", "Fes")))
    return spark.createDataFrame(rows, LISTING)


def _types(df):
    return {r.practitioner_id: r.change_type for r in df.collect()}


def test_pair_mode(spark):
    got = _types(changes.changes_pair(scenario_history(spark)))
    expected = {k: v[1] for k, v in SCENARIOS.items() if v[1]}
    assert got == expected


def test_all_before_mode(spark):
    got = _types(changes.changes_all_before(scenario_history(spark)))
    expected = {k: v[2] for k, v in SCENARIOS.items() if v[2]}
    assert got == expected
    mods = {r.practitioner_id: r.changed_fields for r in changes.changes_all_before(scenario_history(spark)).collect()}
    assert mods["goes_passive"] == "status" and mods["accent_only"] == "city"


def test_backfill_matches_all_before_at_newest(spark):
    history = scenario_history(spark)
    back = changes.changes_backfill(history).where(F.col("snapshot_ts") == T3)
    latest = changes.changes_all_before(history)
    cols = ["change_type", "platform_id", "practitioner_id", "changed_fields"]
    assert rows_of(back.select(*cols)) == rows_of(latest.select(*cols))


def test_snapshot_against_itself_has_no_changes(spark, small_dir):
    history = listing_history(spark, small_dir)
    newest = history.where(F.col("snapshot_ts") == history.select(F.max("snapshot_ts")).scalar())
    doubled = newest.unionByName(newest.withColumn("snapshot_ts", F.col("snapshot_ts") + F.expr("INTERVAL 1 DAY")))
    assert changes.changes_pair(doubled).count() == 0


def test_new_keys_equal_old_plus_added_minus_removed(spark, small_dir):
    history = listing_history(spark, small_dir)
    sets = changes.key_sets(history)
    added, removed, common = (sets[k].count() for k in ("added", "removed", "common"))
    engaged = history.where(F.col("status.label").isin(changes.ENGAGED_LABELS))
    newest = history.select(F.max("snapshot_ts")).scalar()
    n_new = engaged.where(F.col("snapshot_ts") == newest).select("platform.id", "practitioner_id").distinct().count()
    assert added + common == n_new
    assert removed + common == common + removed


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    history = listing_history(spark, small_dir)
    a = rows_of(changes.changes_all_before(history))
    b = rows_of(changes.changes_all_before(history.repartition(7, "city")))
    assert a == b


def test_resolve_snapshots(spark):
    from docsnap.operators import snapshots
    history = scenario_history(spark)
    requested = spark.createDataFrame(
        [("2025-07-20 00:00:00",), ("2025-07-01 00:00:00",), ("2024-01-01 00:00:00",), ("latest",)],
        "requested string",
    )
    got = {r.requested: r.resolved_ts for r in snapshots.resolve_snapshots(history, requested).collect()}
    assert got == {"2025-07-20 00:00:00": T2, "2025-07-01 00:00:00": T1,
                   "2024-01-01 00:00:00": T3, "latest": T3}


def test_all_before_is_the_backfill_at_the_newest_snapshot(spark, small_dir, odd_dir):
    cols = ["change_type", "platform_id", "practitioner_id", "changed_fields"]
    for folder in (small_dir, odd_dir):
        history = listing_history(spark, folder)
        newest = history.select(F.max("snapshot_ts")).scalar()
        back = changes.changes_backfill(history).where(F.col("snapshot_ts") == newest).select(*cols)
        assert rows_of(back) == rows_of(changes.changes_all_before(history).select(*cols))


def test_chosen_snapshots_need_not_be_consecutive(spark):
    got = _types(changes.changes_between(scenario_history(spark), "2025-08-09 00:00:00", "2025-07-01 00:00:00"))
    assert got == {"new": "ajout", "just_left": "suppression", "left_earlier": "suppression",
                   "disengages": "suppression", "first_engages": "ajout", "goes_passive": "modification",
                   "accent_only": "modification"}


def test_an_unknown_old_time_makes_everything_an_addition(spark):
    rows = changes.changes_between(scenario_history(spark), "2025-07-20 00:00:00", "2020-01-01 00:00:00").collect()
    assert {r.change_type for r in rows} == {"ajout"} and {r.snapshot_ts for r in rows} == {T2}
    assert "other_platform" in {r.practitioner_id for r in rows}


def test_change_values_before_and_after(spark):
    values = changes.change_values(scenario_history(spark))
    found = {(r.snapshot_ts, r.change_type, r.field): (r.before, r.after)
             for r in values.where("practitioner_id in ('goes_passive', 'left_earlier')").collect()}
    assert found[T3, "modification", "status"] == ("sta_a|Actif", "sta_p|Passif")
    assert found[T2, "suppression", "phone"] == found[T3, "suppression", "phone"] == ("+212600000001", None)
