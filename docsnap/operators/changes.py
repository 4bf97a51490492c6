"""Change detection between snapshots.

A listing is identified by (platform id, practitioner id).  Only engaged
rows (status Actif or Passif, in three spellings each) take part, and when a
key has several rows in one snapshot its greatest row is used (columns in
table order, dimensions by id then label, nulls lowest).

Three modes share one representation, the *engaged state* of a key at a
snapshot:

* pair: the newest snapshot against the one before it;
* all-before: the newest snapshot against each key's latest engaged state
  in all earlier history;
* backfill: every snapshot against all history before it.

A key engaged at the new time only is an addition ('ajout'), engaged
earlier but not at the new time a removal ('suppression'), and engaged at
both with a differing field a modification ('modification').  Only
platforms with rows at the new time are compared, so a skipped platform
causes no removals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsnap.operators.snapshots import ENGAGED_LABELS, latest_ts, previous_ts, snapshot_at
from docsnap.schemas import COMPARED_FIELDS, LISTING_COLUMNS

KEY = ["platform_id", "practitioner_id"]
ALL_BEFORE = "__ALL_BEFORE__"
ADDED, REMOVED, MODIFIED = "ajout", "suppression", "modification"


def greatest_rows(rows: DataFrame, group: list[str | Column]) -> DataFrame:
    """Keep the greatest row per group as struct ``r`` of all listing
    columns.  ``max`` over a struct combines map-side, so a hot key is
    reduced before the shuffle."""
    return rows.groupBy(*group).agg(F.max(F.struct(*LISTING_COLUMNS)).alias("r"))


def engaged_states(history: DataFrame, labels: list[str] = ENGAGED_LABELS) -> DataFrame:
    """One row per (snapshot, key) where the key is engaged: the greatest
    engaged row's compared fields.  The status filter comes first."""
    engaged = history.where(F.col("status.label").isin(labels))
    reduced = greatest_rows(
        engaged,
        ["snapshot_ts", F.col("platform.id").alias("platform_id"), "practitioner_id"],
    )
    return reduced.select(
        "platform_id",
        "practitioner_id",
        "snapshot_ts",
        *[F.col(f"r.{c}").alias(c) for c in COMPARED_FIELDS],
    )


def engaged_state_at(history: DataFrame, ts: Column, platforms: DataFrame | None = None) -> DataFrame:
    """Each key's engaged state in snapshot ``ts`` (greatest engaged row),
    optionally only for ``platforms``.  Grouped by the key alone, so a
    following join on the key reuses this shuffle."""
    rows = history.where((F.col("snapshot_ts") == ts) & F.col("status.label").isin(ENGAGED_LABELS))
    if platforms is not None:
        rows = _restrict_rows(rows, platforms)
    reduced = greatest_rows(rows, [F.col("platform.id").alias("platform_id"), "practitioner_id"])
    return reduced.select(
        "platform_id", "practitioner_id", F.col("r.snapshot_ts").alias("snapshot_ts"),
        *[F.col(f"r.{c}").alias(c) for c in COMPARED_FIELDS],
    )


def latest_engaged_before(history: DataFrame, ts: Column, platforms: DataFrame | None = None) -> DataFrame:
    """Each key's engaged state in the greatest snapshot strictly before
    ``ts``: one aggregation over the key of the greatest
    (snapshot, row) pair, combined map-side before the shuffle."""
    rows = history.where((F.col("snapshot_ts") < ts) & F.col("status.label").isin(ENGAGED_LABELS))
    if platforms is not None:
        rows = _restrict_rows(rows, platforms)
    best = rows.groupBy(F.col("platform.id").alias("platform_id"), "practitioner_id").agg(
        F.max(F.struct(F.col("snapshot_ts").alias("ts"), F.struct(*LISTING_COLUMNS).alias("row"))).alias("b")
    )
    return best.select(
        "platform_id", "practitioner_id", F.col("b.ts").alias("snapshot_ts"),
        *[F.col(f"b.row.{c}").alias(c) for c in COMPARED_FIELDS],
    )


def _restrict_rows(rows: DataFrame, platforms: DataFrame) -> DataFrame:
    """History rows of the given platform ids.  The list is broadcast: a shuffle
    by platform would put most of the history into a few tasks."""
    return rows.join(
        F.broadcast(platforms.withColumnRenamed("platform_id", "_pid")),
        F.col("platform.id") == F.col("_pid"), "left_semi",
    )


def platforms_at(history: DataFrame, ts: Column) -> DataFrame:
    """Platform ids with any row (any status) at snapshot ``ts``."""
    return history.where(F.col("snapshot_ts") == ts).select(
        F.col("platform.id").alias("platform_id")
    ).distinct()


def differing_fields(new_prefix: str, old_prefix: str) -> Column:
    """Sorted names of the compared fields whose values are not null-safe
    equal (dimensions compare by id and label)."""
    flags = [
        F.when(~F.col(f"{new_prefix}{c}").eqNullSafe(F.col(f"{old_prefix}{c}")), F.lit(c))
        for c in COMPARED_FIELDS
    ]
    return F.array_sort(F.array_compact(F.array(*flags)))


def _side(states: DataFrame, prefix: str) -> DataFrame:
    return states.select(
        *KEY,
        F.lit(True).alias(f"{prefix}present"),
        *[F.col(c).alias(f"{prefix}{c}") for c in COMPARED_FIELDS],
    )


def compare_states(new_states: DataFrame, old_states: DataFrame) -> DataFrame:
    """Full outer join of two keyed state sets into change rows:
    change_type, platform_id, practitioner_id, changed_fields, diff (array
    of differing field names), and the n_/o_ prefixed values."""
    joined = _side(new_states, "n_").join(_side(old_states, "o_"), KEY, "full_outer")
    diff = differing_fields("n_", "o_")
    change_type = (
        F.when(F.col("o_present").isNull(), F.lit(ADDED))
        .when(F.col("n_present").isNull(), F.lit(REMOVED))
        .when(F.size(diff) > 0, F.lit(MODIFIED))
    )
    out = joined.withColumn("diff", diff).withColumn("change_type", change_type)
    out = out.where(F.col("change_type").isNotNull())
    return out.withColumn(
        "changed_fields",
        F.when(F.col("change_type") == MODIFIED, F.array_join("diff", ",")).otherwise(F.lit("")),
    )


def _restrict_to_platforms(states: DataFrame, platforms: DataFrame) -> DataFrame:
    return states.join(F.broadcast(platforms), "platform_id", "left_semi")


def changes_pair(history: DataFrame) -> DataFrame:
    """Changelog between the newest snapshot and the one before it."""
    new_ts, old_ts = latest_ts(history), previous_ts(history)
    platforms = platforms_at(history, new_ts)
    new_states = engaged_state_at(history, new_ts)
    old_states = engaged_state_at(history, old_ts, platforms)
    changes = compare_states(new_states, old_states)
    return changes.select(
        "change_type",
        "platform_id",
        "practitioner_id",
        "changed_fields",
        F.date_format(old_ts, "yyyy-MM-dd HH:mm:ss").alias("baseline"),
        new_ts.alias("snapshot_ts"),
    ).where(old_ts.isNotNull())


def changes_all_before(history: DataFrame) -> DataFrame:
    """The newest snapshot against each key's latest engaged state in all
    earlier history.  A key that left long ago is reported again, and a
    returning key is not an addition."""
    new_ts = latest_ts(history)
    platforms = platforms_at(history, new_ts)
    new_states = engaged_state_at(history, new_ts)
    old_states = latest_engaged_before(history, new_ts, platforms)
    changes = compare_states(new_states, old_states)
    return changes.select(
        "change_type",
        "platform_id",
        "practitioner_id",
        "changed_fields",
        F.lit(ALL_BEFORE).alias("baseline"),
        new_ts.alias("snapshot_ts"),
    )


def changes_between(history: DataFrame, new: str | Column | None, old: str | Column) -> DataFrame:
    """Changelog between two snapshots of the caller's choice.

    ``new`` becomes the greatest snapshot at or before it, else (or when null)
    the newest.  ``old`` is taken exactly, so a time without a snapshot makes
    every listing an addition."""
    new_ts = snapshot_at(history, new)
    old_ts = (F.lit(old) if isinstance(old, str) else old).cast("timestamp_ntz")
    compared = compare_states(
        engaged_state_at(history, new_ts), engaged_state_at(history, old_ts, platforms_at(history, new_ts))
    )
    return compared.select(*KEY, "change_type", "changed_fields", new_ts.alias("snapshot_ts"))


def platform_snapshots(history: DataFrame) -> DataFrame:
    """The snapshots ``s`` at which each platform has any row."""
    return history.select(F.col("platform.id").alias("platform_id"), F.col("snapshot_ts").alias("s")).distinct()


def changes_backfill(history: DataFrame) -> DataFrame:
    """Every snapshot but the least against all history before it."""
    first_ts = history.select(F.min("snapshot_ts")).scalar()
    return changes_from_states(engaged_states(history), platform_snapshots(history), report_after=first_ts)


def changes_from_states(states: DataFrame, platform_snapshots: DataFrame,
                        report_after: Column, report_from: Column | None = None) -> DataFrame:
    """The changes of :func:`state_changes` with the names of the fields that a
    modification moved, instead of both states."""
    fields = F.array_join(differing_fields("after.", "before."), ",")
    return state_changes(states, platform_snapshots, report_after, report_from).select(
        "snapshot_ts", "change_type", *KEY,
        F.when(F.col("change_type") == MODIFIED, fields).otherwise(F.lit("")).alias("changed_fields"),
    )


def state_changes(states: DataFrame, platform_snapshots: DataFrame,
                  report_after: Column, report_from: Column | None = None) -> DataFrame:
    """Changes at every snapshot ``s`` of ``platform_snapshots`` (columns
    platform_id, s) with ``s > report_after`` (and ``s >= report_from``),
    given the engaged ``states`` of all keys up to those snapshots.

    Each change carries the compared fields ``before`` and ``after`` it, null
    where the key was not engaged.  A key's previous and next engaged snapshots
    come from one window over its states (at most one row per snapshot).  It is
    removed at the snapshots of its platform that lie between two of them, or
    after the last.  The ``states`` may start with one carried-over state per
    key, as a stream keeps between micro-batches."""
    by_key = Window.partitionBy(*KEY).orderBy("snapshot_ts")
    state = F.struct(*COMPARED_FIELDS)
    placed = states.select(
        *KEY, "snapshot_ts", state.alias("after"), F.lag(state).over(by_key).alias("before"),
        F.lead("snapshot_ts").over(by_key).alias("_next"),
    )
    reported = F.col("snapshot_ts") > report_after
    if report_from is not None:
        reported = reported & (F.col("snapshot_ts") >= report_from)
    present = placed.where(reported & ~F.col("after").eqNullSafe(F.col("before"))).select(
        "snapshot_ts", F.when(F.col("before").isNull(), ADDED).otherwise(MODIFIED).alias("change_type"),
        *KEY, "before", "after",
    )
    later = platform_snapshots.where(F.col("s") > report_after).withColumnRenamed("platform_id", "_platform")
    absent = (F.col("s") > F.col("snapshot_ts")) & (F.col("_next").isNull() | (F.col("s") < F.col("_next")))
    removed = placed.join(later, (F.col("platform_id") == F.col("_platform")) & absent).select(
        F.col("s").alias("snapshot_ts"), F.lit(REMOVED).alias("change_type"), *KEY,
        F.col("after").alias("before"), F.lit(None).cast(placed.schema["after"].dataType).alias("after"),
    )
    return present.unionByName(removed)


def change_values(history: DataFrame) -> DataFrame:
    """Every change of the backfilled changelog, one row per field that moved,
    with its values before and after as text."""
    states = engaged_states(history)
    types = dict(states.dtypes)
    moved = F.array(*[
        F.when(~F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}")),
               F.struct(F.lit(c).alias("field"), _as_text(f"before.{c}", types[c]).alias("before"),
                        _as_text(f"after.{c}", types[c]).alias("after")))
        for c in COMPARED_FIELDS
    ])
    first_ts = history.select(F.min("snapshot_ts")).scalar()
    changed = state_changes(states, platform_snapshots(history), report_after=first_ts)
    return changed.select(*KEY, "snapshot_ts", "change_type", F.inline(F.array_compact(moved)))


def last_states(states: DataFrame) -> DataFrame:
    """Each key's latest engaged state (the state carried between batches)."""
    latest = states.groupBy(*KEY).agg(F.max(F.struct("snapshot_ts", *COMPARED_FIELDS)).alias("s"))
    return latest.select(*KEY, "s.snapshot_ts", *[F.col(f"s.{c}").alias(c) for c in COMPARED_FIELDS])


def change_counts(changes: DataFrame, platforms: DataFrame, group: list[str]) -> DataFrame:
    """Added, modified and removed counts per group, left-joined from
    ``platforms`` (which carries the group columns) so that groups without
    changes get zeros."""
    counts = changes.groupBy(*group).agg(
        F.count_if(F.col("change_type") == ADDED).alias("added"),
        F.count_if(F.col("change_type") == MODIFIED).alias("modified"),
        F.count_if(F.col("change_type") == REMOVED).alias("removed"),
    )
    joined = platforms.join(counts, group, "left")
    return joined.select(
        *group,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "modified", "removed")],
    )


def changes_per_platform(history: DataFrame) -> DataFrame:
    """All-before change counts per platform present in the newest
    snapshot, zeros kept, with their total."""
    changes = changes_all_before(history)
    platforms = platforms_at(history, latest_ts(history))
    counts = change_counts(changes, platforms, ["platform_id"])
    return counts.withColumn("total", F.col("added") + F.col("modified") + F.col("removed"))


def change_totals(history: DataFrame) -> DataFrame:
    """Grand totals of the all-before changes and the compared period."""
    changes = changes_all_before(history)
    totals = changes.agg(
        F.count_if(F.col("change_type") == ADDED).cast("bigint").alias("added"),
        F.count_if(F.col("change_type") == MODIFIED).cast("bigint").alias("modified"),
        F.count_if(F.col("change_type") == REMOVED).cast("bigint").alias("removed"),
    )
    return totals.select(
        "added", "modified", "removed",
        F.lit(ALL_BEFORE).alias("baseline"),
        latest_ts(history).alias("snapshot_ts"),
    )


def change_trend(history: DataFrame) -> DataFrame:
    """Backfilled change counts per snapshot and platform present at it,
    the least snapshot excluded, zeros kept."""
    changes = changes_backfill(history)
    first_ts = history.select(F.min("snapshot_ts")).scalar()
    present = history.select(
        "snapshot_ts", F.col("platform.id").alias("platform_id")
    ).distinct().where(F.col("snapshot_ts") > first_ts)
    return change_counts(changes, present, ["snapshot_ts", "platform_id"])


def _as_text(c: str, dtype: str) -> Column:
    col = F.col(c)
    if dtype.startswith("struct"):
        return F.when(
            col.isNotNull(),
            F.concat(F.coalesce(col.getField("id"), F.lit("")), F.lit("|"),
                     F.coalesce(col.getField("label"), F.lit(""))),
        )
    if dtype.startswith("timestamp"):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def field_diff(history: DataFrame) -> DataFrame:
    """Before and after values, as text, of each differing field of the keys
    engaged in both of the two newest snapshots."""
    new_ts, old_ts = latest_ts(history), previous_ts(history)
    platforms = platforms_at(history, new_ts)
    new_states = engaged_state_at(history, new_ts)
    old_states = engaged_state_at(history, old_ts, platforms)
    types = dict(new_states.dtypes)
    n = new_states.select(*KEY, *[_as_text(c, types[c]).alias(f"n_{c}") for c in COMPARED_FIELDS],
                          *[F.col(c).alias(f"nv_{c}") for c in COMPARED_FIELDS])
    o = old_states.select(*KEY, *[_as_text(c, types[c]).alias(f"o_{c}") for c in COMPARED_FIELDS],
                          *[F.col(c).alias(f"ov_{c}") for c in COMPARED_FIELDS])
    both = n.join(o, KEY, "inner")
    entries = F.array(
        *[
            F.when(
                ~F.col(f"nv_{c}").eqNullSafe(F.col(f"ov_{c}")),
                F.struct(F.lit(c).alias("field"), F.col(f"o_{c}").alias("before"),
                         F.col(f"n_{c}").alias("after")),
            )
            for c in COMPARED_FIELDS
        ]
    )
    exploded = both.select(*KEY, F.explode(F.array_compact(entries)).alias("e"))
    return exploded.select(*KEY, "e.field", "e.before", "e.after")


def key_sets(history: DataFrame) -> dict[str, DataFrame]:
    """Distinct engaged keys of the newest and previous snapshots, compared
    platforms only: 'added', 'removed' and 'common' key sets."""
    new_ts, old_ts = latest_ts(history), previous_ts(history)
    platforms = platforms_at(history, new_ts)
    engaged = history.where(F.col("status.label").isin(ENGAGED_LABELS)).select(
        F.col("platform.id").alias("platform_id"), "practitioner_id", "snapshot_ts"
    )
    new_keys = engaged.where(F.col("snapshot_ts") == new_ts).select(*KEY).distinct()
    old_keys = _restrict_to_platforms(
        engaged.where(F.col("snapshot_ts") == old_ts).select(*KEY), platforms
    ).distinct()
    return {
        "added": new_keys.join(old_keys, KEY, "left_anti"),
        "removed": old_keys.join(new_keys, KEY, "left_anti"),
        "common": new_keys.join(old_keys, KEY, "left_semi"),
    }


def latest_before(history: DataFrame) -> DataFrame:
    """Each key's latest engaged record strictly before the newest
    snapshot."""
    engaged = history.where(F.col("status.label").isin(ENGAGED_LABELS))
    before = engaged.where(F.col("snapshot_ts") < latest_ts(history))
    best = before.groupBy(F.col("platform.id").alias("platform_id"), "practitioner_id").agg(
        F.max(F.struct(F.col("snapshot_ts").alias("ts"), F.struct(*LISTING_COLUMNS).alias("row"))).alias("b")
    )
    return best.select(
        "platform_id",
        "practitioner_id",
        F.col("b.ts").alias("snapshot_ts"),
        F.col("b.row.status.label").alias("status_label"),
        F.col("b.row.city.label").alias("city_label"),
        F.col("b.row.phone").alias("phone"),
    )


def removed_history_rows(history: DataFrame) -> DataFrame:
    """Every earlier row of keys with no row at all in the newest snapshot."""
    new_ts = latest_ts(history)
    keyed = history.select(
        "snapshot_ts", F.col("platform.id").alias("platform_id"), "practitioner_id",
        F.col("status.label").alias("status_label"),
    )
    current = keyed.where(F.col("snapshot_ts") == new_ts).select(*KEY).distinct()
    earlier = keyed.where(F.col("snapshot_ts") < new_ts)
    return earlier.join(current, KEY, "left_anti").select(
        "snapshot_ts", *KEY, "status_label"
    )


def fetch_by_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Engaged rows of the newest snapshot whose (lower-cased platform
    label, practitioner id) is in ``keys`` (columns platform, practitioner_id).
    A semi join: each history row appears once however many keys match."""
    newest = history.where(F.col("snapshot_ts") == latest_ts(history))
    engaged = newest.where(F.col("status.label").isin(ENGAGED_LABELS)).withColumn(
        "_p", F.lower(F.col("platform.label"))
    )
    wanted = keys.select(F.col("platform").alias("_p"), "practitioner_id").distinct()
    found = engaged.join(wanted, ["_p", "practitioner_id"], "left_semi")
    return found.select(
        F.col("platform.id").alias("platform_id"), "practitioner_id",
        F.col("status.label").alias("status_label"), "phone",
    )
