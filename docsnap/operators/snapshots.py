"""Snapshot selection over the listing history.

History rows carry the snapshot time they were stored under.  Selecting a
snapshot is a filter on that column; the greatest time is computed as a
scalar subquery, so the plan stays lazy and a history partitioned by
``snapshot_ts`` is pruned at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings of the engaged statuses accepted when comparing snapshots.
ENGAGED_LABELS = ["Actif", "actif", "ACTIF", "Passif", "passif", "PASSIF"]
# Spellings a load accepts as engaged.
LOAD_ENGAGED_LABELS = ["Actif", "Passif"]


def latest_ts(history: DataFrame) -> Column:
    """The greatest ``snapshot_ts`` of ``history`` as a scalar subquery."""
    return history.select(F.max("snapshot_ts")).scalar()


def latest_snapshot(history: DataFrame) -> DataFrame:
    """All rows stored at the greatest snapshot time, repeats included."""
    return history.where(F.col("snapshot_ts") == latest_ts(history))


def previous_ts(history: DataFrame) -> Column:
    """The greatest snapshot time strictly below the greatest one."""
    newest = latest_ts(history)
    return history.where(F.col("snapshot_ts") < newest).select(F.max("snapshot_ts")).scalar()


def is_engaged(status: Column | None = None,
               labels: list[str] = ENGAGED_LABELS) -> Column:
    """Whether the status label is one of ``labels``."""
    status = F.col("status.label") if status is None else status
    return status.isin(labels)


def filter_engaged(history: DataFrame, labels: list[str] = LOAD_ENGAGED_LABELS) -> DataFrame:
    """Rows whose status label is one of ``labels`` (exact spellings)."""
    return history.where(is_engaged(F.col("status.label"), labels))


def filter_dimensions(snapshot: DataFrame, platform: str | None = None,
                      city: str | None = None, status: str | None = None,
                      specialty: str | None = None) -> DataFrame:
    """Conjunction of optional exact-label filters; unset filters do not
    restrict."""
    conditions = []
    for column, value in (("platform", platform), ("city", city),
                          ("status", status), ("specialty", specialty)):
        if value is not None:
            conditions.append(F.col(f"{column}.label") == F.lit(value))
    if not conditions:
        return snapshot
    return snapshot.where(reduce(lambda a, b: a & b, conditions))


def list_snapshots(history: DataFrame) -> DataFrame:
    """Snapshot times and the platforms each holds, with row counts.

    Rows are first counted per (time, platform id, label) with a hash
    aggregate, then reduced to one label per platform id."""
    per_label = history.groupBy(
        "snapshot_ts",
        F.col("platform.id").alias("platform_id"),
        F.col("platform.label").alias("platform_label"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_label.groupBy("snapshot_ts", "platform_id").agg(
        F.min("platform_label").alias("platform_label"),
        F.sum("n").cast("bigint").alias("n"),
    )


def load_row_counts(history: DataFrame) -> DataFrame:
    """Rows per snapshot and platform plus one total row per snapshot (null
    platform)."""
    per_platform = list_snapshots(history)
    totals = per_platform.groupBy("snapshot_ts").agg(F.sum("n").cast("bigint").alias("n"))
    totals = totals.select(
        "snapshot_ts",
        F.lit(None).cast("string").alias("platform_id"),
        F.lit(None).cast("string").alias("platform_label"),
        "n",
    )
    return per_platform.unionByName(totals)


def resolve_snapshots(history: DataFrame, requested: DataFrame) -> DataFrame:
    """Resolve requested times to stored snapshots.

    ``requested`` has a string column ``requested``: a time, or 'latest'.
    Each resolves to the greatest stored time at or before it; when there is
    none, or nothing was requested, to the greatest time overall (an early
    request resolves to the latest snapshot, as loads historically did).
    The stored times are reduced to their distinct values first, so the
    non-equi join works on a list that grows with the number of runs only.
    """
    times = history.select("snapshot_ts").distinct()
    req = requested.withColumn(
        "_req_ts",
        F.when(F.col("requested") == "latest", F.lit(None)).otherwise(
            F.try_to_timestamp(F.col("requested"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
        ),
    )
    joined = req.join(
        times, (F.col("_req_ts").isNotNull()) & (F.col("snapshot_ts") <= F.col("_req_ts")), "left"
    )
    best = joined.groupBy("requested").agg(F.max("snapshot_ts").alias("_at_or_before"))
    return best.select(
        "requested",
        F.coalesce(F.col("_at_or_before"), latest_ts(history)).alias("resolved_ts"),
    )


def snapshot_at(history: DataFrame, at: str | Column | None = None) -> Column:
    """The greatest stored time at or before ``at``, else the greatest of all."""
    if at is None:
        return latest_ts(history)
    asked = (F.lit(at) if isinstance(at, str) else at).cast("timestamp_ntz")
    before = history.where(F.col("snapshot_ts") <= asked).select(F.max("snapshot_ts")).scalar()
    return F.coalesce(before, latest_ts(history))


def scan_history(history: DataFrame, platform_label: str, start, end) -> DataFrame:
    """One platform's login data over [start, end): a filtered, projected
    scan that pushes both predicates to the Parquet reader."""
    return history.where(
        (F.col("platform.label") == platform_label)
        & (F.col("snapshot_ts") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("snapshot_ts") < F.lit(end).cast("timestamp_ntz"))
    ).select(
        "snapshot_ts",
        "practitioner_id",
        F.col("status.label").alias("status_label"),
        "last_login",
    )
