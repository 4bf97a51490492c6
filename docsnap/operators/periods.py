"""Validity periods: the history without its repetition.

Snapshots store every listing again, changed or not.  A period is a longest
series of consecutive snapshots of a platform in which a listing has the same
state, so an unchanged listing needs one row however often it was stored.  A
platform has its own calendar: a run that skipped it ends no period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsnap.operators.changes import greatest_rows, platform_snapshots
from docsnap.schemas import DIMENSIONS, LISTING_COLUMNS

STATE = [c for c in LISTING_COLUMNS if c not in ("practitioner_id", "snapshot_ts")]


def calendar(history: DataFrame) -> DataFrame:
    """The snapshots of each platform, numbered in order of time: platform_id,
    s, turn and last (whether it is the platform's newest)."""
    by_platform = Window.partitionBy("platform_id").orderBy("s")
    return platform_snapshots(history).select(
        "platform_id", "s", F.row_number().over(by_platform).alias("turn"), F.lead("s").over(by_platform).isNull().alias("last"))


def validity_periods(history: DataFrame) -> DataFrame:
    """One row per listing and unchanged state: practitioner_id, valid_from,
    valid_to, snapshots, is_current and the columns of ``STATE``.

    Of several rows of a listing in a snapshot the greatest is its state
    (columns in table order, nulls lowest)."""
    states = greatest_rows(history, [F.col("platform.id").alias("platform_id"), "practitioner_id", "snapshot_ts"]).select(
        "platform_id", "practitioner_id", "snapshot_ts", F.struct(*[f"r.{c}" for c in STATE]).alias("state"))
    turns = calendar(history).withColumnsRenamed({"platform_id": "_platform", "s": "_s"})
    placed = states.join(turns, F.col("platform_id").eqNullSafe(F.col("_platform")) & (F.col("snapshot_ts") == F.col("_s")))
    listing = Window.partitionBy("platform_id", "practitioner_id").orderBy("turn")
    goes_on = (F.lag("turn").over(listing) == F.col("turn") - 1) & F.lag("state").over(listing).eqNullSafe(F.col("state"))
    marked = placed.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    numbered = marked.withColumn("_period", F.sum("_starts").over(listing))
    return numbered.groupBy("platform_id", "practitioner_id", "_period").agg(
        F.min("snapshot_ts").alias("valid_from"), F.max("snapshot_ts").alias("valid_to"),
        F.count(F.lit(1)).alias("snapshots"), F.max("last").alias("is_current"), F.first("state").alias("state"),
    ).select("practitioner_id", "valid_from", "valid_to", "snapshots", "is_current", "state.*")


def rebuilt_snapshots(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The history that :func:`validity_periods` was made from, one row per
    listing and snapshot.  ``snapshots`` (platform_id, s) lists the snapshots to
    rebuild; with all of a platform's the result is its whole history."""
    wanted = snapshots.select(F.col("platform_id").alias("_platform"), F.col("s").alias("snapshot_ts")).distinct()
    valid = F.col("platform.id").eqNullSafe(F.col("_platform")) & F.col("snapshot_ts").between(F.col("valid_from"), F.col("valid_to"))
    return periods.join(wanted, valid).select(*LISTING_COLUMNS)


def flat_dimensions(rows: DataFrame) -> DataFrame:
    """Dimensions as two columns each, ``<name>_id`` and ``<name>_label``."""
    parts = [[F.col(f"{c}.id").alias(f"{c}_id"), F.col(f"{c}.label").alias(f"{c}_label")] if c in DIMENSIONS else [F.col(c)]
             for c in rows.columns]
    return rows.select(*[c for part in parts for c in part])
