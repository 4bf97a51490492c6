"""Repair of the stored history.

Older loads left several spellings of a status, several ids for one label, and
some listings twice in a snapshot, so counts by id or by row split.  The repair
gives labels that differ only in case, accents or outer spaces one id, spells the
statuses alike and keeps one row per listing and snapshot.  Repairing repaired
rows changes nothing but their count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.functions.text import fold_label, is_blank
from docsnap.operators import dimensions
from docsnap.schemas import DIMENSIONS, LISTING_COLUMNS

# Folded spellings of a status and the one to keep.
STATUS_LABELS = {"actif": "Actif", "passif": "Passif", "fictif": "Fictif", "fictive": "Fictif"}


def repaired_label(dimension: Column, label: Column) -> Column:
    """The label of a dimension: the placeholder for a missing one, the common
    spelling of a status, else as it is."""
    folded, spelled = fold_label(label), label
    for key, name in STATUS_LABELS.items():
        spelled = F.when((dimension == "status") & (folded == key), F.lit(name)).otherwise(spelled)
    return F.when(is_blank(label), F.lit(dimensions.PLACEHOLDER)).otherwise(spelled)


def consolidated(history: DataFrame) -> DataFrame:
    """The repaired rows of ``history`` with merged_rows, the number of stored
    rows that each stands for.  Of rows that fall together the greatest stays
    (columns in table order, nulls lowest)."""
    labelled = history.withColumns({name: F.col(f"{name}.label") for name in DIMENSIONS})
    stored = dimensions.labels_of(labelled).withColumnRenamed("label", "stored")
    labels = stored.withColumn("label", repaired_label(F.col("dimension"), F.col("stored")))
    repaired = dimensions.with_values(labelled, dimensions.assign_ids(labels, dimensions.registry(history)))
    # Nearly every row has a key of its own.  Dealt out by it first, rows are
    # sorted in parts of bounded size, not in whole files that hardly shrink.
    key = ["snapshot_ts", "_platform", "practitioner_id"]
    dealt = repaired.withColumn("_platform", F.col("platform.id")).repartition(*key)
    merged = dealt.groupBy(*key).agg(F.max(F.struct(*LISTING_COLUMNS)).alias("row"), F.count(F.lit(1)).alias("merged_rows"))
    return merged.select("snapshot_ts", *[f"row.{c}" for c in LISTING_COLUMNS if c != "snapshot_ts"], "merged_rows").select(
        *LISTING_COLUMNS, "merged_rows")
