"""Counts over one snapshot: totals, breakdowns by dimension and per-platform
status counts.

Breakdowns count rows per (id, label) with a hash aggregate (partial
aggregation absorbs a hot city or specialty before the shuffle), then reduce
the small per-label result to one least label per id.  Ranks are computed
over that reduced result, whose size is the number of distinct ids of a
dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _count_by_id(snapshot: DataFrame, dimension: str, where=None) -> DataFrame:
    rows = snapshot if where is None else snapshot.where(where)
    per_label = rows.groupBy(
        F.col(f"{dimension}.id").alias("_id"), F.col(f"{dimension}.label").alias("_label")
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_label.groupBy("_id").agg(
        F.min("_label").alias("_label"), F.sum("_n").cast("bigint").alias("n")
    )


def _ranked(df: DataFrame, id_col: str) -> DataFrame:
    order = Window.orderBy(F.col("n").desc(), F.col(id_col).asc_nulls_first())
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def total(snapshot: DataFrame) -> DataFrame:
    """Row count of the snapshot."""
    return snapshot.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def distinct_ids(snapshot: DataFrame, dimension: str) -> DataFrame:
    """Distinct non-null ids of a dimension (blank and placeholder ids
    count)."""
    return snapshot.select(F.col(f"{dimension}.id").alias("_id")).distinct().agg(
        F.count("_id").cast("bigint").alias("n")
    )


def by_dimension(snapshot: DataFrame, dimension: str) -> DataFrame:
    """Rows per id of ``dimension`` with the least label, largest first."""
    id_col = f"{dimension}_id"
    counted = _count_by_id(snapshot, dimension).select(
        F.col("_id").alias(id_col), F.col("_label").alias("label"), "n"
    )
    return _ranked(counted, id_col)


def status_per_platform(snapshot: DataFrame, status_label: str) -> DataFrame:
    """Rows with an exact status label per platform; platforms with none are
    absent."""
    counted = _count_by_id(
        snapshot, "platform", F.col("status.label") == F.lit(status_label)
    ).select(F.col("_id").alias("platform_id"), F.col("_label").alias("platform_label"), "n")
    return _ranked(counted, "platform_id")


def labels_per_platform(snapshot: DataFrame, dimension: str) -> DataFrame:
    """Per platform, the number and sorted set of distinct labels of
    ``dimension`` (labels, not ids; exact text).

    Distinct (platform, label) pairs are formed first by a hash aggregate;
    the label set of one platform is bounded by the dimension's vocabulary."""
    pairs = snapshot.groupBy(
        F.col("platform.id").alias("platform_id"),
        F.col("platform.label").alias("_plabel"),
        F.col(f"{dimension}.label").alias("_label"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    platform_label = pairs.groupBy("platform_id").agg(F.min("_plabel").alias("platform_label"))
    label_set = (
        pairs.where(F.col("_label").isNotNull())
        .select("platform_id", "_label")
        .distinct()
        .groupBy("platform_id")
        .agg(F.array_sort(F.collect_list("_label")).alias("_labels"))
    )
    return platform_label.join(label_set, "platform_id", "left").select(
        "platform_id",
        "platform_label",
        F.coalesce(F.size("_labels"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.array_join("_labels", "|"), F.lit("")).alias("labels"),
    )


def kpi_trend(history: DataFrame) -> DataFrame:
    """Rows per snapshot, platform id and exact status label."""
    return history.groupBy(
        "snapshot_ts",
        F.col("platform.id").alias("platform_id"),
        F.col("status.label").alias("status_label"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def city_specialty_coverage(snapshot: DataFrame) -> DataFrame:
    """Rows per (city id, specialty id) with the least labels of the pair's
    rows, and each pair's share of its city's rows.  The share's
    denominator is a window over the reduced pairs, not over the rows."""
    per_label = snapshot.groupBy(
        F.col("city.id").alias("city_id"),
        F.col("specialty.id").alias("specialty_id"),
        F.col("city.label").alias("_cl"),
        F.col("specialty.label").alias("_sl"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_label.groupBy("city_id", "specialty_id").agg(
        F.min("_cl").alias("city_label"),
        F.min("_sl").alias("specialty_label"),
        F.sum("_n").cast("bigint").alias("n"),
    )
    city_total = F.sum("n").over(Window.partitionBy("city_id"))
    return pairs.select(
        "city_id",
        "specialty_id",
        "city_label",
        "specialty_label",
        "n",
        (F.col("n") / city_total).cast("double").alias("share"),
    )
