"""Listing analytics over the whole history: lifespans, status transitions,
approximate distinct counts and login-age quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsnap.operators.changes import KEY
from docsnap.operators.snapshots import ENGAGED_LABELS
from docsnap.schemas import LISTING_COLUMNS

NEVER_LOGGED_IN = "1900-01-01 00:00:00"


def lifespans(history: DataFrame) -> DataFrame:
    """Per listing: first and last snapshot with a row, number of snapshots
    with a row, and with an engaged row.  Rows are first reduced to one per
    (listing, snapshot) so no distinct count is needed."""
    per_snapshot = history.groupBy(
        F.col("platform.id").alias("platform_id"), "practitioner_id", "snapshot_ts"
    ).agg(F.max(F.col("status.label").isin(ENGAGED_LABELS).cast("int")).alias("_engaged"))
    return per_snapshot.groupBy(*KEY).agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.sum("_engaged").cast("bigint").alias("engaged_snapshots"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of (status at a, status at b) for listings with rows at two
    consecutive snapshots a, b of their platform (greatest row per listing
    and snapshot).  Each listing's previous snapshot comes from ``lag`` and
    must equal the platform's previous snapshot, taken from the small
    broadcast list of platform snapshots."""
    states = history.groupBy(
        F.col("platform.id").alias("platform_id"), "practitioner_id", "snapshot_ts"
    ).agg(F.max(F.struct(*LISTING_COLUMNS)).alias("r")).select(
        *KEY, "snapshot_ts", F.col("r.status.label").alias("status_label")
    )
    platform_snapshots = history.select(
        F.col("platform.id").alias("platform_id"), "snapshot_ts"
    ).distinct()
    platform_prev = platform_snapshots.withColumn(
        "_platform_prev", F.lag("snapshot_ts").over(Window.partitionBy("platform_id").orderBy("snapshot_ts"))
    )
    by_key = Window.partitionBy(*KEY).orderBy("snapshot_ts")
    pairs = states.select(
        *KEY, "snapshot_ts", "status_label",
        F.lag("snapshot_ts").over(by_key).alias("_prev_ts"),
        F.lag("status_label").over(by_key).alias("from_status"),
    ).where(F.col("_prev_ts").isNotNull())
    consecutive = pairs.join(
        platform_prev, ["platform_id", "snapshot_ts"]
    ).where(F.col("_prev_ts") == F.col("_platform_prev"))
    return consecutive.groupBy(
        "platform_id", "from_status", F.col("status_label").alias("to_status")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def approx_distinct_by_city(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct listings ever stored per city
    (relative standard deviation ``rsd``)."""
    key = F.concat_ws("\u0001", F.col("platform.id"), F.col("practitioner_id"))
    return history.groupBy(F.col("city.id").alias("city_id")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("distinct_listings")
    )


def login_age_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days since the last login
    per snapshot, over rows with a real login."""
    logged = history.where(
        F.col("last_login").isNotNull()
        & (F.col("last_login") != F.lit(NEVER_LOGGED_IN).cast("timestamp_ntz"))
    )
    age = F.timestamp_diff("MICROSECOND", F.col("last_login"), F.col("snapshot_ts")) / F.lit(86_400_000_000.0)
    q = F.percentile_approx(age, [0.5, 0.9], accuracy)
    return logged.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")
    ).select(
        "snapshot_ts", "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


RUN_STATES = ["loaded", "interrupted", "landed", "running"]


def crawl_run_indicators(runs: DataFrame) -> DataFrame:
    """Per platform: distinct runs, runs seen in each state, mean duration
    of finished runs in minutes (rounded to six decimals), and the newest
    loaded and newest run."""
    per_run = runs.groupBy("platform", "run_ts").agg(
        *[F.max((F.col("state") == s).cast("int")).alias(f"_{s}") for s in RUN_STATES],
        F.avg(
            F.when(F.col("finished_at").isNotNull(),
                   F.timestamp_diff("SECOND", F.col("started_at"), F.col("finished_at")) / F.lit(60.0))
        ).alias("_minutes"),
    )
    return per_run.groupBy("platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        *[F.sum(f"_{s}").cast("bigint").alias(f"{s}_runs") for s in RUN_STATES],
        F.round(F.avg("_minutes"), 6).cast("double").alias("mean_minutes"),
        F.max(F.when(F.col("_loaded") == 1, F.col("run_ts"))).alias("last_loaded_ts"),
        F.max("run_ts").alias("last_run_ts"),
    )


def phone_quality(history: DataFrame) -> DataFrame:
    """Per snapshot and platform: listings whose stored phone holds no
    number, one number, or several (', '-separated), and the share with
    none - a watch on crawl damage."""
    parts = F.filter(F.split(F.coalesce(F.col("phone"), F.lit("")), ", "), lambda p: F.trim(p) != "")
    numbers = F.size(parts)
    return history.groupBy("snapshot_ts", F.col("platform.id").alias("platform_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count_if(numbers == 0).cast("bigint").alias("no_phone"),
        F.count_if(numbers == 1).cast("bigint").alias("one_phone"),
        F.count_if(numbers > 1).cast("bigint").alias("several_phones"),
    ).withColumn("share_no_phone", F.round(F.col("no_phone") / F.col("listings"), 6).cast("double"))
