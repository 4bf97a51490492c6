"""Loading snapshots into the history.

A load cleans raw directory records (from staged sheets or from landed
responses), keeps the rows its scope allows, conforms them to the stored
columns with stable dimension ids and appends them to a history folder,
replacing the partition of the same snapshot.  The jobs registered here
write into a fresh history folder under the checkpoint root and read back
what they stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsnap.functions import rules
from docsnap.functions.text import is_blank
from docsnap.functions.values import ntz_literal
from docsnap.operators import cleaning, dimensions, directory
from docsnap.plans.cleaning_reports import loadable_staged_rows
from docsnap.session import checkpoint_root, scratch_folder
from docsnap.sources import responses as rs
from docsnap.sources import sinks
from docsnap.sources.tables import archived_responses, crawl_runs, listing_history, responses
from docsnap.streaming.batches import path_exists

STAGED_SNAPSHOT_TS = "2026-01-05 12:00:00"
ONCE_PER_RUN = ["Nabady"]


def require_rows(snapshot: DataFrame) -> None:
    """A load whose platforms all came back empty is an error, not an empty
    snapshot."""
    if snapshot.isEmpty():
        raise ValueError("no platform produced rows for this load")


def clean_records(spark: SparkSession, data_dir: str, raw: DataFrame,
                  carry: list[str] | None = None) -> DataFrame:
    """The full cleaning chain over raw records, with the rule tables of
    ``data_dir``.
    """
    return directory.clean_directory(
        raw, rules.load_name_words(spark, data_dir), rules.load_city_rules(spark, data_dir),
        rules.load_specialty_rules(spark, data_dir), carry=carry,
    )


def cleaned_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full cleaning chain over loadable staged rows; the others go to a
    quarantine under the checkpoint root."""
    return clean_records(spark, data_dir, loadable_staged_rows(spark, data_dir))


def build_snapshot(spark: SparkSession, data_dir: str, raw: DataFrame, history: DataFrame,
                   snapshot_ts: Column, full: bool = False) -> DataFrame:
    """Clean, scope, deduplicate and conform raw records into snapshot rows.

    Rows are kept whatever their status when ``full`` is set, or when
    ``raw`` has a true ``_keep_all`` column (a platform crawled in full).
    The cleaned records are checkpointed to the shared checkpoint folder:
    the lineage is cut once, and the scope, deduplication and id steps read
    the stored records instead of re-running the cleaning chain."""
    checkpoint_root(spark)
    if "_keep_all" not in raw.columns:
        raw = raw.withColumn("_keep_all", F.lit(full))
    cleaned = clean_records(spark, data_dir, raw, carry=["_keep_all"]).checkpoint()
    scoped = directory.in_load_scope(cleaned, history, full=F.col("_keep_all")).drop("_keep_all")
    once = directory.first_seen_only(scoped, ONCE_PER_RUN)
    return cleaning.fill_blanks(directory.conform(once, dimensions.registry(history), snapshot_ts))


def load_from_staged(spark: SparkSession, data_dir: str, history_path: str,
                     snapshot_ts: str = STAGED_SNAPSHOT_TS) -> DataFrame:
    """Load the staged sheets as a snapshot into ``history_path`` (rows without
    a practitioner id go to a quarantine beside it) and return what the
    folder holds.
    """
    history = listing_history(spark, data_dir)
    kept = loadable_staged_rows(spark, data_dir, f"{history_path.rstrip('/')}_quarantine")
    snapshot = build_snapshot(spark, data_dir, kept, history, F.lit(snapshot_ts))
    require_rows(snapshot)
    sinks.append_snapshot(snapshot, history_path)
    return sinks.read_history(spark, history_path)


def staged_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged sheets as a snapshot and return the stored rows."""
    return load_from_staged(spark, data_dir, scratch_folder(spark, "history"))


def load_from_responses(spark: SparkSession, data_dir: str, history_path: str,
                        run_ts: Column | None = None) -> DataFrame:
    """Load one run's landed responses (the newest run by default) as a
    snapshot stamped with the run time.  A run that crawl_runs marks 'full'
    keeps every status."""
    resp = responses(spark, data_dir)
    run = run_ts if run_ts is not None else resp.select(F.max("run_ts")).scalar()
    checkpoint_root(spark)
    raw = rs.directory_records(resp.where(F.col("run_ts") == run)).checkpoint()
    history = listing_history(spark, data_dir)
    full_platforms = crawl_runs(spark, data_dir).where(
        (F.col("run_ts") == run) & (F.col("scope") == "full")
    ).select(F.lower("platform").alias("_p"), F.lit(True).alias("_full")).distinct()
    flagged = raw.join(
        full_platforms, F.substring_index("sheet", "_raw_", 1) == F.col("_p"), "left"
    ).withColumn("_keep_all", F.coalesce(F.col("_full"), F.lit(False))).drop("_p", "_full", "run_ts")
    snapshot = build_snapshot(spark, data_dir, flagged, history, run)
    require_rows(snapshot)
    sinks.append_snapshot(snapshot, history_path)
    return sinks.read_history(spark, history_path)


def responses_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest landed run as a snapshot and return the stored rows."""
    return load_from_responses(spark, data_dir, scratch_folder(spark, "history"))


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and platform loads to redo ('replace', history holds part of
    them) or to do ('load'), from the crawl runs left interrupted or
    landed.  The loads are then redone into a copy of the affected history
    partitions (see :func:`redo_loads`); the list returned is the state
    before that."""
    checkpoint_root(spark)
    listed = pending_list(spark, data_dir).checkpoint()
    work = scratch_folder(spark, "history")
    runs = listed.select("run_ts").distinct()
    affected = listing_history(spark, data_dir).join(
        runs.withColumnRenamed("run_ts", "snapshot_ts"), "snapshot_ts", "left_semi"
    )
    sinks.append_snapshot(affected, work)
    redo_loads(spark, data_dir, work, listed).collect()
    return listed


def pending_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending loads with what history already holds of them."""
    runs = crawl_runs(spark, data_dir).where(F.col("state").isin("interrupted", "landed"))
    runs = runs.groupBy("run_ts", "platform").agg(
        F.max(F.struct("state", "scope")).alias("r")
    ).select("run_ts", "platform", F.col("r.scope").alias("scope"), F.col("r.state").alias("state"))
    history = listing_history(spark, data_dir)
    stored = history.join(runs.select("run_ts").distinct(), F.col("snapshot_ts") == F.col("run_ts"), "left_semi")
    stored = stored.groupBy("snapshot_ts", F.lower("platform.label").alias("_p")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = runs.join(
        stored, (runs.run_ts == stored.snapshot_ts) & (F.lower(runs.platform) == stored._p), "left"
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        "run_ts", "platform", "scope", "state", n.alias("stored_rows"),
        F.when(n > 0, "replace").otherwise("load").alias("action"),
    )


PENDING_LOADS_SQL = """
with r as (select run_ts, platform, arg_max(scope, state) as scope, max(state) as state
           from crawl_runs where state in ('interrupted', 'landed') group by run_ts, platform),
s as (select snapshot_ts, lower(platform.label) as p, count(*) as n from listing_history group by all)
select r.run_ts, r.platform, r.scope, r.state, coalesce(s.n, 0)::bigint as stored_rows,
       case when coalesce(s.n, 0) > 0 then 'replace' else 'load' end as action
from r left join s on s.snapshot_ts = r.run_ts and s.p = lower(r.platform)
"""


def redo_loads(spark: SparkSession, data_dir: str, history_path: str, pending: DataFrame,
               landed_responses: DataFrame | None = None) -> DataFrame:
    """Redo the pending (run, platform) loads into ``history_path``.

    For each pending run the platforms listed for it are loaded afresh from
    the run's landed responses (by default those in ``data_dir``); the run's
    stored rows of other platforms are kept, and the snapshot partition is
    replaced as a whole.  Cards without an id go to a quarantine beside the
    history.  Loads already done are untouched, and a run and platform whose
    responses never landed, or hold no card to load, is left as it is.  The pending list is a control table (one row per run and
    platform), so it is read to the driver; each run is then one Spark load.
    Returns (run_ts, platform, reloaded_rows, done) per pending load."""

    resp = responses(spark, data_dir) if landed_responses is None else landed_responses
    landed = resp.select("run_ts", F.lower("platform").alias("_p"), F.lit(True).alias("landed")).distinct()
    todo = pending.withColumn("_p", F.lower("platform")).join(landed, ["run_ts", "_p"], "left").select(
        "run_ts", "platform", "scope", F.coalesce("landed", F.lit(False)).alias("landed")).collect()
    by_run: dict = {}
    for row in todo:
        if row.landed:
            by_run.setdefault(row.run_ts, []).append(row)
    history = listing_history(spark, data_dir)
    results = []
    for run_ts, rows in sorted(by_run.items()):
        platforms = sorted({r.platform.lower() for r in rows})
        full = [r.platform.lower() for r in rows if r.scope == "full"]
        run_resp = resp.where((F.col("run_ts") == ntz_literal(run_ts)) & F.lower("platform").isin(platforms))
        checkpoint_root(spark)
        raw = rs.directory_records(run_resp).withColumn(
            "_keep_all", F.substring_index("sheet", "_raw_", 1).isin(full)
        ).drop("run_ts").checkpoint()
        usable, rejected = cleaning.split_loadable(raw)
        rejected.write.mode("append").parquet(f"{history_path.rstrip('/')}_quarantine")
        fresh = build_snapshot(spark, data_dir, usable, history, ntz_literal(run_ts)).checkpoint()
        counts = {r.p: r["count"] for r in fresh.groupBy(F.lower("platform.label").alias("p")).count().collect()}
        if counts and path_exists(spark, history_path):
            kept = sinks.read_history(spark, history_path).where(
                (F.col("snapshot_ts") == ntz_literal(run_ts)) & ~F.lower("platform.label").isin(list(counts))
            )
            fresh = kept.unionByName(fresh).checkpoint()
        sinks.append_snapshot(fresh, history_path)
        results += [(run_ts, r.platform, counts.get(r.platform.lower(), 0), True) for r in rows]
    for row in todo:
        if not row.landed:
            results.append((row.run_ts, row.platform, 0, False))
    return spark.createDataFrame(
        results, "run_ts timestamp_ntz, platform string, reloaded_rows bigint, done boolean"
    )


def interrupted_runs(runs: DataFrame) -> DataFrame:
    """The (run_ts, platform) loads left interrupted, with scope 'full' if any
    launch of the run crawled the platform in full."""
    launched = runs.groupBy("run_ts", "platform").agg(
        F.bool_or(F.col("state") == "interrupted").alias("_open"), F.bool_or(F.col("scope") == "full").alias("_full"))
    return launched.where("_open").select("run_ts", "platform", F.when(F.col("_full"), "full").otherwise("engaged").alias("scope"))


def stored_ids(history: DataFrame, flag: str) -> DataFrame:
    """The listings stored per snapshot and platform (lower-cased label), marked
    by a true column ``flag``."""
    return history.where(~is_blank(F.col("practitioner_id"))).select(
        F.col("snapshot_ts").alias("run_ts"), F.lower("platform.label").alias("_p"), "practitioner_id", F.lit(True).alias(flag)).distinct()


def recover_runs(spark: SparkSession, data_dir: str, history_path: str, landed_responses: DataFrame) -> DataFrame:
    """Complete the snapshots in ``history_path`` that an interrupted load left
    half stored, from the responses that the run had landed.

    Returns (run_ts, platform, practitioner_id, outcome): a listing is 'added'
    when only the reload has it, 'dropped' when only the half-stored snapshot
    had it, else 'replaced'.  A run without any card to load stays as it is and
    gives no rows; a rerun finds every listing replaced."""
    checkpoint_root(spark)
    interrupted = interrupted_runs(crawl_runs(spark, data_dir)).checkpoint()
    rows = lambda: sinks.read_history(spark, history_path) if path_exists(spark, history_path) else listing_history(spark, data_dir).limit(0)
    before = stored_ids(rows(), "_before").join(interrupted.select("run_ts").distinct(), "run_ts", "left_semi").checkpoint()
    reloaded = redo_loads(spark, data_dir, history_path, interrupted, landed_responses).where("reloaded_rows > 0")
    both = before.join(stored_ids(rows(), "_after"), ["run_ts", "_p", "practitioner_id"], "full")
    outcome = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "dropped").otherwise("replaced")
    loads = reloaded.select("run_ts", "platform", F.lower("platform").alias("_p"))
    return both.join(loads, ["run_ts", "_p"]).select("run_ts", "platform", "practitioner_id", outcome.alias("outcome"))


def recovered_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the half-stored snapshots in a copy of their history partitions,
    and list what the reload changed."""
    work = scratch_folder(spark, "history")
    runs = interrupted_runs(crawl_runs(spark, data_dir)).select(F.col("run_ts").alias("snapshot_ts")).distinct()
    sinks.append_snapshot(listing_history(spark, data_dir).join(runs, "snapshot_ts", "left_semi"), work)
    return recover_runs(spark, data_dir, work, archived_responses(spark, data_dir))
