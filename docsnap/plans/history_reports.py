"""The stored history made compact, repaired, and read as people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from docsnap.operators import consolidation, linking, periods
from docsnap.plans.change_reports import _row_order
from docsnap.plans.dimension_reports import _FIELD, _KEY, _PREFIX, _REGISTRY, _UNPIVOT, _fold
from docsnap.schemas import DIMENSIONS, LISTING_COLUMNS
from docsnap.session import scratch_folder
from docsnap.sources import sinks
from docsnap.sources.tables import listing_history

MERGED = StructType([StructField("merged_rows", LongType())])


def _flat(prefix: str, columns: list[str]) -> str:
    return ", ".join(f"{prefix}{c}.id as {c}_id, {prefix}{c}.label as {c}_label" if c in DIMENSIONS else f"{prefix}{c}" for c in columns)


def listing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing and unchanged state with the time it was valid, in
    place of a row per snapshot."""
    return periods.flat_dimensions(periods.validity_periods(listing_history(spark, data_dir)))


LISTING_PERIODS_SQL = f"""
with calendar as (
  select platform_id, s, row_number() over (partition by platform_id order by s) as turn, max(s) over (partition by platform_id) as newest
  from (select distinct platform.id as platform_id, snapshot_ts as s from listing_history) d),
states as (
  select h.*, c.turn, c.newest, hash({", ".join(periods.STATE)}) as state from (
    select *, row_number() over (partition by snapshot_ts, platform.id, practitioner_id order by {_row_order()}) as rn
    from listing_history) h join calendar c on c.platform_id is not distinct from h.platform.id and c.s = h.snapshot_ts where rn = 1),
marked as (
  select *, row_number() over (partition by platform.id, practitioner_id order by turn)
          - row_number() over (partition by platform.id, practitioner_id, state order by turn) as repeated,
         turn - row_number() over (partition by platform.id, practitioner_id, state order by turn) as series
  from states)
select practitioner_id, min(snapshot_ts) as valid_from, max(snapshot_ts) as valid_to, count(*)::bigint as snapshots,
       max(snapshot_ts) = any_value(newest) as is_current, {_flat("", periods.STATE)}
from marked group by practitioner_id, repeated, series, state, {", ".join(periods.STATE)}
"""


def consolidate(spark: SparkSession, data_dir: str, history_path: str) -> DataFrame:
    """Write the repaired history into ``history_path``, a partition per
    snapshot, and read it back with merged_rows.  The stored history stays as
    it is."""
    sinks.append_snapshot(consolidation.consolidated(listing_history(spark, data_dir)), history_path, MERGED)
    return sinks.read_history(spark, history_path, MERGED)


def consolidated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with one row per listing and snapshot, one id per dimension
    value and one spelling per status, so that counts no longer split."""
    return periods.flat_dimensions(consolidate(spark, data_dir, scratch_folder(spark, "history")))


_PLACED = "case when {0}.label is null or regexp_replace({0}.label, '^\\s+|\\s+$', '', 'g') = '' then 'non renseigné' else {1} end"
_STATUS = f"coalesce(map {consolidation.STATUS_LABELS}[{_fold('status.label')}], status.label)"
_NEW_ID = f"{_PREFIX} || '_' || substr(sha1({_FIELD} || ':' || {_KEY}), 1, 10)"

CONSOLIDATED_HISTORY_SQL = f"""
with {_UNPIVOT}, {_REGISTRY},
labelled as (select *, {", ".join(f"{_PLACED.format(d, _STATUS if d == 'status' else d + '.label')} as {d}_l" for d in DIMENSIONS)} from listing_history),
known as (
  select n.dimension, n.label, coalesce(reg.id, n.new_id) as id from (
    select dimension, label, {_KEY} as label_key, {_NEW_ID} as new_id from (
      {" union ".join(f"select '{d}' as dimension, {d}_l as label from labelled" for d in DIMENSIONS)}) u) n
  left join reg on reg.dimension = n.dimension and reg.label_key = n.label_key),
repaired as (
  select {", ".join(f"struct_pack(id := {c}_k.id, label := {c}_l) as {c}" if c in DIMENSIONS else f"l.{c}" for c in LISTING_COLUMNS)}
  from labelled l {" ".join(f"join known {d}_k on {d}_k.dimension = '{d}' and {d}_k.label = {d}_l" for d in DIMENSIONS)})
select {_flat("", LISTING_COLUMNS)}, merged_rows from (
  select *, row_number() over (partition by snapshot_ts, platform.id, practitioner_id order by {_row_order()}) as rn,
         count(*) over (partition by snapshot_ts, platform.id, practitioner_id)::bigint as merged_rows
  from repaired) r where rn = 1
"""


def person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged record per presumed person over everything ever stored."""
    return linking.person_directory(listing_history(spark, data_dir))
