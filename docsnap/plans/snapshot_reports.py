"""Reports over the latest snapshot and over the whole history of
snapshots: totals, breakdowns, per-platform status counts and trends.

Each job has a SQL statement stating the same result over tables registered
under their own names; the tests run that SQL in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsnap.operators import kpi, snapshots
from docsnap.sources.tables import listing_history

LATEST = "(select * from listing_history where snapshot_ts = (select max(snapshot_ts) from listing_history))"


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_snapshot(listing_history(spark, data_dir))


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sixteen columns of the rows stored at the greatest snapshot."""
    return _latest(spark, data_dir)


LATEST_SNAPSHOT_ROWS_SQL = f"select * from {LATEST}"


def listing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of listings in the latest snapshot (0 for an empty history)."""
    return kpi.total(_latest(spark, data_dir))


LISTING_TOTAL_SQL = f"select count(*)::bigint as n from {LATEST}"


def distinct_specialty_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct specialty ids in the latest snapshot; blank and
    placeholder ids count.
    """
    return kpi.distinct_ids(_latest(spark, data_dir), "specialty")


DISTINCT_SPECIALTY_IDS_SQL = f"select count(distinct specialty.id)::bigint as n from {LATEST}"


def distinct_city_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct city ids in the latest snapshot; blank and
    placeholder ids count.
    """
    return kpi.distinct_ids(_latest(spark, data_dir), "city")


DISTINCT_CITY_IDS_SQL = f"select count(distinct city.id)::bigint as n from {LATEST}"


def _by_dimension_sql(dim: str) -> str:
    return f"""
select g as {dim}_id, label, n,
       (row_number() over (order by n desc, g asc nulls first))::int as rank
from (select {dim}.id as g, min({dim}.label) as label, count(*)::bigint as n
      from {LATEST} s group by {dim}.id) t
"""


def listings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per city id in the latest snapshot with the least label, ranked
    largest first.
    """
    return kpi.by_dimension(_latest(spark, data_dir), "city")


def listings_per_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per specialty id in the latest snapshot with the least label,
    ranked largest first.
    """
    return kpi.by_dimension(_latest(spark, data_dir), "specialty")


def listings_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per status id in the latest snapshot with the least label,
    ranked largest first.
    """
    return kpi.by_dimension(_latest(spark, data_dir), "status")


def listings_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per platform id in the latest snapshot with the least label,
    ranked largest first.
    """
    return kpi.by_dimension(_latest(spark, data_dir), "platform")


LISTINGS_PER_CITY_SQL = _by_dimension_sql("city")
LISTINGS_PER_SPECIALTY_SQL = _by_dimension_sql("specialty")
LISTINGS_PER_STATUS_SQL = _by_dimension_sql("status")
LISTINGS_PER_PLATFORM_SQL = _by_dimension_sql("platform")


def _status_sql(label: str) -> str:
    return f"""
select g as platform_id, platform_label, n,
       (row_number() over (order by n desc, g asc nulls first))::int as rank
from (select platform.id as g, min(platform.label) as platform_label, count(*)::bigint as n
      from {LATEST} s where status.label = '{label}' group by platform.id) t
"""


def active_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with status exactly 'Actif' per platform in the latest
    snapshot, ranked.
    """
    return kpi.status_per_platform(_latest(spark, data_dir), "Actif")


def passive_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with status exactly 'Passif' per platform in the latest
    snapshot, ranked.
    """
    return kpi.status_per_platform(_latest(spark, data_dir), "Passif")


def fictive_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with status exactly 'Fictif' per platform in the latest
    snapshot, ranked.
    """
    return kpi.status_per_platform(_latest(spark, data_dir), "Fictif")


ACTIVE_PER_PLATFORM_SQL = _status_sql("Actif")
PASSIVE_PER_PLATFORM_SQL = _status_sql("Passif")
FICTIVE_PER_PLATFORM_SQL = _status_sql("Fictif")


def _labels_sql(dim: str) -> str:
    return f"""
select p.platform_id, p.platform_label,
       coalesce(l.n, 0)::bigint as n, coalesce(l.labels, '') as labels
from (select platform.id as platform_id, min(platform.label) as platform_label
      from {LATEST} s group by platform.id) p
left join (select platform_id, count(*) as n,
                  string_agg(lbl, '|' order by lbl) as labels
           from (select distinct platform.id as platform_id, {dim}.label as lbl
                 from {LATEST} s where {dim}.label is not null) d
           group by platform_id) l
  on p.platform_id is not distinct from l.platform_id
"""


def cities_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform, the number and '|'-joined sorted set of distinct city
    labels in the latest snapshot.
    """
    return kpi.labels_per_platform(_latest(spark, data_dir), "city")


def specialties_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform, the number and '|'-joined sorted set of distinct specialty
    labels in the latest snapshot.
    """
    return kpi.labels_per_platform(_latest(spark, data_dir), "specialty")


CITIES_PER_PLATFORM_SQL = _labels_sql("city")
SPECIALTIES_PER_PLATFORM_SQL = _labels_sql("specialty")


def listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per snapshot, platform id and exact status label over the whole
    history, for trend charts.
    """
    return kpi.kpi_trend(listing_history(spark, data_dir))


LISTING_TREND_SQL = """
select snapshot_ts, platform.id as platform_id, status.label as status_label, count(*)::bigint as n
from listing_history group by all
"""


def city_specialty_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per (city, specialty) in the latest snapshot with each pair's
    share of its city.
    """
    return kpi.city_specialty_coverage(_latest(spark, data_dir))


CITY_SPECIALTY_COVERAGE_SQL = f"""
with s as {LATEST},
c as (select city.id as city_id, count(*) as city_n from s group by city.id)
select s.city.id as city_id, s.specialty.id as specialty_id,
       min(s.city.label) as city_label, min(s.specialty.label) as specialty_label,
       count(*)::bigint as n, (count(*) / any_value(c.city_n))::double as share
from s join c on s.city.id is not distinct from c.city_id
group by s.city.id, s.specialty.id
"""


def snapshot_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored snapshot times with the platforms each holds and their row
    counts.
    """
    return snapshots.list_snapshots(listing_history(spark, data_dir))


SNAPSHOT_PLATFORMS_SQL = """
select snapshot_ts, platform.id as platform_id, min(platform.label) as platform_label,
       count(*)::bigint as n
from listing_history group by snapshot_ts, platform.id
"""


def rows_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored per snapshot and platform plus a total row per snapshot, for
    load monitoring.
    """
    return snapshots.load_row_counts(listing_history(spark, data_dir))


ROWS_LOADED_SQL = """
select snapshot_ts, platform.id as platform_id, min(platform.label) as platform_label,
       count(*)::bigint as n
from listing_history group by snapshot_ts, platform.id
union all
select snapshot_ts, null, null, count(*)::bigint from listing_history group by snapshot_ts
"""

def dimension_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-snapshot slice for Dabadoc listings in Casablanca with status
    Actif (specialty left unfiltered)."""
    sliced = snapshots.filter_dimensions(
        _latest(spark, data_dir), platform="Dabadoc", city="Casablanca", status="Actif"
    )
    return sliced.select(
        "practitioner_id",
        F.col("specialty.id").alias("specialty_id"),
        F.col("specialty.label").alias("specialty_label"),
    )


DIMENSION_SLICE_SQL = f"""
select practitioner_id, specialty.id as specialty_id, specialty.label as specialty_label
from {LATEST} s
where platform.label = 'Dabadoc' and city.label = 'Casablanca' and status.label = 'Actif'
"""


def engaged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engaged rows of every snapshot, by the exact spellings a load keeps."""
    return snapshots.filter_engaged(listing_history(spark, data_dir)).select(
        "snapshot_ts",
        F.col("platform.id").alias("platform_id"),
        "practitioner_id",
        F.col("status.label").alias("status_label"),
    )


ENGAGED_ROWS_SQL = """
select snapshot_ts, platform.id as platform_id, practitioner_id, status.label as status_label
from listing_history where status.label in ('Actif', 'Passif')
"""


def nabady_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nabady login data for snapshots from June to August 2025."""
    return snapshots.scan_history(
        listing_history(spark, data_dir), "Nabady", "2025-06-01 00:00:00", "2025-09-01 00:00:00"
    )


NABADY_LOGINS_SQL = """
select snapshot_ts, practitioner_id, status.label as status_label, last_login
from listing_history
where platform.label = 'Nabady'
  and snapshot_ts >= timestamp '2025-06-01 00:00:00' and snapshot_ts < timestamp '2025-09-01 00:00:00'
"""
