"""History analytics: lifespans, transitions, approximate counts, linked
listings and specialty inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsnap.functions import rules
from docsnap.operators import analytics, linking, specialty_model
from docsnap.sources.tables import listing_history, staged_rows


def listing_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: first and last snapshot stored, and in how many snapshots
    it was stored and engaged.
    """
    return analytics.lifespans(listing_history(spark, data_dir))


LISTING_LIFESPANS_SQL = """
select platform.id as platform_id, practitioner_id, min(snapshot_ts) as first_seen,
       max(snapshot_ts) as last_seen, count(distinct snapshot_ts)::bigint as snapshots,
       count(distinct case when status.label in ('Actif', 'actif', 'ACTIF', 'Passif', 'passif', 'PASSIF')
                           then snapshot_ts end)::bigint as engaged_snapshots
from listing_history group by platform.id, practitioner_id
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive snapshots of each platform,
    unchanged statuses included.
    """
    return analytics.status_transitions(listing_history(spark, data_dir))


def _row_order() -> str:
    from docsnap.plans.change_reports import _row_order as order
    return order()


STATUS_TRANSITIONS_SQL = f"""
with g as (select platform_id, practitioner_id, snapshot_ts, status_label from (
    select platform.id as platform_id, practitioner_id, snapshot_ts, status.label as status_label,
           row_number() over (partition by snapshot_ts, platform.id, practitioner_id
                              order by {_row_order()}) as rn
    from listing_history) x where rn = 1),
ps as (select platform_id, snapshot_ts as b,
              lag(snapshot_ts) over (partition by platform_id order by snapshot_ts) as a
       from (select distinct platform.id as platform_id, snapshot_ts from listing_history) t)
select ps.platform_id, ga.status_label as from_status, gb.status_label as to_status, count(*)::bigint as n
from ps join g ga on ga.platform_id = ps.platform_id and ga.snapshot_ts = ps.a
        join g gb on gb.platform_id = ps.platform_id and gb.snapshot_ts = ps.b
                  and gb.practitioner_id = ga.practitioner_id
group by all
"""


def distinct_listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct listings ever stored per city
    (HyperLogLog++, within a few percent).
    """
    return analytics.approx_distinct_by_city(listing_history(spark, data_dir))


def login_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days since the last login per
    snapshot.
    """
    return analytics.login_age_quantiles(listing_history(spark, data_dir))


def linked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of the latest snapshot grouped into presumed persons by shared
    phone or email, transitively.
    """
    return linking.link_by_contact(listing_history(spark, data_dir))


def inferred_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category for staged specialty texts no keyword rule matches,
    learnt from those the rules classify.
    """
    return specialty_model.infer_categories(
        staged_rows(spark, data_dir), rules.load_specialty_rules(spark, data_dir)
    )


def crawl_run_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run indicators per platform from the crawl runs."""
    from docsnap.sources.tables import crawl_runs

    return analytics.crawl_run_indicators(crawl_runs(spark, data_dir))


CRAWL_RUN_INDICATORS_SQL = """
with r as (select platform, run_ts,
                  max((state = 'loaded')::int) as l, max((state = 'interrupted')::int) as i,
                  max((state = 'landed')::int) as d, max((state = 'running')::int) as g,
                  avg(case when finished_at is not null
                           then date_diff('second', started_at, finished_at) / 60.0 end) as m
           from crawl_runs group by platform, run_ts)
select platform, count(*)::bigint as runs, sum(l)::bigint as loaded_runs,
       sum(i)::bigint as interrupted_runs, sum(d)::bigint as landed_runs,
       sum(g)::bigint as running_runs, round(avg(m), 6)::double as mean_minutes,
       max(case when l = 1 then run_ts end) as last_loaded_ts, max(run_ts) as last_run_ts
from r group by platform
"""


def persons_by_platform_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presumed persons of the latest snapshot by number of platforms."""
    return linking.persons_by_platform_count(linking.link_by_contact(listing_history(spark, data_dir)))


def phone_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per snapshot and platform whose phone holds no, one or
    several numbers, with the share without any."""
    return analytics.phone_quality(listing_history(spark, data_dir))


PHONE_QUALITY_REPORT_SQL = """
with p as (select snapshot_ts, platform.id as platform_id,
                  len(list_filter(string_split(coalesce(phone, ''), ', '), lambda x: trim(x) <> '')) as k
           from listing_history)
select snapshot_ts, platform_id, count(*)::bigint as listings,
       count(*) filter (where k = 0)::bigint as no_phone,
       count(*) filter (where k = 1)::bigint as one_phone,
       count(*) filter (where k > 1)::bigint as several_phones,
       round(count(*) filter (where k = 0) / count(*), 6)::double as share_no_phone
from p group by all
"""
