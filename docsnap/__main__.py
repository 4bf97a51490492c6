"""Command-line access to the named jobs.

    python -m docsnap list
    python -m docsnap run <job> <data_dir> [--out <folder>] [--format parquet|csv|show]

Each job reads the stored tables under ``data_dir``; its result is written
to ``--out`` (Parquet by default) or shown.  Submit the same module with
``spark-submit`` on a cluster, with ``spark.checkpoint.dir`` set to a shared
folder.
"""

from __future__ import annotations

import argparse
import sys

from docsnap.plans import (
    analytics_reports,
    change_reports,
    cleaning_reports,
    dimension_reports,
    extraction_reports,
    load_reports,
    snapshot_reports,
    storage_reports,
    stream_reports,
)

JOBS = {
    "filter_snapshot": snapshot_reports.latest_snapshot_rows,
    "kpi_total": snapshot_reports.listing_total,
    "kpi_distinct_specialties": snapshot_reports.distinct_specialty_ids,
    "kpi_distinct_cities": snapshot_reports.distinct_city_ids,
    "kpi_by_city": snapshot_reports.listings_per_city,
    "kpi_by_specialty": snapshot_reports.listings_per_specialty,
    "kpi_by_status": snapshot_reports.listings_per_status,
    "kpi_by_platform": snapshot_reports.listings_per_platform,
    "kpi_active_per_platform": snapshot_reports.active_per_platform,
    "kpi_passive_per_platform": snapshot_reports.passive_per_platform,
    "kpi_fictive_per_platform": snapshot_reports.fictive_per_platform,
    "kpi_cities_per_platform": snapshot_reports.cities_per_platform,
    "kpi_specialties_per_platform": snapshot_reports.specialties_per_platform,
    "kpi_trend": snapshot_reports.listing_trend,
    "city_specialty_coverage": snapshot_reports.city_specialty_coverage,
    "list_snapshots": snapshot_reports.snapshot_platforms,
    "load_row_counts": snapshot_reports.rows_loaded,
    "filter_dimensions": snapshot_reports.dimension_slice,
    "filter_engaged": snapshot_reports.engaged_rows,
    "scan_history": snapshot_reports.nabady_logins,
    "detect_changes_pair": change_reports.pair_changes,
    "detect_changes_all_before": change_reports.all_before_changes,
    "backfill_changelog": change_reports.backfill_changes,
    "change_history_per_listing": change_reports.change_history,
    "change_trend": change_reports.change_trend,
    "changes_per_platform": change_reports.changes_per_platform,
    "change_totals": change_reports.change_totals,
    "field_diff": change_reports.field_differences,
    "added_keys": change_reports.added_keys,
    "removed_keys": change_reports.removed_keys,
    "common_keys": change_reports.common_keys,
    "latest_before": change_reports.latest_engaged_before,
    "removed_history_rows": change_reports.removed_listing_history,
    "fold_labels": dimension_reports.folded_labels,
    "hash_dimension_ids": dimension_reports.hashed_dimension_ids,
    "dimension_registry": dimension_reports.id_registry,
    "assign_dimension_ids": dimension_reports.staged_dimension_ids,
    "coerce_dimension": dimension_reports.coerced_dimension_values,
    "dimension_label_conflicts": dimension_reports.label_conflicts,
    "extract_civility": cleaning_reports.civility_titles,
    "clean_full_name": cleaning_reports.cleaned_names,
    "classify_entity_type": cleaning_reports.entity_types,
    "split_full_name": cleaning_reports.split_names,
    "tidy_names": cleaning_reports.tidied_names,
    "scrub_null_tokens": cleaning_reports.scrubbed_null_tokens,
    "strip_characters": cleaning_reports.stripped_characters,
    "extract_trailing_id": cleaning_reports.trailing_ids,
    "recode_status": cleaning_reports.recoded_statuses,
    "detect_city": cleaning_reports.address_cities,
    "classify_specialty": cleaning_reports.specialty_categories,
    "dial_prefix_by_city": cleaning_reports.city_prefixes,
    "normalize_city": cleaning_reports.normalized_cities,
    "normalize_phones": cleaning_reports.normalized_phones,
    "normalize_single_phone": cleaning_reports.normalized_single_phones,
    "normalize_languages": cleaning_reports.normalized_languages,
    "normalize_gender": cleaning_reports.normalized_genders,
    "parse_timestamps": cleaning_reports.parsed_timestamps,
    "read_staged_table": cleaning_reports.loadable_staged_rows,
    "select_load_scope": cleaning_reports.load_scope,
    "unify_schema": cleaning_reports.unified_staged_rows,
    "filter_usable_responses": extraction_reports.usable_responses,
    "extract_med_cards": extraction_reports.med_cards,
    "extract_med_profiles": extraction_reports.med_profiles,
    "extract_dabadoc_cards": extraction_reports.dabadoc_cards,
    "extract_dabadoc_profiles": extraction_reports.dabadoc_profiles,
    "flatten_nabady": extraction_reports.nabady_listings,
    "flatten_docdialy": extraction_reports.docdialy_listings,
    "extract_docdialy_details": extraction_reports.docdialy_details,
    "enrich_with_details": extraction_reports.docdialy_enriched,
    "enrich_with_profiles": extraction_reports.cards_with_profiles,
    "dedup_first_seen": extraction_reports.nabady_first_seen,
    "profile_column_types": extraction_reports.nabady_field_types,
    "resolve_profile_url": extraction_reports.dabadoc_profile_links,
    "split_caption": extraction_reports.dabadoc_captions,
    "practitioner_lifespans": analytics_reports.listing_lifespans,
    "status_transitions": analytics_reports.status_transitions,
    "approx_distinct_by_city": analytics_reports.distinct_listings_by_city,
    "approx_login_age_quantiles": analytics_reports.login_age_quantiles,
    "link_listings_by_contact": analytics_reports.linked_listings,
    "infer_specialty_category": analytics_reports.inferred_specialties,
    "append_snapshot": storage_reports.stored_snapshot,
    "write_staged_table": storage_reports.stored_staged_sheets,
    "append_changelog": storage_reports.stored_changelog,
    "kpi_report": storage_reports.kpi_report,
    "write_kpi_report": storage_reports.exported_kpi_report,
    "stream_changelog": stream_reports.streamed_changelog,
    "ingest_responses": stream_reports.streamed_bronze,
    "stream_response_health": stream_reports.streamed_health,
    "clean_directory": load_reports.cleaned_directory,
    "load_snapshot_from_staged": load_reports.staged_snapshot,
    "load_snapshot": load_reports.responses_snapshot,
    "resume_interrupted_loads": load_reports.pending_loads,
    "fetch_by_keys": change_reports.staged_key_records,
    "drop_stop_tokens": cleaning_reports.stop_token_names,
    "crawl_run_indicators": analytics_reports.crawl_run_indicators,
    "persons_by_platform_count": analytics_reports.persons_by_platform_count,
    "phone_quality_report": analytics_reports.phone_quality_report,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="docsnap")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--format", choices=["parquet", "csv", "show"], default="parquet")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            summary = " ".join((job.__doc__ or "").split()).split(". ")[0]
            print(f"{name:32s} {summary}")
        return 0
    from docsnap.session import build_session

    spark = build_session(master=None)
    result = JOBS[args.job](spark, args.data_dir)
    if args.format == "show" or not args.out:
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", True).csv(args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
