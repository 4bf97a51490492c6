"""Loads from staged rows: scope, ids, blanks, idempotent append and the
empty-load error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docsnap.operators import cleaning
from docsnap.plans import load_reports as ld
from docsnap.plans.cleaning_reports import loadable_staged_rows
from docsnap.sources.responses import flatten_docdialy
from docsnap.sources.tables import  listing_history, staged_rows


def test_first_load_keeps_every_status(spark, small_dir):
    history = listing_history(spark, small_dir)
    kept, _ = cleaning.split_loadable(staged_rows(spark, small_dir))
    first = ld.build_snapshot(spark, small_dir, kept, history.limit(0), F.lit("2026-01-05 12:00:00"))
    later = ld.build_snapshot(spark, small_dir, kept, history, F.lit("2026-01-05 12:00:00"))
    labels = {r.status.label for r in first.collect()}
    assert "Fictif" in labels
    assert later.count() < first.count()
    full = ld.build_snapshot(spark, small_dir, kept, history, F.lit("2026-01-05 12:00:00"), full=True)
    assert full.count() == first.count()


def test_empty_load_is_an_error(spark, small_dir):
    history = listing_history(spark, small_dir)
    empty = staged_rows(spark, small_dir).limit(0)
    snapshot = ld.build_snapshot(spark, small_dir, empty, history, F.lit("2026-01-05 12:00:00"))
    with pytest.raises(ValueError):
        ld.require_rows(snapshot)


def test_staged_rows_without_an_id_are_quarantined(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "quarantine")
    kept = loadable_staged_rows(spark, odd_dir, folder)
    rejected = spark.read.parquet(folder)
    assert kept.count() + rejected.count() == staged_rows(spark, odd_dir).count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"null_practitioner_id", "blank_practitioner_id"}
    assert not rejected.isEmpty()
