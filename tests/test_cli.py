"""The command-line runner lists the jobs and runs one to a folder."""

from __future__ import annotations

from docsnap.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)
    assert len(JOBS) >= 90


def test_run_writes_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "kpi")
    assert main(["run", "kpi_by_city", small_dir, "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["city_id", "label", "n", "rank"]
    assert stored.count() > 0
