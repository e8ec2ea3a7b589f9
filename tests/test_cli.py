"""Tests for the CLI, run in the shared test Spark session."""

import re
from datetime import date
from pathlib import Path

import pytest

from cohortlens.cli import main
from cohortlens.queries.catalog import discover_queries
from cohortlens.sources.snapshot import load_snapshot
from tests.support import rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.strip()

    return run_cli


def test_report_uses_current_year_for_fetched_country_without_members(
    spark, run, odd_dir, tmp_path
):
    run(
        "report",
        odd_dir / "stored_pages.parquet",
        tmp_path / "snapshot",
        "--country",
        5,
    )
    assert rows(load_snapshot(spark, str(tmp_path / "snapshot"))["scalars"]) == [
        (5, None, 50, 1, date.today().year)
    ]
    assert "cumulative" not in run(
        "overview",
        odd_dir / "stored_pages.parquet",
        tmp_path / "overview",
        "--country",
        5,
    )


def test_export_fails_on_missing_snapshot(spark, tmp_path, capsys):
    assert main(["export", str(tmp_path), str(tmp_path / "export")]) == 1
    assert "No complete snapshot" in capsys.readouterr().err


def test_refresh_shows_only_restated_years(run, odd_dir, tmp_path):
    output = run("refresh", odd_dir, tmp_path, "--seed", odd_dir)
    assert "updated" in output and "unchanged" not in output
    assert run("refresh", odd_dir, tmp_path) == output


def test_import_shows_rejected_rows(run, tmp_path):
    # Both members are synthetic.
    (tmp_path / "members.csv").write_text(
        "Name,Link,Score,Exercises Completed,Problems Solved,Sign Up Date,gender_inferred\r\n"
        "Ana,https://example.org/users/1,12,3,0,06/24/2023,female\r\n"
        "Bo,https://example.org/users/2,n/a,3,0,,male\r\n"
    )
    source_args = ("--country", 1, "--report-date", "2025-01-31")
    output = run(
        "import-members", tmp_path / "members.csv", tmp_path / "import", *source_args
    )
    assert "Bo" in output and "counter" in output and "Ana" not in output


def test_stream(run, odd_dir, tmp_path):
    assert "2030" in run(
        "stream", "yearly_metrics", odd_dir, tmp_path, "--as-of-year", 2030
    )


def test_query(spark, run, odd_dir, tmp_path):
    assert "points_gained" in run("query", "top_member", odd_dir)
    run("query", "top_member", odd_dir, "--output", tmp_path / "result")
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == rows(
        discover_queries()["top_member"](spark, str(odd_dir))
    )


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == sorted(
        discover_queries()
    )
