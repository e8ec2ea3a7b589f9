"""Batch boundaries, restarts and replayed batches do not change what a streaming job ends up with."""

import shutil
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from cohortlens.queries import live
from cohortlens.queries.catalog import load_sql_definitions
from cohortlens.sources.stored_table import StoredTable
from cohortlens.sources.tables import read_table, stream_table
from cohortlens.streaming import live_metrics
from cohortlens.streaming.runner import StreamJob
from tests.support import add_parquet_file, assert_same_rows, read_records, rows

SOURCE_TABLE_BY_STREAM = {
    live.stream_page_ingest: "stored_pages",
    live.stream_crawl_health: "stored_pages",
    live.stream_activity_ingest: "raw_activity",
    live.stream_yearly_metrics: "activity",
    live.stream_gender_flows: "activity",
    live.stream_leaderboard: "activity",
    live.stream_member_totals: "activity",
}


def crash_after_next_write(patch):
    """Stop the job when its table has been written, but the batch not yet recorded as done."""
    write = StoredTable._write

    def write_and_crash(*args):
        write(*args)
        raise RuntimeError("crashed after writing")

    patch.setattr(StoredTable, "_write", write_and_crash)


@pytest.mark.parametrize(
    "query", SOURCE_TABLE_BY_STREAM, ids=lambda query: query.__name__
)
def test_three_runs_with_a_crash_equal_one_run(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    name = SOURCE_TABLE_BY_STREAM[query]
    arrivals = tmp_path / "arrivals"
    records = read_records(odd_dir, name)
    shutil.copytree(odd_dir / "members.parquet", arrivals / "members.parquet")

    def resume():
        return query(spark, str(arrivals), str(tmp_path / "job"))

    add_parquet_file(arrivals, name, records[0::3])
    resume()
    add_parquet_file(arrivals, name, records[1::3])
    if query is live.stream_activity_ingest:
        # This job appends through Spark's own file sink. Taking back the record of its batch leaves what a crash
        # just after writing would.
        resume()
        for record in (tmp_path / "job" / "checkpoint" / "commits").glob("*1*"):
            record.unlink()
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed after writing"
        ):
            crash_after_next_write(patch)
            resume()
    add_parquet_file(arrivals, name, records[2::3])
    assert_same_rows(resume(), rows(query(spark, str(odd_dir))))


def test_yearly_metrics_show_signups_before_any_activity_arrives(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        "members",
        [{"link": "u1", "country_id": 1, "signup_date": date(2025, 6, 1)}],
    )
    (tmp_path / "activity.parquet").mkdir()
    yearly = live.stream_yearly_metrics(spark, str(tmp_path))
    assert rows(yearly, "year", "signups_per_year", "cumulative_accounts_eoy") == [
        (2025, 1, 1),
        (2026, 0, 1),
    ]


def solves(**points):
    return [
        {"country_id": 1, "year": 2024, "name": name, "points": gained}
        for name, gained in points.items()
    ]


def test_a_running_leaderboard_is_published_after_each_batch(spark, tmp_path):
    add_parquet_file(tmp_path, "activity", solves(Ana=9, Bo=6, Cy=5, Di=4))
    job = StreamJob(str(tmp_path / "job"), interval="200 milliseconds")
    board = live_metrics.leaderboard(
        stream_table(spark, str(tmp_path), "activity"), job, n=2
    )

    def board_after(records):
        # The file appears in one step, as a stream requires.
        staging = tmp_path / f"staging-{time.time_ns()}"
        add_parquet_file(staging, "activity", records)
        (tmp_path / "activity.parquet" / f"{staging.name}.parquet").hardlink_to(
            next(staging.glob("*/*"))
        )
        board.query.processAllAvailable()
        return rows(board.read(), "rank", "name", "points_gained")

    try:
        assert board_after([]) == [(1, "Ana", 9), (2, "Bo", 6)]
        assert board_after(solves(Cy=2)) == [(1, "Ana", 9), (2, "Cy", 7)]
        assert board_after(solves(Ana=-8)) == [(1, "Cy", 7), (2, "Bo", 6)]
    finally:
        board.query.stop()


def test_a_backlog_is_worked_off_in_bounded_batches(spark, odd_dir, tmp_path):
    activity = stream_table(spark, str(odd_dir), "activity", bytes_per_batch=1)
    totals = live_metrics.member_totals(activity, StreamJob(str(tmp_path)))
    assert_same_rows(
        totals.result(), rows(live.stream_member_totals(spark, str(odd_dir)))
    )
    assert len(totals.query.recentProgress) == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
