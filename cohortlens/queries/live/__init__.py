"""Streaming queries. Each runs until all available input files have been processed.

Rerunning a query with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.scratch import make_scratch_path
from cohortlens.sources.tables import read_table, stream_table
from cohortlens.streaming import ingest, live_metrics
from cohortlens.streaming.runner import StreamJob


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a members table from the profile pages stored by the crawler."""
    fetches_df = stream_table(spark, data_dir, "stored_pages")
    return (
        ingest.ingest_pages(fetches_df, _create_stream_job(spark, output_dir))
        .result()
        .drop("fetched_at")
    )


def stream_activity_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw activity rows into a deduplicated table with one row per solve."""
    return ingest.ingest_activity(
        stream_table(spark, data_dir, "raw_activity"),
        _create_stream_job(spark, output_dir),
    ).result()


def stream_crawl_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate crawl failures, throttling and timeouts by hour."""
    return ingest.monitor_crawl_health(
        stream_table(spark, data_dir, "stored_pages"),
        _create_stream_job(spark, output_dir),
    ).result()


def stream_yearly_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each country's yearly metrics as activity arrives."""
    members_df = read_table(spark, data_dir, "members")
    activity_df = stream_table(spark, data_dir, "activity")
    return live_metrics.yearly_metrics(
        members_df, activity_df, _create_stream_job(spark, output_dir)
    ).result()


def stream_gender_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly points, exercises and problems by country and gender as activity arrives."""
    members_df = read_table(spark, data_dir, "members")
    activity_df = stream_table(spark, data_dir, "activity")
    return live_metrics.gender_flows(
        members_df, activity_df, _create_stream_job(spark, output_dir)
    ).result()


def stream_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each country's yearly top three as activity arrives."""
    return live_metrics.leaderboard(
        stream_table(spark, data_dir, "activity"), _create_stream_job(spark, output_dir)
    ).result()


def stream_member_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each account's score, solve counts and active days as activity arrives."""
    return live_metrics.member_totals(
        stream_table(spark, data_dir, "activity"), _create_stream_job(spark, output_dir)
    ).result()


def _create_stream_job(spark: SparkSession, output_dir: str | None) -> StreamJob:
    return StreamJob(output_dir or make_scratch_path(spark, "stream"))
