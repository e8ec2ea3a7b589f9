"""End-to-end report, snapshot and export queries. Each runs its job and returns a view of the written output."""

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from cohortlens.functions.numbers import total
from cohortlens.operators.quality import account_digest
from cohortlens.plans import renewal, report
from cohortlens.settings import AS_OF_YEAR, DEFAULT_SITE
from cohortlens.sources.scratch import make_scratch_path
from cohortlens.sources.snapshot import load_snapshot, save_snapshot
from cohortlens.sources.stored_table import publish_tables
from cohortlens.sources.tables import read_members_and_activity, read_table, read_tables
from cohortlens.sources.versions import list_active_versions


def country_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, save and publish every country's report from stored pages, and return a summary per country and year."""
    fetches_df = read_table(spark, data_dir, "stored_pages")
    snapshot_dir = output_dir or make_scratch_path(spark, "snapshot")
    return report.build_report_from_pages(
        fetches_df, snapshot_dir, as_of_year=AS_OF_YEAR
    ).at_a_glance


def report_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every country's four overview charts and podium by gender from stored pages, and return their rows."""
    new_report = report.build_report_from_pages(
        read_table(spark, data_dir, "stored_pages"), as_of_year=AS_OF_YEAR
    )
    return report.publish_overview(
        new_report, output_dir or make_scratch_path(spark, "overview")
    )


def snapshot_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a snapshot of members and activity, and return the row count and total points per table and country."""
    snapshot = load_snapshot(spark, _prepare_snapshot(spark, data_dir, output_dir))
    points_col_by_table = {
        "members": col("score"),
        "activity": col("points"),
        "yearly_metrics": col("points_gained_per_year"),
        "yearly_metrics_by_gender": when(
            col("metric") == "points_gained_per_year", col("value")
        ),
        "top_member": col("points_gained"),
        "top_member_by_gender": col("points_gained"),
    }
    points_dfs = (
        snapshot[table_name].select(
            lit(table_name).alias("table_name"),
            "country_id",
            points_col.alias("points"),
        )
        for table_name, points_col in points_col_by_table.items()
    )
    return (
        reduce(DataFrame.unionByName, points_dfs)
        .groupBy("table_name", "country_id")
        .agg(count("*").alias("row_count"), total("points").alias("points_total"))
        .join(snapshot["scalars"], "country_id", "left")
        .select("table_name", "country_id", "row_count", "points_total", "first_year")
    )


def snapshot_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload a snapshot, and return a per-account digest of the loaded data."""
    snapshot = load_snapshot(spark, _prepare_snapshot(spark, data_dir, output_dir))
    return account_digest(snapshot["members"], snapshot["activity"])


def report_from_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a snapshot, publish podiums, outliers and the 15 charts using only its files, and return the chart data."""
    snapshot_dir = _prepare_snapshot(spark, data_dir, output_dir)
    loaded_report = report.load_report_from_snapshot(spark, snapshot_dir)
    publish_dir = posixpath.join(snapshot_dir, report.OUTPUT_SUBDIR)
    return publish_tables(spark, loaded_report.deliveries(), publish_dir)["charts"]


def snapshot_country_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the saved snapshot from stored pages for the next report year, and return each country's refresh status."""
    return _prepare_refreshed_snapshot(spark, data_dir, output_dir).summary()


def renewed_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 15 charts of the refreshed snapshot. Rebuilt countries use their stored pages; the rest are unchanged."""
    return _prepare_refreshed_snapshot(spark, data_dir, output_dir).delivered["charts"]


def _prepare_snapshot(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None
) -> str:
    snapshot_dir = snapshot_dir or make_scratch_path(spark, "snapshot")
    save_snapshot(
        spark,
        report.build_report(*read_members_and_activity(spark, data_dir)).data,
        snapshot_dir,
    )
    return snapshot_dir


def _prepare_refreshed_snapshot(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None
) -> renewal.SnapshotRefreshResult:
    if snapshot_dir is None or not list_active_versions(spark, snapshot_dir):
        snapshot_dir = _prepare_snapshot(spark, data_dir, snapshot_dir)
    fetches_df, countries_df = read_tables(spark, data_dir, "stored_pages", "countries")
    return renewal.refresh_snapshot(
        fetches_df, snapshot_dir, countries_df, as_of_year=AS_OF_YEAR + 1
    )
