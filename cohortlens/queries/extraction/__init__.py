"""Queries that extract directory, member and activity data from stored pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cohortlens.functions.numbers import coalesce_zero
from cohortlens.operators import page_changes, pages
from cohortlens.sources.scratch import make_scratch_path
from cohortlens.sources.stored_table import publish_tables
from cohortlens.sources.tables import read_table, read_tables


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch metadata and HTML length of the latest successful fetch of each URL."""
    fetches_df = read_table(spark, data_dir, "stored_pages")
    page_sizes_df = fetches_df.withColumn(
        "html_chars", coalesce_zero(length("html")).cast("long")
    ).drop("html")
    return pages.get_latest_pages(page_sizes_df).select(
        "url", "fetch_id", "fetched_at", "html_chars", "attempts"
    )


def profile_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the change feed between profile page versions. Also writes every added or removed solve."""
    changes = page_changes.compare_profile_versions(
        read_table(spark, data_dir, "stored_pages")
    )
    tables = {"feed": changes.feed(), "changed_solves": changes.changed_solves()}
    return publish_tables(
        spark, tables, output_dir or make_scratch_path(spark, "page-changes")
    )["feed"]
