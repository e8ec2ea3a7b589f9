"""Queries that parse raw text columns into typed values. Rows delivered more than once are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.functions.dates import export_year, french_date
from cohortlens.functions.urls import absolute_link
from cohortlens.operators import cleaning
from cohortlens.schemas import COUNTER_COLUMNS
from cohortlens.sources.tables import read_table


def french_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each profile's last visit date from French text."""
    profiles_df = read_table(spark, data_dir, "raw_profiles")
    return profiles_df.select(
        "fetch_id", french_date(col("visit_raw")).alias("visit_date")
    ).distinct()


def signup_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date and grammatical gender from each profile's sign-up sentence."""
    return _load_typed_profiles(spark, data_dir, "signup_date", "gender")


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each profile's three counters as integers."""
    return _load_typed_profiles(spark, data_dir, *COUNTER_COLUMNS)


def absolute_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute URL of each fetched profile, or null if the listing had no link."""
    profiles_df = read_table(spark, data_dir, "raw_profiles")
    return profiles_df.select(
        "fetch_id", absolute_link(col("href")).alias("link")
    ).distinct()


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed members table, keeping the latest row for each re-crawled account."""
    return cleaning.clean_members(read_table(spark, data_dir, "raw_profiles"))


def signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sign-up year as written on each member export line."""
    exports_df = read_table(spark, data_dir, "member_exports")
    return exports_df.select(
        "line_id", export_year(col("sign_up_date")).alias("signup_year")
    )


def activity_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event date and year of each raw activity row. Both are null if the row has no date."""
    return _load_typed_activity(spark, data_dir, "event_date", "year")


def points_awarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the points awarded in each raw activity row."""
    return _load_typed_activity(spark, data_dir, "points")


def activity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw activity row as an exercise or a problem."""
    return _load_typed_activity(spark, data_dir, "event_type")


def typed_activity_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed columns for each raw activity row, including rows without a date."""
    return _load_typed_activity(
        spark, data_dir, "event_date", "year", "points", "event_type"
    )


def dedup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed activity table, deduplicating dated solves that were listed or fetched more than once."""
    return cleaning.dedup_activity(read_table(spark, data_dir, "raw_activity"))


def _load_typed_profiles(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    typed_df = cleaning.add_typed_profile_columns(
        read_table(spark, data_dir, "raw_profiles")
    )
    return typed_df.select("fetch_id", *columns).distinct()


def _load_typed_activity(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    typed_df = cleaning.add_typed_activity_columns(
        read_table(spark, data_dir, "raw_activity")
    )
    return typed_df.select("fetch_id", "row_pos", *columns).distinct()
