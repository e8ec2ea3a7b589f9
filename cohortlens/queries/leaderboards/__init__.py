"""Leaderboard and podium queries. All except the chart data include the current, incomplete year."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import leaderboards
from cohortlens.sources.tables import read_members_and_activity, read_table, read_tables


def points_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points per country, year and name. This is the base table for the leaderboards."""
    return leaderboards.sum_points_by_name(read_table(spark, data_dir, "activity"))


def top_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name with the most points per country and year."""
    return leaderboards.top_member(read_table(spark, data_dir, "activity"))


def top_member_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name with the most points per country, year and gender."""
    return leaderboards.top_member_by_gender(
        *read_members_and_activity(spark, data_dir)
    )


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three names per country and year, with their ranks."""
    return leaderboards.top_n(read_table(spark, data_dir, "activity"))


def top_n_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two names per country, year and gender, with their ranks."""
    return leaderboards.top_n_by_gender(*read_members_and_activity(spark, data_dir))


def podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the top three names per country and year into columns."""
    return leaderboards.podium(top_n(spark, data_dir))


def podium_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the top two names per country, year and gender into columns."""
    return leaderboards.podium_by_gender(top_n_by_gender(spark, data_dir))


def podium_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data with the points of the top two names per country, complete year and gender."""
    return leaderboards.podium_points(top_n_by_gender(spark, data_dir))


def podium_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two male and top two female names in one row per country and year."""
    return leaderboards.podium_side_by_side(podium_by_gender(spark, data_dir))


def site_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts site-wide per year, without merging accounts that share a name."""
    return leaderboards.site_top_accounts(
        *read_tables(spark, data_dir, "members", "activity", "countries")
    )
