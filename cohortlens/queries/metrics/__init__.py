"""Queries for yearly and monthly metrics and their intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import accounts, metrics, timeline
from cohortlens.schemas import METRICS, CUMULATIVE_METRICS
from cohortlens.sources.tables import read_members_and_activity, read_table, read_tables


def yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled yearly sign-ups, points, exercises and problems per country, each with its running total."""
    return metrics.yearly_metrics(*read_members_and_activity(spark, data_dir))


def yearly_metrics_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight yearly metrics per country and gender, in long format."""
    return metrics.yearly_metrics_by_gender(*read_members_and_activity(spark, data_dir))


def site_yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight yearly metrics site-wide, with active accounts and growth."""
    return metrics.compute_site_yearly_metrics(
        *read_members_and_activity(spark, data_dir)
    )


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly metrics per country, with active accounts and running totals."""
    return metrics.monthly_metrics(*read_members_and_activity(spark, data_dir))


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the points gained in each year."""
    return metrics.rank_countries(
        *read_tables(spark, data_dir, "activity", "countries")
    )


def yearly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's four period metrics for the current, incomplete year."""
    return metrics.forecast_yearly_metrics(yearly_metrics(spark, data_dir))


def attach_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each activity row to its account's gender, for use in custom breakdowns."""
    return accounts.join_gender(*read_tables(spark, data_dir, "activity", "members"))


def dated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that have a sign-up date, with their sign-up year. Only these count toward sign-ups."""
    return accounts.get_accounts_with_signup_year(
        read_table(spark, data_dir, "members"), "name", "country_id", "gender"
    )


def signups_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups per country and year, omitting years with no sign-ups."""
    return metrics.signups_per_year(read_table(spark, data_dir, "members"))


def signups_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups per country, gender and year, omitting years with no sign-ups."""
    return metrics.signups_per_year(
        read_table(spark, data_dir, "members"), ["country_id", "gender"]
    )


def activity_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points, exercises and problems per country and year, omitting years with no activity."""
    return metrics.aggregate_activity_by_year(read_table(spark, data_dir, "activity"))


def activity_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points, exercises and problems per country, year and gender, for members with a sign-up date."""
    return metrics.aggregate_activity_by_gender(
        *read_members_and_activity(spark, data_dir)
    )


def fill_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's four period metrics, filling missing years with 0."""
    members_df, activity_df = read_members_and_activity(spark, data_dir)
    return metrics.build_period_metrics(
        metrics.build_signup_timeline(members_df),
        metrics.aggregate_activity_by_year(activity_df),
    )


def year_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years covered by each country's report."""
    return fill_year_gaps(spark, data_dir).select("country_id", "year")


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's four cumulative metrics at the end of each year."""
    return yearly_metrics(spark, data_dir).select(
        "country_id", "year", *CUMULATIVE_METRICS
    )


def running_totals_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four year-end cumulative metrics per country and gender, with one column per metric."""
    period_metrics_df = metrics.build_period_metrics_by_gender(
        *read_members_and_activity(spark, data_dir)
    )
    return metrics.add_cumulative_metrics(
        period_metrics_df, ["country_id", "gender"]
    ).select("country_id", "year", "gender", *CUMULATIVE_METRICS)


def stack_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the period and cumulative metrics for all years into a single long-format table."""
    return timeline.unpivot_metrics(
        yearly_metrics(spark, data_dir), ["country_id", "year"], METRICS
    )
