"""Member retention and engagement queries."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cohortlens.models import dropout, segments
from cohortlens.operators import engagement, survival
from cohortlens.sources.scratch import make_scratch_path
from cohortlens.sources.stored_table import publish_metrics
from cohortlens.sources.tables import read_members_and_activity, read_table


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each country's sign-up cohorts that is still active in each later year."""
    return engagement.cohort_retention(*read_members_and_activity(spark, data_dir))


def member_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed accounts per country and year."""
    return engagement.compute_member_lifecycle(read_table(spark, data_dir, "activity"))


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active accounts per country and day over rolling 1-, 7- and 28-day windows."""
    return engagement.rolling_active_members(read_table(spark, data_dir, "activity"))


def points_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each account earned its first point and reached 100, 1000 and 5000 points."""
    return engagement.compute_points_milestones(
        *read_members_and_activity(spark, data_dir)
    )


def time_to_first_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for the days from sign-up to first solved problem, by country and gender."""
    return survival.time_to_first_problem(*read_members_and_activity(spark, data_dir))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's active days, longest daily streak and longest inactivity gap."""
    return engagement.compute_activity_streaks(read_table(spark, data_dir, "activity"))


def solve_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's solves. Reads raw activity because only that table has the time of day."""
    return engagement.sessionize_solves(read_table(spark, data_dir, "raw_activity"))


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five engagement segments."""
    return segments.segment_members(read_table(spark, data_dir, "activity"))


def dropout_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted risk and actual outcome of no solves in the last complete year, and write evaluation metrics."""
    predictions_df = dropout.backtest_dropout_risk(
        *read_members_and_activity(spark, data_dir)
    )
    publish_metrics(
        spark,
        asdict(dropout.evaluate_backtest(predictions_df)),
        output_dir or make_scratch_path(spark, "dropout-quality"),
    )
    return predictions_df
