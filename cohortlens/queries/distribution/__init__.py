"""Queries for member points and their distribution."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import accounts, distribution
from cohortlens.sources.scratch import materialize
from cohortlens.sources.tables import read_members_and_activity, read_table


def points_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points per account and year, without merging accounts that share a name."""
    return accounts.sum_points_by_member(read_table(spark, data_dir, "activity"))


def member_year_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts that were members at the end of each complete year."""
    return distribution.build_member_year_roster(read_table(spark, data_dir, "members"))


def member_running_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative points at the end of each year since sign-up, for members with a sign-up date."""
    return distribution.member_running_points(
        *read_members_and_activity(spark, data_dir)
    )


def points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of members' running points for each country and year."""
    return distribution.compute_box_plot_stats(
        member_running_points(spark, data_dir)
    ).drop("max_points")


def points_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members outside the whiskers of their country's yearly box plot."""
    running_points_df = materialize(
        member_running_points(spark, data_dir), "running-points"
    )
    return distribution.points_outliers(
        running_points_df,
        materialize(
            distribution.compute_box_plot_stats(running_points_df), "box-plots"
        ),
    )


def yearly_best_vs_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's highest cumulative points per year to the site's points cap."""
    return distribution.compare_yearly_max_to_cap(
        member_running_points(spark, data_dir)
    )


def member_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's year-end rank within their country and site-wide."""
    return distribution.compute_member_standings(member_running_points(spark, data_dir))


def points_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each country's yearly points are among its top accounts."""
    return distribution.compute_points_concentration(
        read_table(spark, data_dir, "activity")
    )
