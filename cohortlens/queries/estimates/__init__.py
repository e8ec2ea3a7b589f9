"""Approximate queries with bounded error that shuffle far less data than their exact equivalents."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import sketches
from cohortlens.queries.distribution import member_running_points
from cohortlens.sources.scratch import make_scratch_path
from cohortlens.sources.stored_table import publish_table
from cohortlens.sources.tables import read_table


def approx_points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-wide percentiles of members' running points per year."""
    return sketches.approx_points_distribution(member_running_points(spark, data_dir))


def approx_active_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sketch per country and year, then merge them to estimate active accounts at every aggregation level."""
    sketches_df = sketches.build_active_account_sketches(
        read_table(spark, data_dir, "activity")
    )
    return sketches.approx_active_members(
        publish_table(sketches_df, output_dir or make_scratch_path(spark, "sketches"))
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared or automated accounts: heavy hitters with about 2% or more of their country's activity."""
    return sketches.approx_heavy_hitters(read_table(spark, data_dir, "activity"))
