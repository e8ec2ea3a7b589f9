"""Data quality checks to run before publishing a report."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import accounts, exports, lookalikes, metrics, quality
from cohortlens.plans.intake import validate_snapshot
from cohortlens.sources.scratch import materialize, make_scratch_path
from cohortlens.sources.tables import (
    read_members_and_activity,
    read_table,
    get_table_path,
)


def snapshot_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the saved tables, write the invalid rows, and count violations per country and rule."""
    # Infer the schema from the files, since an explicit schema would hide a missing column.
    members_df, activity_df = (
        spark.read.parquet(get_table_path(data_dir, name))
        for name in ("members", "activity")
    )
    return validate_snapshot(
        members_df, activity_df, output_dir or make_scratch_path(spark, "findings")
    )


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each profile's counters and its activity totals."""
    return quality.counter_reconciliation(*read_members_and_activity(spark, data_dir))


def gender_coverage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much activity is missing from the breakdown by gender."""
    members_df, activity_df = read_members_and_activity(spark, data_dir)
    account_years_df = materialize(
        accounts.tally(activity_df, "country_id", "link", "year"), "account-years"
    )
    yearly_df = metrics.yearly_metrics(members_df, account_years_df)
    by_gender_df = metrics.yearly_metrics_by_gender(members_df, account_years_df)
    return quality.compute_gender_coverage_gap(yearly_df, by_gender_df)


def namesake_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leaderboard entries that merge multiple accounts with the same name."""
    return quality.find_name_collisions(read_table(spark, data_dir, "activity"))


def name_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared names across earlier reports."""
    return exports.group_accounts_by_shared_name(
        read_table(spark, data_dir, "member_exports")
    )


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that solved nearly the same tasks on the same days."""
    return lookalikes.find_similar_accounts(read_table(spark, data_dir, "raw_activity"))
