"""Table maintenance queries. Queries that write tables return rows read back from them."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import accounts, cleaning, distribution, exports, leaderboards
from cohortlens.plans import intake, refresh, report
from cohortlens.sources.scratch import materialize, make_scratch_path
from cohortlens.sources.stored_table import publish_table
from cohortlens.sources.tables import read_members_and_activity, read_table, read_tables


def members_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the warehouse members table from the input members, then upsert the re-crawled profiles."""
    table = _open_warehouse(spark, output_dir).members
    table.create(read_table(spark, data_dir, "members").distinct())
    return refresh.upsert_members(table, read_table(spark, data_dir, "raw_profiles"))


def activity_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the warehouse activity table from the input activity, then replace the rows of re-crawled accounts."""
    table = _open_warehouse(spark, output_dir).activity
    table.create(read_table(spark, data_dir, "activity"))
    return refresh.refresh_activity(table, read_table(spark, data_dir, "raw_activity"))


def yearly_metrics_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the re-crawl to the stored yearly metrics and report which published years were restated."""
    input_dfs = read_tables(
        spark, data_dir, "members", "activity", "raw_profiles", "raw_activity"
    )
    return refresh.restate_yearly_metrics(
        _open_warehouse(spark, output_dir).yearly_metrics, *input_dfs
    )


def import_member_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import member exports from earlier reports and return each line with its typed values or quarantine reason."""
    exports_df = read_table(spark, data_dir, "member_exports")
    accepted_df, quarantined_df = intake.import_member_exports(
        exports_df, output_dir or make_scratch_path(spark, "import")
    )
    return accepted_df.unionByName(
        quarantined_df.select(*intake.EXPORT_LINE_COLUMNS, "reason"),
        allowMissingColumns=True,
    )


def member_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each account's name and country across earlier reports."""
    history_df = exports.member_history(read_table(spark, data_dir, "member_exports"))
    return publish_table(
        history_df, output_dir or make_scratch_path(spark, "member-history")
    )


def report_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's consecutive reports: members who joined or left, and the gains of those who stayed."""
    return exports.compare_consecutive_reports(
        read_table(spark, data_dir, "member_exports")
    )


def _open_warehouse(
    spark: SparkSession, warehouse_dir: str | None
) -> refresh.Warehouse:
    return refresh.Warehouse.at(
        spark, warehouse_dir or make_scratch_path(spark, "warehouse")
    )
