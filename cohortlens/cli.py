"""Build, export and refresh reports on the members and activity of a learning community."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import export, intake, readback, renewal, report
from cohortlens.plans.extraction import CountryUnavailable
from cohortlens.plans.refresh import Warehouse
from cohortlens.queries.catalog import discover_queries
from cohortlens.schemas import STORED_PAGES_SCHEMA
from cohortlens.session import build_session
from cohortlens.settings import DEFAULT_SITE, Site, resolve_year
from cohortlens.sources.csv_report import read_member_lines
from cohortlens.sources.page_files import read_page_files
from cohortlens.sources.snapshot import load_snapshot
from cohortlens.sources.tables import (
    read_members_and_activity,
    read_table,
    read_tables,
    stream_table,
)
from cohortlens.sources.versions import list_superseded_dirs
from cohortlens.streaming import ingest, live_metrics
from cohortlens.streaming.runner import LiveTable, StreamJob

MAX_DISPLAY_ROWS = 100

# Maps each streaming job to its source table.
STREAM_SOURCE_TABLES = {
    "page_ingest": "stored_pages",
    "crawl_health": "stored_pages",
    "activity_ingest": "raw_activity",
    "yearly_metrics": "activity",
    "gender_flows": "activity",
    "leaderboard": "activity",
    "member_totals": "activity",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, CountryUnavailable) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_report(args: argparse.Namespace) -> None:
    """Build the report from stored pages, save its snapshot, podiums and overview charts, and show its countries."""
    built_report = report.build_report_from_pages(
        _read_stored_pages(args),
        args.snapshot_dir,
        args.country,
        _build_site(args),
        args.as_of_year,
    )
    _show_rows(built_report.data["scalars"].orderBy("country_id"))


def _run_overview(args: argparse.Namespace) -> None:
    """Write the data of the four overview charts and the podium by gender, straight from stored pages."""
    built_report = report.build_report_from_pages(
        _read_stored_pages(args), None, args.country, _build_site(args), args.as_of_year
    )
    _show_rows(
        report.publish_overview(built_report, args.overview_dir).orderBy(
            "country_id", "section", "year", "series"
        )
    )


def _run_renew(args: argparse.Namespace) -> None:
    """Renew a snapshot from a new crawl. Countries that were not fetched keep their earlier report."""
    spark = _get_spark(args)
    pages_df = read_table(spark, args.data_dir, "stored_pages")
    countries = (
        read_table(spark, args.data_dir, "countries")
        if args.country is None
        else args.country
    )
    refresh_result = renewal.refresh_snapshot(
        pages_df, args.snapshot_dir, countries, _build_site(args), args.as_of_year
    )
    _show_rows(refresh_result.summary().orderBy("country_id"))


def _run_export(args: argparse.Namespace) -> None:
    """Write CSV tables and chart data from a snapshot, or with --build straight from stored pages."""
    options = (
        args.export_dir,
        args.country,
        _build_site(args),
        args.as_of_year,
        not args.no_charts,
    )
    if args.build:
        print(export.export_from_pages(_read_stored_pages(args), *options))
    else:
        print(export.export_from_snapshot(_get_spark(args), args.source, *options))


def _run_restore(args: argparse.Namespace) -> None:
    """Rebuild a snapshot from the CSV files of an export, and show its countries."""
    restored_report = readback.restore_snapshot(
        _get_spark(args),
        args.export_dir,
        args.snapshot_dir,
        _build_site(args),
        args.as_of_year,
    )
    _show_rows(restored_report.data["scalars"].orderBy("country_id"))


def _run_drift(args: argparse.Namespace) -> None:
    """Show the tables and countries in which the CSV files of an export differ from a snapshot."""
    saved_report = report.load_report_from_snapshot(_get_spark(args), args.snapshot_dir)
    drift_df = readback.export_drift(saved_report, args.export_dir, args.country)
    _show_rows(
        drift_df.filter("added > 0 OR withdrawn > 0").orderBy(
            "country_id", "table_name"
        )
    )


def _run_refresh(args: argparse.Namespace) -> None:
    """Apply a re-crawl to the stored members, activity and yearly metrics, and show the restated years."""
    spark = _get_spark(args)
    warehouse = Warehouse.at(spark, args.warehouse_dir)
    if args.seed:
        warehouse.seed(
            *read_members_and_activity(spark, args.seed), _resolve_year(args)
        )
    recrawl_dfs = read_tables(spark, args.data_dir, "raw_profiles", "raw_activity")
    yearly_changes_df = warehouse.refresh(
        *recrawl_dfs, _build_site(args), _resolve_year(args)
    )
    _show_rows(
        yearly_changes_df.filter(yearly_changes_df["action"] != "unchanged").orderBy(
            "country_id", "year"
        )
    )


def _run_import_members(args: argparse.Namespace) -> None:
    """Load the members CSV of an earlier report into a typed table, and show the quarantined lines."""
    lines_df = read_member_lines(
        _get_spark(args), args.source, args.country, args.report_date
    )
    _, quarantine_df = intake.import_member_exports(lines_df, args.import_dir)
    _show_rows(quarantine_df.orderBy("line_id"))


def _run_validate(args: argparse.Namespace) -> None:
    """Validate a snapshot's members and activity, write the invalid rows and show their counts."""
    snapshot = load_snapshot(_get_spark(args), args.snapshot_dir)
    options = (args.findings_dir, _build_site(args), _resolve_year(args))
    _show_rows(
        intake.validate_snapshot(
            snapshot["members"], snapshot["activity"], *options
        ).orderBy("country_id", "rule")
    )


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files of an input table, resuming from its last checkpoint."""
    _show_rows(_start_stream(args).result())


def _run_query(args: argparse.Namespace) -> None:
    """Run a predefined query, and show its first rows or write all of them as Parquet."""
    result_df = discover_queries()[args.name](_get_spark(args), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_rows(result_df)


def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _list_superseded_versions(args: argparse.Namespace) -> None:
    """List the old versions in an output folder that are no longer read."""
    for version_dir in list_superseded_dirs(_get_spark(args), args.folder):
        print(version_dir)


def _start_stream(args: argparse.Namespace) -> LiveTable:
    spark = _get_spark(args)
    job = StreamJob(args.job_dir, args.interval)
    stream_df = stream_table(spark, args.data_dir, STREAM_SOURCE_TABLES[args.name])

    def read_members() -> DataFrame:
        return read_table(spark, args.data_dir, "members")

    job_launchers = {
        "page_ingest": lambda: ingest.ingest_pages(stream_df, job, _build_site(args)),
        "crawl_health": lambda: ingest.monitor_crawl_health(stream_df, job),
        "activity_ingest": lambda: ingest.ingest_activity(stream_df, job),
        "yearly_metrics": lambda: live_metrics.yearly_metrics(
            read_members(), stream_df, job, _resolve_year(args)
        ),
        "gender_flows": lambda: live_metrics.gender_flows(
            read_members(), stream_df, job
        ),
        "leaderboard": lambda: live_metrics.leaderboard(stream_df, job),
        "member_totals": lambda: live_metrics.member_totals(
            stream_df, job, args.points_cap
        ),
    }
    return job_launchers[args.name]()


def _get_spark(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _build_site(args: argparse.Namespace) -> Site:
    return Site(args.site_name, args.base_url, args.accounts_per_page, args.points_cap)


def _resolve_year(args: argparse.Namespace) -> int:
    return resolve_year(args.as_of_year)


def _read_stored_pages(args: argparse.Namespace) -> DataFrame:
    if args.html_files:
        return read_page_files(_get_spark(args), args.source)
    return _get_spark(args).read.schema(STORED_PAGES_SCHEMA).parquet(args.source)


def _show_rows(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    site_parser = argparse.ArgumentParser(add_help=False)
    site_parser.add_argument(
        "--site-name",
        default=DEFAULT_SITE.name,
        help="the site's name in the sign-up sentence",
    )
    site_parser.add_argument(
        "--base-url",
        default=DEFAULT_SITE.base_url,
        help="the site's address, without a final slash",
    )
    site_parser.add_argument(
        "--accounts-per-page",
        type=int,
        default=DEFAULT_SITE.accounts_per_page,
        help="on a directory page",
    )
    site_parser.add_argument(
        "--points-cap",
        type=int,
        default=DEFAULT_SITE.points_cap,
        help="the most points that the site awards",
    )
    site_parser.add_argument(
        "--as-of-year",
        type=int,
        help="the unfinished year (default: now, or an exported snapshot's)",
    )

    pages_parser = argparse.ArgumentParser(add_help=False)
    pages_parser.add_argument(
        "--country", type=int, help="the id of one country (default: all)"
    )
    pages_parser.add_argument(
        "--html-files",
        action="store_true",
        help="pages are saved files, not a Parquet table",
    )

    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[*] (default: as submitted)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command("report", _run_report, pages_parser, site_parser)
    subparser.add_argument("source", help="the stored pages")
    subparser.add_argument("snapshot_dir", help="where the snapshot is saved")

    subparser = add_command("overview", _run_overview, pages_parser, site_parser)
    subparser.add_argument("source", help="the stored pages")
    subparser.add_argument("overview_dir", help="where the five tables are written")

    subparser = add_command("renew", _run_renew, site_parser)
    subparser.add_argument(
        "data_dir", help="a folder with the stored_pages and countries tables"
    )
    subparser.add_argument("snapshot_dir", help="the snapshot to renew")
    subparser.add_argument(
        "--country",
        type=int,
        help="the id of one country (default: all in the countries table)",
    )

    subparser = add_command("export", _run_export, pages_parser, site_parser)
    subparser.add_argument(
        "source", help="a snapshot folder, or with --build the stored pages"
    )
    subparser.add_argument("export_dir", help="where the files are written")
    subparser.add_argument(
        "--build",
        action="store_true",
        help="extract from pages instead of loading a snapshot",
    )
    subparser.add_argument(
        "--no-charts", action="store_true", help="write the CSV tables only"
    )

    subparser = add_command("restore", _run_restore, site_parser)
    subparser.add_argument("export_dir", help="the folder of an export")
    subparser.add_argument("snapshot_dir", help="where the snapshot is saved")

    subparser = add_command("drift", _run_drift)
    subparser.add_argument("snapshot_dir", help="a snapshot folder")
    subparser.add_argument("export_dir", help="the folder of an export")
    subparser.add_argument(
        "--country", type=int, help="the id of one country (default: all)"
    )

    subparser = add_command("refresh", _run_refresh, site_parser)
    subparser.add_argument(
        "data_dir", help="a folder with the raw_profiles and raw_activity tables"
    )
    subparser.add_argument("warehouse_dir", help="where the stored tables are kept")
    subparser.add_argument(
        "--seed",
        metavar="DATA_DIR",
        help="start missing tables from this members and activity",
    )

    subparser = add_command("import-members", _run_import_members)
    subparser.add_argument("source", help="a CSV file, or a folder of them")
    subparser.add_argument(
        "import_dir", help="where the accepted and quarantine tables are written"
    )
    subparser.add_argument(
        "--country", type=int, required=True, help="the id of the report's country"
    )
    subparser.add_argument(
        "--report-date", type=date.fromisoformat, required=True, help="as YYYY-MM-DD"
    )

    subparser = add_command("validate", _run_validate, site_parser)
    subparser.add_argument("snapshot_dir", help="a snapshot folder")
    subparser.add_argument("findings_dir", help="where the offending rows are written")

    subparser = add_command("stream", _run_stream, site_parser)
    subparser.add_argument("name", choices=STREAM_SOURCE_TABLES)
    subparser.add_argument("data_dir", help="a folder of input tables")
    subparser.add_argument(
        "job_dir", help="where the job keeps its checkpoint and tables"
    )
    subparser.add_argument(
        "--interval",
        help='keep running, such as "1 minute" (default: catch up and end)',
    )

    subparser = add_command("query", _run_query)
    subparser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the list command",
    )
    subparser.add_argument("data_dir", help="a folder of input tables")
    subparser.add_argument("--output", help="a folder that does not exist yet")

    add_command("list", _list_queries)
    add_command("superseded", _list_superseded_versions).add_argument(
        "folder", help="a snapshot or stored table"
    )
    return parser
