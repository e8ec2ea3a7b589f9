"""Refresh a saved snapshot from a new crawl, country by country.

A country whose directory was fetched is fully rebuilt. All others keep their previous report and report year,
so a failed crawl never deletes a report. The snapshot is replaced in one commit, and the refresh is idempotent.
An account that moved from a kept country to a rebuilt one appears in both, as of each country's own crawl.
"""

import logging
import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    when,
)

from cohortlens.functions.numbers import coalesce_zero, total
from cohortlens.operators.joins import lookup
from cohortlens.plans.extraction import extract, require_fetched
from cohortlens.plans.lazy_tables import LazyTables, Tables
from cohortlens.plans.report import (
    OUTPUT_SUBDIR,
    Report,
    build_report,
    load_report_from_snapshot,
)
from cohortlens.settings import AS_OF_YEAR, DEFAULT_SITE, Site, resolve_year
from cohortlens.sources.scratch import materialize
from cohortlens.sources.snapshot import load_snapshot, save_snapshot
from cohortlens.sources.stored_table import publish_tables

log = logging.getLogger(__name__)

REBUILT = "rebuilt"
REFUSED = "refused"
KEPT = "kept"


@dataclass(frozen=True)
class SnapshotRefreshResult:
    """The refreshed snapshot's ``report``, each ``requested`` country's outcome, and the ``delivered`` output tables."""

    report: Report
    requested: DataFrame
    delivered: Tables

    def summary(self) -> DataFrame:
        """Return the refresh outcome and current snapshot statistics for each requested or stored country."""
        tables, year = self.report.data, col("year")
        as_of_year = coalesce("as_of_year", lit(AS_OF_YEAR))
        row_counts = (
            tables[name].groupBy("country_id").agg(count("*").alias(column))
            for name, column in (
                ("members", "member_rows"),
                ("activity", "activity_rows"),
            )
        )
        metrics_by_country = tables["yearly_metrics"].groupBy("country_id")
        metric_stats = metrics_by_country.agg(
            total("points_gained_per_year").alias("points_total"),
            collect_list(year).alias("years"),
        )
        summary_df = self.requested
        for stats_df in (tables["scalars"], metric_stats, *row_counts):
            summary_df = summary_df.join(stats_df, "country_id", "full")
        is_rebuilt = col("outcome") == REBUILT
        return summary_df.select(
            "country_id",
            coalesce("outcome", lit(KEPT)).alias("outcome"),
            as_of_year.alias("as_of_year"),
            *(
                coalesce_zero(name).alias(name)
                for name in ("member_rows", "activity_rows", "points_total")
            ),
            array_min("years").alias("first_year"),
            array_max("years").alias("last_year"),
            array_max(
                F.filter("years", lambda stored_year: stored_year < as_of_year)
            ).alias("charted_through"),
            *(
                when(is_rebuilt, col(name)).alias(name)
                for name in ("country_count", "num_pages")
            ),
        )


def refresh_snapshot(
    fetches: DataFrame,
    snapshot_dir: str,
    countries: DataFrame | int,
    site: Site = DEFAULT_SITE,
    as_of_year: int | None = None,
) -> SnapshotRefreshResult:
    """Refresh ``countries`` (a DataFrame or a single country ID) as of the given year, defaulting to the current one.

    Unavailable countries are logged and skipped; a single ID raises ``CountryUnavailable`` instead, before any write.
    Podiums and chart data are then rebuilt from the snapshot alone and published alongside it with the moved accounts.
    """
    spark = fetches.sparkSession
    saved_tables = load_snapshot(spark, snapshot_dir)
    single_country_id = countries if isinstance(countries, int) else None
    require_fetched(fetches, single_country_id, site)
    countries_df = (
        countries
        if single_country_id is None
        else spark.createDataFrame([(single_country_id,)], "country_id long")
    )
    extraction = extract(fetches, single_country_id, site)
    outcome = (
        when(col("num_pages").isNull(), REFUSED).otherwise(REBUILT).alias("outcome")
    )
    requested = (
        countries_df.select("country_id")
        .distinct()
        .join(extraction.sizes, "country_id", "left")
    )
    requested = materialize(requested.select("country_id", outcome), "outcomes")
    for country_id, _ in requested.filter(col("outcome") == REFUSED).toLocalIterator():
        log.warning(
            "Country %s keeps its earlier report: its first directory page was not fetched",
            country_id,
        )

    rebuilt_countries = requested.filter(col("outcome") == REBUILT).select("country_id")
    extraction = extraction.of_countries(rebuilt_countries)
    new_tables = build_report(
        *extraction.stored_tables(), extraction.sizes, site, resolve_year(as_of_year)
    ).data

    def build_refreshed_table(name: str) -> DataFrame:
        return new_tables[name].unionByName(
            lookup(saved_tables[name], rebuilt_countries, ["country_id"], "left_anti")
        )

    save_snapshot(
        spark,
        LazyTables(
            **{name: partial(build_refreshed_table, name) for name in saved_tables}
        ),
        snapshot_dir,
    )
    report = load_report_from_snapshot(spark, snapshot_dir, site)
    outputs = report.deliveries() | LazyTables(
        moved_accounts=lambda: report.moved_accounts
    )
    return SnapshotRefreshResult(
        report,
        requested,
        publish_tables(spark, outputs, posixpath.join(snapshot_dir, OUTPUT_SUBDIR)),
    )
