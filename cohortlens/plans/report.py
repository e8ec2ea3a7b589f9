"""Build the yearly report from stored pages or a saved snapshot. A single report can cover all countries."""

import posixpath
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cohortlens.operators import distribution, leaderboards, metrics, series
from cohortlens.operators.accounts import (
    account_years,
    filter_members_for_country,
    moved_accounts,
    filter_activity_for_country,
)
from cohortlens.operators.timeline import Year, filter_year_range
from cohortlens.plans.extraction import (
    extract,
    report_failed_countries,
    require_fetched,
)
from cohortlens.plans.lazy_tables import LazyTables, Tables
from cohortlens.schemas import (
    ACTIVITY_SCHEMA,
    PERIOD_METRICS,
    MEMBERS_SCHEMA,
    CUMULATIVE_METRICS,
)
from cohortlens.session import run_concurrently
from cohortlens.settings import (
    AS_OF_YEAR,
    FEMALE,
    LAST_COMPLETE_YEAR,
    MALE,
    DEFAULT_SITE,
    Site,
    resolve_year,
)
from cohortlens.sources.scratch import materialize
from cohortlens.sources.snapshot import load_snapshot, write_snapshot_tables
from cohortlens.sources.stored_table import publish_tables
from cohortlens.sources.versions import new_version

# Subdirectory, next to a snapshot's versions, that holds the latest podiums and chart data derived from it.
OUTPUT_SUBDIR = "delivered"


class Report:
    """A report's base tables and the outputs lazily derived from them.

    ``data`` holds the snapshot tables: ``members``, ``activity``, ``yearly_metrics``,
    ``yearly_metrics_by_gender``, ``top_member``, ``top_member_by_gender`` and ``scalars``. They are not
    recomputed. Charts end at ``last_year`` if given, otherwise the year before each country's ``as_of_year``
    in ``scalars``. Pass ``steps`` to reuse the materialized intermediate tables of another report built on
    the same members and activity.
    """

    def __init__(
        self,
        data: Tables,
        last_year: int | None = None,
        site: Site = DEFAULT_SITE,
        steps: Tables | None = None,
    ):
        self.data = data
        self.last_year = last_year
        self.site = site
        self.steps = LazyTables(
            tally=lambda: _materialize_account_years(data["activity"]),
            best_by_gender=lambda: materialize(
                self._per_crawl(leaderboards.top_n_by_gender), "best-by-gender"
            ),
            running_points=lambda: materialize(
                self._running_points(), "running-points"
            ),
            boxes=lambda: materialize(
                distribution.compute_box_plot_stats(self.steps["running_points"]),
                "box-plots",
            ),
        ) | (steps or {})

    @cached_property
    def podiums(self) -> LazyTables:
        """The published ``podium`` and ``podium_by_gender`` tables, plus the latter pivoted as ``podium_side_by_side``."""
        return LazyTables(
            podium=lambda: leaderboards.podium(leaderboards.top_n(self.steps["tally"])),
            podium_by_gender=lambda: leaderboards.podium_by_gender(
                self.steps["best_by_gender"]
            ),
            podium_side_by_side=lambda: leaderboards.podium_side_by_side(
                self.podiums["podium_by_gender"]
            ),
        )

    @cached_property
    def charts(self) -> DataFrame:
        """Data for the 15 published charts, as a single long-format table."""
        return series.build_chart_data(
            self.data["yearly_metrics"],
            self.data["yearly_metrics_by_gender"],
            leaderboards.podium_points(
                last_year=self._chart_end, ranked=self.steps["best_by_gender"]
            ),
            self.steps["boxes"],
            self._chart_end,
            points_cap=self.site.points_cap,
        )

    @cached_property
    def points_outliers(self) -> DataFrame:
        """Members shown as outliers in the box plot."""
        return distribution.points_outliers(
            self.steps["running_points"], self.steps["boxes"]
        )

    @property
    def chart_tables(self) -> LazyTables:
        """The tables needed to render the 15 charts, keyed by name."""
        return LazyTables(
            charts=lambda: self.charts, points_outliers=lambda: self.points_outliers
        )

    @cached_property
    def overview_charts(self) -> LazyTables:
        """Data for the four overview charts: cumulative metrics, period metrics, and cumulative metrics and points by gender."""

        def make_chart_builder(
            build_series: Callable[..., DataFrame],
            table_name: str,
            metric_names: tuple[str, ...],
        ) -> Callable[[], DataFrame]:
            return lambda: build_series(
                self.data[table_name], metric_names, last_year=self._chart_end
            )

        return LazyTables(
            stocks=make_chart_builder(
                series.metric_series, "yearly_metrics", CUMULATIVE_METRICS
            ),
            flows=make_chart_builder(
                series.metric_series, "yearly_metrics", PERIOD_METRICS
            ),
            stocks_by_gender=make_chart_builder(
                series.gender_series, "yearly_metrics_by_gender", CUMULATIVE_METRICS
            ),
            points_by_gender=make_chart_builder(
                series.year_gender_grid,
                "yearly_metrics_by_gender",
                ("points_gained_per_year",),
            ),
        )

    @cached_property
    def moved_accounts(self) -> DataFrame:
        """Accounts that appear under more than one country in the report."""
        return moved_accounts(self.data["members"], self.steps["tally"])

    @cached_property
    def at_a_glance(self) -> DataFrame:
        """Summary per country and year: metrics, podium, top members and directory size."""
        join_keys = ["country_id", "year"]
        top_points_df = self.data["top_member"].select(
            *join_keys, col("points_gained").alias("top_points")
        )
        top_name_aggs = (
            F.max(when(col("gender") == gender, col("name"))).alias(f"top_{gender}")
            for gender in (MALE, FEMALE)
        )
        return (
            self.data["yearly_metrics"]
            .join(self.podiums["podium"], join_keys, "left")
            .join(top_points_df, join_keys, "left")
            .join(
                self.data["top_member_by_gender"]
                .groupBy(*join_keys)
                .agg(*top_name_aggs),
                join_keys,
                "left",
            )
            .join(
                self.data["scalars"].drop("first_year", "as_of_year"),
                "country_id",
                "left",
            )
        )

    def deliveries(self, country_id: int | None = None) -> LazyTables:
        """Return the ``podiums`` and ``chart_tables`` for one country or for all countries.

        A single country gets the same rows as in a full run, but only the accounts relevant to it are shuffled
        and materialized.
        """
        if country_id is None:
            return self.podiums | self.chart_tables
        members_df = self.data["members"]
        country_filter = _is_in_countries([country_id])
        steps = LazyTables(
            tally=lambda: _materialize_account_years(
                filter_activity_for_country(
                    country_id, members_df, self.data["activity"]
                )
            )
        )
        filtered_data = LazyTables(
            members=lambda: filter_members_for_country(
                country_id, members_df, steps["tally"]
            )
        )
        output_tables = Report(
            LazyTables() | self.data | filtered_data, self.last_year, self.site, steps
        ).deliveries()
        return output_tables.each(lambda df: df.filter(country_filter))

    @cached_property
    def _editions(self) -> dict[int, tuple[int, bool]]:
        """Mapping of each country to its last charted year and whether it was extracted from its own directory pages."""
        scalars_df = self.data["scalars"]
        is_crawled = (
            col("num_pages").isNotNull()
            if "num_pages" in scalars_df.columns
            else lit(False)
        )
        rows = scalars_df.select(
            "country_id", coalesce("as_of_year", lit(AS_OF_YEAR)) - 1, is_crawled
        ).collect()
        return {
            country_id: (self.last_year or year, from_pages)
            for country_id, year, from_pages in rows
        }

    @cached_property
    def _last_years(self) -> list[int]:
        """The distinct chart end years, sorted. Each snapshot refresh that skips a country can add one."""
        if self.last_year is not None:
            return [self.last_year]
        return sorted({year for year, _ in self._editions.values()}) or [
            LAST_COMPLETE_YEAR
        ]

    @cached_property
    def _chart_end(self) -> Year:
        *earlier_years, end_year = self._last_years
        for year in earlier_years:
            country_ids = [
                country_id
                for country_id, (country_end_year, _) in self._editions.items()
                if country_end_year == year
            ]
            end_year = when(_is_in_countries(country_ids), year).otherwise(end_year)
        return end_year

    def _running_points(self) -> DataFrame:
        compute_running_points = partial(
            distribution.member_running_points, last_year=self._last_years[-1]
        )
        return filter_year_range(
            self._per_crawl(compute_running_points), last_year=self._chart_end
        )

    def _per_crawl(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` separately to the countries extracted from pages and to the rest, then union the results.

        ``transform`` receives the members and the account-year aggregates. The split ensures that activity from
        a country skipped by a snapshot refresh is never joined to the members of a rebuilt country.
        """
        input_dfs = self.data["members"], self.steps["tally"]
        if not (
            extracted_ids := [
                country_id
                for country_id, (_, from_pages) in self._editions.items()
                if from_pages
            ]
        ):
            return transform(*input_dfs)
        predicates = _is_in_countries(extracted_ids), ~_is_in_countries(extracted_ids)
        return DataFrame.unionByName(
            *(
                transform(*(df.filter(predicate) for df in input_dfs))
                for predicate in predicates
            )
        )


def build_report(
    members_df: DataFrame,
    activity_df: DataFrame,
    directory_sizes_df: DataFrame | None = None,
    site: Site = DEFAULT_SITE,
    as_of_year: int = AS_OF_YEAR,
) -> Report:
    """Build a report from typed members and activity tables.

    If given, ``directory_sizes_df`` (from ``directory_size``) adds ``country_count`` and ``num_pages`` to the
    scalars. Activity is scanned once and aggregated by account and year; all derived tables reuse that aggregate.
    """

    def build_scalars() -> DataFrame:
        scalars_df = metrics.find_first_years(
            members_df, steps["tally"], as_of_year=as_of_year
        ).select("country_id", "first_year")
        if directory_sizes_df is not None:
            scalars_df = scalars_df.join(
                directory_sizes_df.select("country_id", "country_count", "num_pages"),
                "country_id",
                "full",
            )
        return scalars_df.withColumn("as_of_year", lit(as_of_year))

    steps = LazyTables(
        tally=lambda: _materialize_account_years(activity_df),
        best_by_gender=lambda: materialize(
            leaderboards.top_n_by_gender(members_df, steps["tally"]), "best-by-gender"
        ),
    )
    data = LazyTables(
        activity=lambda: activity_df.select(*ACTIVITY_SCHEMA.names),
        members=lambda: members_df.select(*MEMBERS_SCHEMA.names).distinct(),
        yearly_metrics=lambda: metrics.yearly_metrics(
            members_df, steps["tally"], as_of_year=as_of_year
        ),
        yearly_metrics_by_gender=lambda: metrics.yearly_metrics_by_gender(
            members_df, steps["tally"]
        ),
        top_member=lambda: leaderboards.top_member(steps["tally"]),
        top_member_by_gender=lambda: steps["best_by_gender"]
        .filter(col("rank") == 1)
        .drop("rank"),
        scalars=build_scalars,
    )
    return Report(data, as_of_year - 1, site, steps)


def build_report_from_pages(
    fetches_df: DataFrame,
    snapshot_dir: str | None = None,
    country_id: int | None = None,
    site: Site = DEFAULT_SITE,
    as_of_year: int | None = None,
) -> Report:
    """Build the report for one country or all countries from stored pages, as of the given or current year.

    If ``snapshot_dir`` is given, the report data is saved there as a new version, and the podiums and overview
    charts are published alongside it. Countries whose first directory page failed to fetch are logged. If the
    requested country has no first page, ``CountryUnavailable`` is raised before anything is written.
    """
    spark = fetches_df.sparkSession
    as_of_year = resolve_year(as_of_year)
    require_fetched(fetches_df, country_id, site)
    jobs = (
        partial(job, fetches_df, country_id, site)
        for job in (extract, report_failed_countries)
    )
    extraction, _ = run_concurrently(spark, jobs)
    if snapshot_dir is None:
        return build_report(
            *extraction.stored_tables(), extraction.sizes, site, as_of_year
        )
    with new_version(spark, snapshot_dir) as version_dir:
        extracted_tables = write_snapshot_tables(
            spark, extraction.tables(), version_dir
        )
        new_report = build_report(
            extracted_tables["members"],
            extracted_tables["activity"],
            extraction.sizes,
            site,
            as_of_year,
        )
        derived_tables = write_snapshot_tables(
            spark, new_report.data.without(*extracted_tables), version_dir
        )
    saved_report = Report(
        extracted_tables | derived_tables, new_report.last_year, site, new_report.steps
    )
    publish_tables(
        spark,
        saved_report.podiums | saved_report.overview_charts,
        posixpath.join(snapshot_dir, OUTPUT_SUBDIR),
    )
    return saved_report


def load_report_from_snapshot(
    spark: SparkSession,
    snapshot_dir: str,
    site: Site = DEFAULT_SITE,
    as_of_year: int | None = None,
) -> Report:
    """Load a report from a saved snapshot without recomputing its tables. ``as_of_year`` overrides the stored years."""
    return Report(
        load_snapshot(spark, snapshot_dir),
        None if as_of_year is None else as_of_year - 1,
        site,
    )


def publish_overview(report: Report, overview_dir: str) -> DataFrame:
    """Write the overview charts and the podium by gender, then read them back as a single long-format table."""
    tables = report.overview_charts | report.podiums.without(
        "podium", "podium_side_by_side"
    )
    return series.overview(
        **publish_tables(report.data["members"].sparkSession, tables, overview_dir)
    )


def _materialize_account_years(activity_df: DataFrame) -> DataFrame:
    return materialize(account_years(activity_df), "account-years")


def _is_in_countries(country_ids: list[int]) -> Column:
    return col("country_id").isin(country_ids)
