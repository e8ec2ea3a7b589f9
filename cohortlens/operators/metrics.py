"""Time series of sign-ups, points, exercises and problems: per-period metrics and their cumulative totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    rank,
    regr_intercept,
    regr_slope,
    when,
)

from cohortlens.functions.dates import to_epoch_months, month_start
from cohortlens.functions.names import quoted
from cohortlens.functions.numbers import percentage, total
from cohortlens.operators.accounts import (
    accounts,
    get_accounts_with_signup_year,
    solve_total_aggregates,
    tally,
    join_gender_to_totals,
)
from cohortlens.operators.timeline import (
    merge_aggregates,
    fill_gaps,
    fill_grid,
    add_running_totals,
    unpivot_metrics,
)
from cohortlens.schemas import (
    ACTIVITY_METRICS,
    PERIOD_METRICS,
    METRICS,
    PERIOD_TO_CUMULATIVE_METRIC,
    CUMULATIVE_METRICS,
)
from cohortlens.settings import AS_OF_YEAR, BY_COUNTRY


def signups_per_year(members: DataFrame, by: Sequence[str] = BY_COUNTRY) -> DataFrame:
    """Count accounts per sign-up year, omitting empty years and members without a sign-up date."""
    signups = get_accounts_with_signup_year(members, *by).groupBy(
        *by, col("signup_year").alias("year")
    )
    return signups.agg(count("*").alias("signups_per_year"))


def aggregate_activity_by_year(
    activity: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Aggregate points, exercises and problems for each year with activity. Zero-point solves are included."""
    return tally(
        activity.filter(col("year").isNotNull()), *by, "year", names=ACTIVITY_METRICS
    )


def aggregate_activity_by_gender(
    members: DataFrame,
    activity: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    segment: str = "gender",
) -> DataFrame:
    """Aggregate activity by year and gender. Non-members and members without a sign-up date are ``unknown``."""
    account_totals = tally(
        activity.filter(col("year").isNotNull()), *by, "link", "year"
    )
    return aggregate_activity_by_year(
        _join_dated_member_gender(account_totals, members, by, segment), [*by, segment]
    )


def build_signup_timeline(
    members: DataFrame, by: Sequence[str] = BY_COUNTRY, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return ``signups_per_year`` plus one zero-count row per community that extends its series to ``as_of_year``.

    If a community's first sign-up is after ``as_of_year``, its series starts in the year of that sign-up.
    """
    padding_year = greatest(F.year(F.min("signup_date")), lit(as_of_year))
    padding_rows = (
        members.groupBy(*by)
        .agg(padding_year.alias("year"), count("*").alias("members"))
        .filter(col("members") > 0)
        .select(*by, "year", lit(0).alias("signups_per_year"))
    )
    return signups_per_year(members, by).unionByName(padding_rows)


def build_period_metrics(
    signups: DataFrame, solves: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Merge ``build_signup_timeline`` output with yearly ``solves`` and fill gaps, for communities with members."""
    measures = [
        name
        for df in (signups, solves)
        for name in df.columns
        if name not in (*by, "year")
    ]
    has_members = count("signups_per_year").over(Window.partitionBy(*by)) > 0
    sparse_metrics = merge_aggregates(
        [signups, solves], by, ["year"], measures
    ).withColumn("_has_members", has_members)
    return fill_gaps(sparse_metrics.filter("_has_members"), by, "year", measures)


def add_cumulative_metrics(
    period_metrics: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Add a cumulative end-of-year total after each yearly metric column."""
    other_cols = [name for name in period_metrics.columns if name not in PERIOD_METRICS]
    return add_running_totals(
        period_metrics, by, "year", PERIOD_TO_CUMULATIVE_METRIC
    ).select(*other_cols, *METRICS)


def yearly_metrics(
    members: DataFrame,
    activity: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Compute all eight metrics per year, from a community's first sign-up or solve to at least ``as_of_year``.

    All dated activity is counted, including that of non-members. A community without members has no rows.
    """
    period_metrics = build_period_metrics(
        build_signup_timeline(members, by, as_of_year),
        aggregate_activity_by_year(activity, by),
        by,
    )
    return add_cumulative_metrics(period_metrics, by)


def find_first_years(
    members: DataFrame,
    activity: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Return each community's ``first_year`` in ``yearly_metrics``, with its member and activity row counts."""
    signups = members.select(
        *by, lit(True).alias("is_member"), F.year("signup_date").alias("signup_year")
    )
    combined = signups.unionByName(
        activity.select(*by, "year"), allowMissingColumns=True
    )
    community_stats = combined.groupBy(*by).agg(
        least(coalesce(F.min("signup_year"), lit(as_of_year)), F.min("year")).alias(
            "first_year"
        ),
        count("is_member").alias("member_rows"),
        count_if(col("is_member").isNull()).alias("activity_rows"),
    )
    return community_stats.filter(col("member_rows") > 0)


def build_period_metrics_by_gender(
    members: DataFrame,
    activity: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    segment: str = "gender",
) -> DataFrame:
    """Compute the four period metrics on a dense grid of each community's data years and genders.

    Only genders of members with a sign-up date are included. Solves of any other gender extend the year range but
    are not counted, so the genders may not sum to ``yearly_metrics``; ``quality.compute_gender_coverage_gap``
    reports the difference.
    """
    account_totals = tally(activity.filter("year IS NOT NULL"), *by, "link", "year")
    signups = get_accounts_with_signup_year(members, *by, segment).withColumn(
        "year", col("signup_year")
    )
    combined = signups.unionByName(
        _join_dated_member_gender(account_totals, members, by, segment),
        allowMissingColumns=True,
    )
    sparse_metrics = combined.groupBy(*by, "year", segment).agg(
        count("signup_year").alias("signups_per_year"),
        *solve_total_aggregates(combined, ACTIVITY_METRICS),
    )
    grid = fill_grid(
        sparse_metrics,
        by,
        "year",
        segment,
        PERIOD_METRICS,
        segments_where=col("signups_per_year") > 0,
    )
    return fill_gaps(grid, [*by, segment], "year", PERIOD_METRICS).select(
        *by, "year", segment, *PERIOD_METRICS
    )


def yearly_metrics_by_gender(
    members: DataFrame,
    activity: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    segment: str = "gender",
) -> DataFrame:
    """Return all eight metrics for ``build_period_metrics_by_gender`` in long format: year, gender, metric, value."""
    wide_metrics = add_cumulative_metrics(
        build_period_metrics_by_gender(members, activity, by, segment), [*by, segment]
    )
    return unpivot_metrics(wide_metrics, [*by, "year", segment], METRICS)


def metrics_by_gender_in(
    members: DataFrame,
    activity: DataFrame,
    year: int,
    metrics: Sequence[str] = CUMULATIVE_METRICS,
    by: Sequence[str] = BY_COUNTRY,
    segment: str = "gender",
) -> DataFrame:
    """Return ``yearly_metrics_by_gender`` rows for one ``year`` and the given ``metrics`` without building the series.

    Earlier years are collapsed into one bucket and later years into another. Each account therefore has at most
    three rows to shuffle and join, regardless of how long it has been active.
    """

    def clamp_year(year_col: str) -> Column:
        return least(greatest(year_col, lit(year - 1)), lit(year + 1)).alias("year")

    account_totals = tally(
        activity.filter(col("year").isNotNull()),
        *by,
        "link",
        clamp_year("year"),
        names=ACTIVITY_METRICS,
    )
    signups = get_accounts_with_signup_year(members, *by, segment)
    signups = signups.select(
        *by, segment, clamp_year("signup_year"), lit(1).alias("signups_per_year")
    )
    combined = signups.unionByName(
        _join_dated_member_gender(account_totals, members, by, segment),
        allowMissingColumns=True,
    )
    metric_exprs = {
        metric: f"if(year = {year:d}, {metric}, 0)" for metric in PERIOD_METRICS
    }
    metric_exprs |= {
        cumulative: f"if(year <= {year:d}, {metric}, 0)"
        for metric, cumulative in PERIOD_TO_CUMULATIVE_METRIC.items()
    }
    # Unpivoting requires at least one column, even if none of the requested metrics is recognized.
    selected_metrics = [metric for metric in METRICS if metric in metrics] or [
        METRICS[0]
    ]
    select_exprs = (
        f"coalesce({metric_exprs[metric]}, 0) AS {metric}"
        for metric in selected_metrics
    )
    segment_totals = (
        combined.selectExpr(
            *map(quoted, [*by, segment]),
            "year",
            "signups_per_year AS _signups",
            *select_exprs,
        )
        .groupBy(*by, segment)
        .agg(
            *map(
                expr,
                [
                    "min(year) AS _first",
                    "max(year) AS _last",
                    "count(_signups) AS _members",
                ],
            ),
            *(total(metric).alias(metric) for metric in selected_metrics),
        )
    )
    community_window = Window.partitionBy(*by)
    is_year_in_range = lit(year).between(
        F.min("_first").over(community_window), F.max("_last").over(community_window)
    )
    valid_segments = segment_totals.withColumn(
        "year", when(is_year_in_range & (col("_members") > 0), year)
    ).dropna(subset="year")
    return unpivot_metrics(
        valid_segments, [*by, "year", segment], selected_metrics
    ).filter(col("metric").isin(list(metrics)))


def compute_site_yearly_metrics(
    members: DataFrame, activity: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Compute site-wide ``yearly_metrics``, with active accounts and year-over-year growth in points."""
    account_totals = tally(activity.filter(col("year").isNotNull()), "link", "year")
    solves = account_totals.groupBy("year").agg(
        *solve_total_aggregates(account_totals, ACTIVITY_METRICS),
        count("*").alias("active_accounts"),
    )
    yearly = add_cumulative_metrics(
        build_period_metrics(
            build_signup_timeline(members, (), as_of_year), solves, ()
        ),
        (),
    )
    points = col("points_gained_per_year")
    previous_points = lag(points).over(Window.orderBy("year"))
    growth_pct = percentage(points - previous_points, previous_points).alias(
        "points_growth_pct"
    )
    return yearly.select("year", *METRICS, "active_accounts", growth_pct)


def monthly_metrics(
    members: DataFrame, activity: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Compute period metrics, active accounts and running totals for each month from a community's first to last."""
    dated_members = members.filter(col("signup_date").isNotNull())
    signups = (
        accounts(dated_members, *by, to_epoch_months(col("signup_date")).alias("month"))
        .groupBy(*by, "month")
        .agg(count("*").alias("signups"))
    )
    account_totals = tally(
        activity.filter(col("event_date").isNotNull()),
        *by,
        "link",
        to_epoch_months(col("event_date")).alias("month"),
    )
    solves = account_totals.groupBy(*by, "month").agg(
        *solve_total_aggregates(
            account_totals, ("points_gained", "exercises", "problems")
        ),
        count("*").alias("active_accounts"),
    )
    measures = ["signups", "points_gained", "exercises", "problems", "active_accounts"]
    cumulative_cols = {
        "signups": "cumulative_accounts",
        "points_gained": "cumulative_points",
    }
    monthly = fill_gaps(
        merge_aggregates([signups, solves], by, ["month"], measures),
        by,
        "month",
        measures,
    )
    return add_running_totals(monthly, by, "month", cumulative_cols).select(
        *by,
        month_start(col("month")).alias("month_start"),
        *measures,
        *cumulative_cols.values(),
    )


def rank_countries(activity: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank countries by points per year, with their share of the site total and their previous year's rank."""
    country_totals = (
        activity.filter(col("year").isNotNull())
        .groupBy("year", "country_id")
        .agg(
            total("points").alias("points_gained"),
            count_distinct("link").alias("active_accounts"),
        )
    )
    year_window = Window.partitionBy("year")
    ranked = country_totals.withColumns(
        {
            "share_pct": percentage(
                col("points_gained"), total("points_gained", within=["year"])
            ),
            "rank": rank().over(year_window.orderBy(desc("points_gained"))),
        }
    )
    previous_year_window = (
        Window.partitionBy("country_id").orderBy("year").rangeBetween(-1, -1)
    )
    metric_cols = ["points_gained", "active_accounts", "share_pct", "rank"]
    return ranked.join(countries, "country_id", "left").select(
        "year",
        "country_id",
        "country_name",
        *metric_cols,
        F.max("rank").over(previous_year_window).alias("previous_rank"),
    )


def forecast_yearly_metrics(
    yearly: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    target_year: int = AS_OF_YEAR,
    min_years: int = 3,
) -> DataFrame:
    """Forecast each period metric of ``yearly_metrics`` for ``target_year`` using least-squares linear regression.

    Only earlier years are fitted, and a community needs at least ``min_years`` of them. Forecasts are floored at 0.
    """
    long_metrics = unpivot_metrics(yearly, [*by, "year"], PERIOD_METRICS)
    year_offset = when(col("year") < target_year, col("year") - target_year)
    forecasts = long_metrics.groupBy(*by, "metric").agg(
        count(year_offset).cast("int").alias("years_used"),
        regr_slope("value", year_offset).alias("slope"),
        greatest(regr_intercept("value", year_offset), lit(0.0)).alias("forecast"),
        F.max(when(col("year") == target_year, col("value"))).alias("actual_so_far"),
    )
    return forecasts.filter(col("years_used") >= min_years)


def _join_dated_member_gender(
    account_totals: DataFrame, members: DataFrame, by: Sequence[str], segment: str
) -> DataFrame:
    """Join gender to account totals, masking it for members without a sign-up date.

    Their rows are kept, because otherwise their solves would match the same link's row in another community.
    """
    masked_members = members.withColumn(
        segment, when(col("signup_date").isNotNull(), col(segment))
    )
    return join_gender_to_totals(account_totals, masked_members, segment, by)
