"""Distribution of points across members: running totals, box plots, standings and concentration.

Exact statistics are computed from a histogram of the totals, so no single task processes all of a country's members.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from cohortlens.functions.numbers import (
    to_clamped_long,
    coalesce_zero,
    percentage,
    total,
    to_wide_decimal,
)
from cohortlens.operators.accounts import accounts
from cohortlens.operators.joins import lookup
from cohortlens.operators.ranking import count_above, value_counts
from cohortlens.settings import BY_COUNTRY, LAST_COMPLETE_YEAR, DEFAULT_SITE
from cohortlens.sources.scratch import materialize

CUMULATIVE_POINTS_COLUMN = "cumulative_points_eoy"

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

BOX_PLOT_STATS = ("q1", "median", "q3", "mean", "whisker_low", "whisker_high")


def build_member_year_roster(
    members: DataFrame,
    first_year: int | None = None,
    last_year: int = LAST_COMPLETE_YEAR,
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Return one row per member and year in range, from the sign-up year on. Drops members with no sign-up date."""
    roster_starts = accounts(
        members, *by, "name", _first_roster_year(first_year, last_year).alias("year")
    )
    return roster_starts.select(
        "link", explode(sequence("year", lit(last_year))).alias("year"), *by, "name"
    )


def member_running_points(
    members: DataFrame,
    activity: DataFrame,
    first_year: int | None = None,
    last_year: int = LAST_COMPLETE_YEAR,
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Return the rows of ``build_member_year_roster`` with each account's cumulative points at year end.

    Points earned before ``first_year`` or the sign-up are carried forward. As on the leaderboards, rows with a null
    name or year are excluded. An account in two communities has a separate total for the points recorded in each.
    """
    yearly_points = (
        activity.filter(col("name").isNotNull() & (col("year") <= last_year))
        .groupBy(*by, "link", "year")
        .agg(total("points").alias("points"))
    )
    start_year = _first_roster_year(first_year, last_year)
    member_struct = when(start_year.isNotNull(), struct(*by, "name"))
    roster_starts = accounts(
        members, *by, start_year.alias("year"), member_struct.alias("member")
    )
    # Each account has one event per year with points, plus one for its roster start. From the start on, each total
    # is forward-filled until the next event's year. A link with several member rows is partitioned by community.
    events = yearly_points.unionByName(
        roster_starts.withColumn("listed", lit(True)), allowMissingColumns=True
    )
    has_moved = count("listed").over(Window.partitionBy("link")) > 1
    events = events.withColumns({name: when(has_moved, col(name)) for name in by})
    account_keys = ["link", *by]
    year_window = Window.partitionBy(*account_keys).orderBy("year")
    cumulative_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = events.withColumns(
        {
            "member": last("member", ignorenulls=True).over(cumulative_window),
            CUMULATIVE_POINTS_COLUMN: coalesce_zero(
                total("points", within=account_keys, along="year")
            ),
            "until": lead("year", 1, last_year + 1).over(year_window) - 1,
        }
    )
    valid_intervals = intervals.filter(
        col("member").isNotNull() & (col("year") <= col("until"))
    )
    return valid_intervals.select(
        "link",
        explode(sequence("year", "until")).alias("year"),
        "member.*",
        CUMULATIVE_POINTS_COLUMN,
    )


def compute_box_plot_stats(
    running_points: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Compute exact box-plot statistics and the maximum of ``member_running_points`` for each year.

    Quartiles are interpolated. A whisker ends at the furthest value within its fence, never inside the box.
    """
    group_keys = [*by, "year"]
    value = col(CUMULATIVE_POINTS_COLUMN)
    frequency = col("frequency")
    quartiles = percentile(value, [0.25, 0.5, 0.75], frequency).over(
        Window.partitionBy(*group_keys)
    )
    histogram = value_counts(
        running_points, group_keys, CUMULATIVE_POINTS_COLUMN
    ).withColumn("_quartiles", quartiles)
    with_quartiles = histogram.withColumns(
        {name: col("_quartiles")[i] for i, name in enumerate(BOX_PLOT_STATS[:3])}
    )
    is_inlier = _outlier_side(value).isNull()
    stats = with_quartiles.groupBy(*group_keys, "q1", "median", "q3").agg(
        F.sum(frequency).alias("members"),
        coalesce_zero(F.sum(when(~is_inlier, frequency))).alias("outliers"),
        (
            F.sum(to_wide_decimal(value) * frequency).cast("double") / F.sum(frequency)
        ).alias("mean"),
        least(F.min(when(is_inlier, value)), "q1").alias("whisker_low"),
        greatest(F.max(when(is_inlier, value)), "q3").alias("whisker_high"),
        F.max(value).alias("max_points"),
    )
    return stats.select(
        *group_keys, "members", "outliers", *BOX_PLOT_STATS, "max_points"
    )


def points_outliers(
    running_points: DataFrame, boxes: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Return the rows of ``member_running_points`` outside Tukey's fences, with ``side`` set to high or low.

    ``boxes`` is the output of ``compute_box_plot_stats``. It is read twice, so materialize it first.
    """
    with_quartiles = lookup(
        running_points, boxes.select(*by, "year", "q1", "q3"), [*by, "year"], "inner"
    )
    flagged = with_quartiles.select(
        *running_points.columns,
        _outlier_side(col(CUMULATIVE_POINTS_COLUMN)).alias("side")
    )
    return flagged.filter(col("side").isNotNull())


def compare_yearly_max_to_cap(
    running_points: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    points_cap: int = DEFAULT_SITE.points_cap,
) -> DataFrame:
    """Return each year's highest running total, unclipped, alongside the site's points cap."""
    yearly_max = running_points.groupBy(*by, "year").agg(
        F.max(CUMULATIVE_POINTS_COLUMN).alias("max_points")
    )
    return yearly_max.withColumn("points_cap", lit(points_cap).cast("long"))


def compute_member_standings(running_points: DataFrame) -> DataFrame:
    """Compute each member's year-end country and site ranks, and the year-over-year gain in country rank.

    Ties share a rank, so ranks are computed per distinct total and then joined back.
    """
    running_points = materialize(
        running_points.select("link", "year", "country_id", CUMULATIVE_POINTS_COLUMN),
        "running-points",
    )
    ranks = (
        value_counts(running_points, ["year", "country_id"], CUMULATIVE_POINTS_COLUMN)
        .repartition("year")
        .withColumn(
            "country_rank",
            count_above(["year", "country_id"], CUMULATIVE_POINTS_COLUMN) + 1,
        )
        .withColumn("site_rank", count_above(["year"], CUMULATIVE_POINTS_COLUMN) + 1)
        .drop("frequency")
    )
    ranked = lookup(
        running_points,
        materialize(ranks, "ranks"),
        ["year", "country_id", CUMULATIVE_POINTS_COLUMN],
        "inner",
    )
    previous_rank = lag("country_rank").over(
        Window.partitionBy("link", "country_id").orderBy("year")
    )
    places_gained = (previous_rank - col("country_rank")).alias("places_gained")
    return ranked.select(
        *running_points.columns, "country_rank", "site_rank", places_gained
    )


def compute_points_concentration(
    activity: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Compute the top decile of accounts' share of each year's points, and the Gini coefficient."""
    group_keys = [*by, "year"]
    per_account = (
        activity.filter(col("year").isNotNull())
        .groupBy(*group_keys, "link")
        .agg(total("points").alias("points"))
    )
    histogram = value_counts(per_account, group_keys, "points").withColumns(
        {
            "accounts": F.sum("frequency").over(Window.partitionBy(*group_keys)),
            "above": count_above(group_keys, "points"),
        }
    )
    points, frequency, num_above, num_accounts = (
        col(name) for name in ("points", "frequency", "above", "accounts")
    )
    top_decile_count = greatest(
        least(ceil(num_accounts / 10) - num_above, frequency), lit(0)
    )
    # In the sum of pairwise differences, each total is added once per lower total and subtracted once per higher one.
    num_below = num_accounts - num_above - frequency
    pairwise_diff_sum = F.sum(
        to_wide_decimal(points) * frequency * (num_below - num_above)
    ).cast("double")
    total_points = F.sum(to_wide_decimal(points) * frequency)
    return histogram.groupBy(*group_keys, "accounts").agg(
        to_clamped_long(total_points).alias("points_gained"),
        percentage(
            F.sum(to_wide_decimal(points) * top_decile_count), total_points
        ).alias("top_decile_pct"),
        try_divide(pairwise_diff_sum, num_accounts * total_points.cast("double")).alias(
            "gini"
        ),
    )


def _first_roster_year(first_year: int | None, last_year: int) -> Column:
    """Return a member's first roster year; null if there is no sign-up date or the year is after ``last_year``."""
    signup_year = year("signup_date")
    start_year = (
        signup_year if first_year is None else greatest(signup_year, lit(first_year))
    )
    return when(signup_year.isNotNull() & (start_year <= last_year), start_year)


def _outlier_side(value: Column) -> Column:
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return when(value > col("q3") + fence_offset, "high").when(
        value < col("q1") - fence_offset, "low"
    )
