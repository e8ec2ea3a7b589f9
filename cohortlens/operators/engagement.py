"""Member engagement metrics: retention, rolling activity windows, streaks and sessions.

Each operator first aggregates activity to one row per account and year, day or half hour. The size of a window
partition is then bounded by the number of calendar periods, however active the account is.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from cohortlens.functions.dates import activity_time, to_epoch_minutes
from cohortlens.functions.numbers import coalesce_zero, total
from cohortlens.operators.accounts import (
    get_accounts_with_signup_year,
    aggregate_solves_by_member,
)
from cohortlens.operators.cleaning import SOLVE_DEDUP_KEY, add_typed_activity_columns
from cohortlens.operators.timeline import fill_gaps, add_running_totals
from cohortlens.settings import BY_COUNTRY, LAST_COMPLETE_YEAR

ACTIVITY_WINDOWS = (1, 7, 28)
MILESTONES = (1, 100, 1000, 5000)
SESSION_GAP_MINUTES = 30


def cohort_retention(
    members: DataFrame,
    activity: DataFrame,
    last_year: int = LAST_COMPLETE_YEAR,
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Compute the share of each sign-up cohort's accounts with at least one solve, for each year from sign-up on."""
    cohort_keys = [*by, "cohort_year"]
    cohort_members = (
        get_accounts_with_signup_year(members, *by)
        .withColumnRenamed("signup_year", "cohort_year")
        .filter(col("cohort_year") <= last_year)
    )
    cohort_years = (
        cohort_members.groupBy(*cohort_keys)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("year", explode(sequence("cohort_year", lit(last_year))))
    )
    cohort_activity = (
        aggregate_solves_by_member(
            members, activity.filter(col("year") <= last_year), "year", by=by
        )
        .join(cohort_members, ["link", *by])
        .groupBy(*cohort_keys, "year")
        .agg(
            F.count("*").alias("active_accounts"),
            total("points").alias("points_gained"),
        )
    )
    return (
        cohort_years.join(cohort_activity, [*cohort_keys, "year"], "left")
        .fillna(0, ["active_accounts", "points_gained"])
        .withColumn("retention", col("active_accounts") / col("cohort_size"))
    )


def compute_member_lifecycle(
    activity: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Count each year's active accounts, split into new, retained and returned, as well as lapsed accounts."""
    years_since_last = col("year") - lag("year").over(
        Window.partitionBy("link", *by).orderBy("year")
    )
    counts = {
        "active_accounts": F.count("*"),
        "new_accounts": count_if(col("pause").isNull()),
        "retained_accounts": count_if(col("pause") == 1),
        "returned_accounts": count_if(col("pause") > 1),
    }
    yearly_counts = (
        activity.filter(col("year").isNotNull())
        .select(*by, "link", "year")
        .distinct()
        .withColumn("pause", years_since_last)
        .groupBy(*by, "year")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    previous_active = lag("active_accounts", 1, 0).over(
        Window.partitionBy(*by).orderBy("year")
    )
    lapsed = previous_active - col("retained_accounts")
    return fill_gaps(yearly_counts, by, "year", list(counts)).withColumn(
        "lapsed_accounts", lapsed
    )


def rolling_active_members(
    activity: DataFrame,
    windows: Sequence[int] = ACTIVITY_WINDOWS,
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Compute exact daily counts of active accounts in each trailing window, and points in the longest window.

    Each active day starts a span that ends when the window expires or at the account's next active day.
    An account's spans never overlap, so distinct counts are running sums of span starts and ends. This avoids
    exploding each account to every day of a window.
    """
    max_window = max(windows)
    next_day = lead("day").over(Window.partitionBy("link", *by).orderBy("day"))
    spans = (
        activity.filter(col("event_date").isNotNull())
        .groupBy(*by, "link", unix_date("event_date").alias("day"))
        .agg(total("points").alias("points"))
        .withColumn("span", least(next_day - col("day"), lit(max_window)))
        .groupBy(*by, "day", "span")
        .agg(F.count("*").alias("accounts"), total("points").alias("points"))
    )
    # Map each metric to the amount added on a span's first day and the number of days until it is subtracted.
    metrics = {
        f"active_{days}d": (col("accounts"), least("span", lit(days)))
        for days in windows
    }
    metrics[f"points_{max_window}d"] = (col("points"), lit(max_window))
    offsets = array_distinct(
        array(lit(0), *(duration for _, duration in metrics.values()))
    )
    offset = col("offset")
    deltas = {
        name: when(offset == 0, amount).when(offset == duration, -amount)
        for name, (amount, duration) in metrics.items()
    }
    last_active_day = F.max(when(col("is_active"), col("day"))).over(
        Window.partitionBy(*by)
    )
    daily_deltas = (
        spans.withColumn("offset", explode(offsets))
        .withColumns(deltas)
        .groupBy(*by, (col("day") + offset).alias("day"))
        .agg(
            bool_or(offset == 0).alias("is_active"),
            *(total(name).alias(name) for name in deltas),
        )
        .withColumn("last_active_day", last_active_day)
        .filter(col("day") <= col("last_active_day"))
    )
    running_totals = add_running_totals(
        fill_gaps(daily_deltas, by, "day", list(metrics)),
        by,
        "day",
        {m: m for m in metrics},
    )
    return running_totals.select(
        *by, date_from_unix_date("day").alias("event_date"), *metrics
    )


def compute_points_milestones(
    members: DataFrame, activity: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Return the date each account's running total first reached each milestone, and the days since sign-up.

    An account that appears in two countries has one row per milestone, measured from its earliest sign-up.
    """
    per_day = (
        activity.filter(col("event_date").isNotNull())
        .groupBy("link", "event_date")
        .agg(total("points").alias("points"))
    )
    preceding_window = (
        Window.partitionBy("link")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    milestone = col("milestone")
    previous_max = col("record")
    reached = (
        add_running_totals(per_day, ["link"], "event_date", {"points": "total_points"})
        .withColumn("record", F.max("total_points").over(preceding_window))
        .withColumn("milestone", explode(lit(list(milestones))))
        .filter(
            (col("total_points") >= milestone)
            & (previous_max.isNull() | (previous_max < milestone))
        )
    )
    signups = members.groupBy("link").agg(F.min("signup_date").alias("signup_date"))
    return reached.join(signups, "link", "left").select(
        "link",
        "milestone",
        col("event_date").alias("reached_on"),
        "total_points",
        datediff("event_date", "signup_date").alias("days_from_signup"),
    )


def compute_activity_streaks(activity: DataFrame) -> DataFrame:
    """Compute each account's active days, streak count, longest streak (earliest on ties) and longest gap."""
    day_window = Window.partitionBy("link").orderBy("event_date")
    active_days = (
        activity.filter(col("event_date").isNotNull())
        .select("link", "event_date")
        .distinct()
        .withColumns(
            {
                # Gaps and islands: date minus row number is constant within a streak of consecutive days.
                "run": unix_date("event_date") - row_number().over(day_window),
                "pause": datediff("event_date", lag("event_date").over(day_window)) - 1,
            }
        )
    )
    streaks = active_days.groupBy("link", "run").agg(
        F.count("*").alias("length"),
        F.min("event_date").alias("start"),
        F.max("pause").alias("pause"),
    )
    return streaks.groupBy("link").agg(
        F.sum("length").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("length").cast("int").alias("longest_streak"),
        min_by("start", struct(-col("length"), "start")).alias("longest_start"),
        coalesce_zero(F.max("pause")).alias("longest_pause"),
    )


def sessionize_solves(
    raw_activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each account's timestamped solves into sessions, splitting on gaps longer than ``gap_minutes``.

    Solves within one time bucket of that length always share a session, so they are pre-aggregated by bucket and
    only the buckets are sorted.
    """
    solve_time = activity_time(col("date_raw"))
    solves = (
        add_typed_activity_columns(raw_activity)
        .select(*SOLVE_DEDUP_KEY)
        .distinct()
        .withColumns(
            {"session_start": solve_time, "session_end": solve_time, "solves": lit(1)}
        )
    )
    bucket = floor(to_epoch_minutes(col("session_start")) / (gap_minutes + 1))
    buckets = _merge_sessions(solves.withColumn("slot", bucket), "slot").filter(
        col("session_start").isNotNull()
    )
    bucket_window = Window.partitionBy("link").orderBy("slot")
    gap = to_epoch_minutes(col("session_start")) - lag(
        to_epoch_minutes(col("session_end"))
    ).over(bucket_window)
    with_session_id = buckets.withColumn("after_break", gap > gap_minutes).withColumn(
        "session", count_if("after_break").over(bucket_window)
    )
    return _merge_sessions(with_session_id, "session").drop("session")


def _merge_sessions(partial_sessions: DataFrame, group_key: str) -> DataFrame:
    return partial_sessions.groupBy("link", group_key).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("solves").alias("solves"),
        total("points").alias("points"),
    )
