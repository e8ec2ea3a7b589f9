"""Streaming versions of the report metrics, updated incrementally as typed activity arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, size, trunc

from cohortlens.operators import leaderboards, metrics
from cohortlens.operators.accounts import (
    collect_member_entries,
    resolve_member_fields,
    solve_total_aggregates,
    tally,
)
from cohortlens.operators.joins import fits_broadcast, lookup
from cohortlens.schemas import (
    ACTIVITY_METRICS,
    DATE,
    INT,
    LONG,
    STRING,
    YEARLY_METRICS_SCHEMA,
    table,
)
from cohortlens.settings import AS_OF_YEAR, BY_COUNTRY, DEFAULT_SITE, UNKNOWN
from cohortlens.sources.scratch import materialize
from cohortlens.sources.stored_table import StoredTable
from cohortlens.streaming.runner import LiveTable, StreamJob, cached

YEARLY_FLOWS_SCHEMA = table(
    country_id=LONG, year=INT, **dict.fromkeys(ACTIVITY_METRICS, LONG)
)
GENDER_FLOWS_SCHEMA = table(
    country_id=LONG,
    month_start=DATE,
    gender=STRING,
    points_gained=LONG,
    exercises=LONG,
    problems=LONG,
)
LEADERBOARD_SCHEMA = table(
    country_id=LONG, year=INT, rank=INT, name=STRING, points_gained=LONG
)


def yearly_metrics(
    members: DataFrame,
    activity: DataFrame,
    job: StreamJob,
    as_of_year: int = AS_OF_YEAR,
) -> LiveTable:
    """Maintain yearly metrics from static ``members`` and streaming ``activity``.

    A late solve changes all later cumulative metrics, so each micro-batch rebuilds the small table from yearly totals.
    """
    yearly_totals_table = StoredTable(
        members.sparkSession,
        job.path("flows"),
        YEARLY_FLOWS_SCHEMA,
        ["country_id", "year"],
    )
    output_table = StoredTable(members.sparkSession, job.path(), YEARLY_METRICS_SCHEMA)
    signups_df = materialize(
        metrics.build_signup_timeline(members, as_of_year=as_of_year), "signups"
    )

    def recompute_metrics() -> DataFrame:
        return metrics.add_cumulative_metrics(
            metrics.build_period_metrics(signups_df, yearly_totals_table.read())
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        yearly_totals_table.accumulate(
            metrics.aggregate_activity_by_year(batch_df), batch_id
        )
        output_table.replace(recompute_metrics(), batch_id)

    # Initialize the table with sign-ups, which are known before any activity arrives.
    output_table.create(recompute_metrics())
    return LiveTable(
        job.for_each_batch(activity.drop("link", "name", "event_date"), process_batch),
        output_table.read,
    )


def gender_flows(members: DataFrame, activity: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain monthly points, exercises and problems per country and gender.

    Each micro-batch is aggregated per account before joining the static ``members``, which a stream-static join cannot
    do, and is then added to the stored totals. The gender lookup table is materialized and sized once, at startup.
    If an account is listed in two countries, each solve counts once, using the gender listed in the solve's country.
    """
    output_table = StoredTable(
        members.sparkSession,
        job.path(),
        GENDER_FLOWS_SCHEMA,
        ["country_id", "month_start", "gender"],
    )
    month_start = trunc("event_date", "month").alias("month_start")
    genders_df = materialize(
        collect_member_entries(members, {"gender": col("gender")}, BY_COUNTRY),
        "genders",
    )
    can_broadcast = fits_broadcast(genders_df)

    def get_gender_lookup(totals_df: DataFrame) -> DataFrame:
        if can_broadcast:
            return broadcast(genders_df)
        return lookup(
            genders_df, totals_df.select("link").distinct(), ["link"], "left_semi"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            tally(batch_df, "country_id", month_start, "link").withColumnRenamed(
                "points", "points_gained"
            )
        ) as totals_df:
            joined_df = totals_df.join(get_gender_lookup(totals_df), "link", "left")
            enriched_df = joined_df.select(
                *totals_df.columns, *resolve_member_fields(["gender"], BY_COUNTRY)
            )
            output_table.accumulate(enriched_df.fillna(UNKNOWN, "gender"), batch_id)

    dated_activity_df = activity.filter(col("event_date").isNotNull()).drop(
        "name", "year"
    )
    return LiveTable(
        job.for_each_batch(dated_activity_df, process_batch), output_table.read
    )


def leaderboard(
    activity: DataFrame, job: StreamJob, n: int = leaderboards.PODIUM_PLACES
) -> LiveTable:
    """Maintain the top ``n`` names by points per country and year. Totals are also retained for all other names."""
    spark = activity.sparkSession
    group_cols = ["country_id", "year"]
    running_totals_df = leaderboards.sum_points_by_name(activity)
    totals_table = StoredTable(
        spark, job.path("totals"), running_totals_df.schema, [*group_cols, "name"]
    )
    leaderboard_table = StoredTable(spark, job.path(), LEADERBOARD_SCHEMA)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            totals_table.upsert(updates_df, batch_id)
            candidates_df = _get_leaderboard_candidates(
                leaderboard_table.read().drop("rank"), updates_df, totals_table
            )
            leaderboard_table.replace(
                leaderboards.rank_by_points(candidates_df, group_cols, n), batch_id
            )

    return LiveTable(
        job.for_each_batch(running_totals_df, process_batch), leaderboard_table.read
    )


def member_totals(
    activity: DataFrame, job: StreamJob, points_cap: int = DEFAULT_SITE.points_cap
) -> LiveTable:
    """Maintain totals and active-day counts per account. Per-account state is bounded by the number of calendar days."""
    totals_df = activity.groupBy("link").agg(
        *solve_total_aggregates(activity),
        size(collect_set("event_date")).cast("long").alias("active_days"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    flagged_df = totals_df.withColumn("over_cap", col("points") > points_cap)
    output_table = StoredTable(
        activity.sparkSession, job.path(), flagged_df.schema, ["link"]
    )
    return LiveTable(
        job.for_each_batch(flagged_df, output_table.upsert), output_table.read
    )


def _get_leaderboard_candidates(
    leaders_df: DataFrame, updates_df: DataFrame, totals_table: StoredTable
) -> DataFrame:
    """Return the candidate rows for the next leaderboard.

    Candidates are the current leaders plus the names with updated totals. If a correction reduced a leader's
    points, any name could move up, so all totals are returned.
    """
    key_cols = list(totals_table.key)
    previous_df = leaders_df.withColumnRenamed("points_gained", "before")
    if (
        not previous_df.join(updates_df, key_cols)
        .filter(col("points_gained") < col("before"))
        .isEmpty()
    ):
        return totals_table.read()
    return (
        updates_df.unionByName(leaders_df)
        .groupBy(*key_cols)
        .agg(F.max("points_gained").alias("points_gained"))
    )
