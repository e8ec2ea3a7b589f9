"""Account-level views of members and activity that the reports are built on.

An account that changed country can be a member of two countries: one from an earlier crawl and one from a later crawl.
A solve is therefore attributed to the member row with the same country. If its link has only one member row, it is
attributed to that row regardless of country. Site-wide metrics count such an account once, using its earliest sign-up.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    year,
)

from cohortlens.functions.numbers import coalesce_zero, total
from cohortlens.operators.joins import lookup
from cohortlens.settings import BY_COUNTRY, EXERCISE, PROBLEM, UNKNOWN

TOTAL_COLUMNS = ("points", "exercises", "problems")


def accounts(members: DataFrame, *columns: str | Column) -> DataFrame:
    """Return distinct rows of non-null ``link`` and ``columns``. Only those columns are read and shuffled."""
    return members.filter(col("link").isNotNull()).select("link", *columns).distinct()


def get_accounts_with_signup_year(members: DataFrame, *columns: str) -> DataFrame:
    """Return the accounts that have a sign-up date, with ``columns`` and their earliest ``signup_year``."""
    with_signup_date = members.filter("link IS NOT NULL AND signup_date IS NOT NULL")
    return with_signup_date.groupBy("link", *columns).agg(
        year(F.min("signup_date")).alias("signup_year")
    )


def solve_total_aggregates(
    activity: DataFrame, names: Sequence[str] = TOTAL_COLUMNS
) -> list[Column]:
    """Return aggregate expressions for points, exercises and problems, over activity rows or ``tally`` output."""
    if "event_type" in activity.columns:
        counts = [
            count_if(col("event_type") == event_type)
            for event_type in (EXERCISE, PROBLEM)
        ]
    else:
        counts = [F.sum("exercises"), F.sum("problems")]
    return [
        expr.alias(name)
        for expr, name in zip([total("points"), *counts], names, strict=True)
    ]


def tally(
    activity: DataFrame, *keys: str | Column, names: Sequence[str] = TOTAL_COLUMNS
) -> DataFrame:
    """Aggregate points, exercises and problems by ``keys``. The result can be rolled up again by fewer keys."""
    return activity.groupBy(*keys).agg(*solve_total_aggregates(activity, names))


def account_years(activity: DataFrame, by: Sequence[str] = BY_COUNTRY) -> DataFrame:
    """Aggregate solve totals by account, name and year.

    The result is much smaller than activity, and yearly metrics, leaderboards and cumulative points all accept it
    in place of activity. This lets a job that needs several of them scan activity only once.
    """
    return tally(activity, *by, "link", "name", "year")


def sum_points_by_member(
    activity: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Sum points by account, name and year.

    Accounts that share a name stay separate. Rows with a null year or name are dropped.
    """
    valid_activity = activity.filter(col("year").isNotNull() & col("name").isNotNull())
    return valid_activity.groupBy(*by, "link", "name", "year").agg(
        total("points").alias("points_gained")
    )


def join_member_fields(
    activity: DataFrame,
    members: DataFrame,
    fields: Mapping[str, Column],
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Left join the matching member's ``fields`` to each activity row without fan-out; null if there is no match."""
    joined = lookup(activity, collect_member_entries(members, fields, by), ["link"])
    return joined.select(*activity.columns, *resolve_member_fields(fields, by))


def join_member_fields_to_totals(
    totals: DataFrame,
    members: DataFrame,
    fields: Mapping[str, Column],
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Like ``join_member_fields``, but for per-account aggregates. Triggers no Spark job to plan the join."""
    # Links share a long prefix, so their hash sorts faster. It also forces a dedicated shuffle on both sides, which
    # Spark needs to split the skewed partition of a link with very many names.
    join_inputs = totals, collect_member_entries(members, fields, by)
    left, right = (df.withColumn("_hash", xxhash64("link")) for df in join_inputs)
    return left.join(right, ["_hash", "link"], "left").select(
        *totals.columns, *resolve_member_fields(fields, by)
    )


def join_gender(
    activity: DataFrame,
    members: DataFrame,
    segment: str = "gender",
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Add the member's gender, or another ``segment`` column, to each activity row; ``unknown`` if unmatched."""
    joined = join_member_fields(activity, members, {segment: col(segment)}, by)
    return joined.withColumn(segment, coalesce(segment, lit(UNKNOWN)))


def join_gender_to_totals(
    totals: DataFrame,
    members: DataFrame,
    segment: str = "gender",
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Like ``join_gender``, but for per-account aggregates."""
    joined = join_member_fields_to_totals(totals, members, {segment: col(segment)}, by)
    return joined.withColumn(segment, coalesce(segment, lit(UNKNOWN)))


def attribute_totals_to_members(
    totals: DataFrame, members: DataFrame, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Return per-account aggregates with the ``by`` columns of the matching member row. Drops unmatched rows."""
    value_columns = [name for name in totals.columns if name not in ("link", *by)]
    joined = join_member_fields_to_totals(
        totals, members, {"_home": struct("link", *by)}, by
    )
    return joined.filter(col("_home").isNotNull()).select("_home.*", *value_columns)


def aggregate_solves_by_member(
    members: DataFrame, activity: DataFrame, *keys: str, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Aggregate solve totals by member row and ``keys``, using the member's ``by`` columns. Drops unmatched solves."""
    return tally(
        attribute_totals_to_members(tally(activity, *by, "link", *keys), members, by),
        "link",
        *by,
        *keys
    )


def moved_accounts(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the member rows of links that appear in several ``countries``, each with its solve totals.

    Per-country reports are correct as they are, but summing across countries double-counts these accounts.
    """
    member_rows = accounts(members, "country_id", "name", "signup_date", "gender")
    moved_links = (
        member_rows.groupBy("link")
        .agg(count_distinct("country_id").alias("countries"))
        .filter("countries > 1")
    )
    joined = member_rows.join(moved_links, "link").join(
        tally(activity, "link", "country_id"), ["link", "country_id"], "left"
    )
    return joined.withColumns({name: coalesce_zero(name) for name in TOTAL_COLUMNS})


def filter_activity_for_country(
    country_id: int, members: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the activity needed for a country's report: its own rows plus its members' rows in other countries."""
    in_country = col("country_id").eqNullSafe(country_id)
    other_country_activity = lookup(
        activity.filter(~in_country),
        accounts(members.filter(in_country)),
        ["link"],
        "left_semi",
    )
    return activity.filter(in_country).unionByName(other_country_activity)


def filter_members_for_country(
    country_id: int, members: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the member rows needed for a country's report: all rows for links in its members or its activity."""
    in_country = col("country_id") == country_id
    links = accounts(
        members.filter(in_country)
        .select("link")
        .union(activity.filter(in_country).select("link"))
    )
    return lookup(members, links, ["link"], "left_semi")


def filter_communities_with_members(
    aggregates: DataFrame, members: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Filter ``aggregates`` to the communities that have at least one member."""
    if not by:
        return aggregates.filter(members.exists())
    return aggregates.join(members.select(*by).distinct(), list(by))


def collect_member_entries(
    members: DataFrame, fields: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Return one row per link, with an array holding an entry for each community it appears in."""
    fields_struct = struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("fields")
    entries = sort_array(
        collect_set(struct(_community_key(by).alias("community"), fields_struct))
    )
    return (
        members.filter(col("link").isNotNull())
        .groupBy("link")
        .agg(entries.alias("_entries"))
    )


def resolve_member_fields(fields: Iterable[str], by: Sequence[str]) -> list[Column]:
    """Return expressions for the matching entry's ``fields``, for rows joined to ``collect_member_entries``."""
    entries = col("_entries")
    position = when(size(entries) == 1, 1).otherwise(
        array_position(entries["community"], _community_key(by))
    )
    matched_fields = get(entries, position.cast("int") - 1)["fields"]
    return [matched_fields[name].alias(name) for name in fields]


def _community_key(by: Sequence[str]) -> Column:
    return struct(*by) if by else lit(0)
