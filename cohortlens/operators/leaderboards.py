"""Yearly leaderboards by points gained, as ranked rows and as pivoted podium tables.

Published leaderboards list names, so accounts with the same name share one entry. Pass ``identity="link"`` to rank
accounts instead. Ties are broken by name or link in ascending code-point order, so ranks are unique.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, when

from cohortlens.functions.numbers import total
from cohortlens.operators.accounts import (
    accounts,
    filter_communities_with_members,
    join_gender_to_totals,
)
from cohortlens.operators.ranking import first_per_key, top_n_per_group
from cohortlens.operators.timeline import Year, fill_grid, filter_year_range
from cohortlens.settings import BY_COUNTRY, FEMALE, LAST_COMPLETE_YEAR, MALE

PODIUM_PLACES = 3
GENDER_PODIUM_PLACES = 2

# Shown in the side-by-side table when a rank has no entry.
EMPTY_RANK_PLACEHOLDER = "—"


def sum_points_by_name(
    activity: DataFrame, by: Sequence[str] = BY_COUNTRY, identity: str = "name"
) -> DataFrame:
    """Sum the points gained per year and name, excluding rows where either is null."""
    valid_activity = activity.filter(
        col("year").isNotNull() & col(identity).isNotNull()
    )
    return valid_activity.groupBy(*by, "year", identity).agg(
        total("points").alias("points_gained")
    )


def rank_by_points(
    totals: DataFrame, groups: Sequence[str], n: int, identity: str = "name"
) -> DataFrame:
    """Return the top ``n`` entries by ``points_gained`` in each group of ``totals``."""
    top_entries = top_n_per_group(
        totals, groups, [desc("points_gained"), asc(identity)], n
    )
    return top_entries.select(*groups, "rank", identity, "points_gained")


def top_n(
    activity: DataFrame,
    n: int = PODIUM_PLACES,
    by: Sequence[str] = BY_COUNTRY,
    identity: str = "name",
) -> DataFrame:
    """Return the top ``n`` names by points for each year that has activity."""
    return rank_by_points(
        sum_points_by_name(activity, by, identity), [*by, "year"], n, identity
    )


def top_n_by_gender(
    members: DataFrame,
    activity: DataFrame,
    n: int = GENDER_PODIUM_PLACES,
    by: Sequence[str] = BY_COUNTRY,
    identity: str = "name",
    segment: str = "gender",
) -> DataFrame:
    """Return the top ``n`` names by points for each year and gender, in communities that have members.

    Members without a sign-up date keep their gender here, and non-member accounts are ranked as ``unknown``. An
    account that belongs to two communities is ranked in each under the gender recorded there.
    """
    account_keys = by if identity == "link" else [*by, "link"]
    account_totals = sum_points_by_name(activity, account_keys, identity)
    groups = [*by, "year", segment]
    totals = (
        join_gender_to_totals(account_totals, members, segment, by)
        .groupBy(*groups, identity)
        .agg(total("points_gained").alias("points_gained"))
    )
    return filter_communities_with_members(
        rank_by_points(totals, groups, n, identity), members, by
    )


def top_member(
    activity: DataFrame, by: Sequence[str] = BY_COUNTRY, identity: str = "name"
) -> DataFrame:
    """Return the name with the most points in each year."""
    return top_n(activity, 1, by, identity).drop("rank")


def top_member_by_gender(
    members: DataFrame,
    activity: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    identity: str = "name",
    segment: str = "gender",
) -> DataFrame:
    """Return the name with the most points for each year and gender."""
    return top_n_by_gender(members, activity, 1, by, identity, segment).drop("rank")


def podium(
    ranked: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    places: int = PODIUM_PLACES,
    identity: str = "name",
) -> DataFrame:
    """Pivot the names from ``top_n`` into columns ``name_1``, ``name_2`` and so on. Missing ranks are null."""
    return _pivot_ranks(ranked, [*by, "year"], identity, identity, places)


def podium_by_gender(
    ranked: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    places: int = GENDER_PODIUM_PLACES,
    identity: str = "name",
    segment: str = "gender",
) -> DataFrame:
    """Pivot the names from ``top_n_by_gender`` into columns. A gender without activity in a year has no row."""
    return _pivot_ranks(ranked, [*by, "year", segment], identity, identity, places)


def podium_points(
    ranked: DataFrame,
    first_year: int | None = None,
    last_year: Year = LAST_COMPLETE_YEAR,
    by: Sequence[str] = BY_COUNTRY,
    places: int = GENDER_PODIUM_PLACES,
    segment: str = "gender",
) -> DataFrame:
    """Pivot the points from ``top_n_by_gender`` for every year and gender in range, filling missing ranks with 0."""
    groups = [*by, "year", segment]
    in_range = filter_year_range(ranked, first_year, last_year)
    pivoted = _pivot_ranks(in_range, groups, "points_gained", "points", places)
    return fill_grid(pivoted, by, "year", segment, pivoted.columns[len(groups) :])


def podium_side_by_side(
    gender_podium: DataFrame,
    by: Sequence[str] = BY_COUNTRY,
    places: int = GENDER_PODIUM_PLACES,
) -> DataFrame:
    """Pivot ``podium_by_gender`` to one row per year, with the male name columns followed by the female ones."""
    name_exprs = {
        f"{gender}_{rank}": F.max(when(col("gender") == gender, col(f"name_{rank}")))
        for gender in (MALE, FEMALE)
        for rank in range(1, places + 1)
    }
    return gender_podium.groupBy(*by, "year").agg(
        *(
            coalesce(expr, lit(EMPTY_RANK_PLACEHOLDER)).alias(col_name)
            for col_name, expr in name_exprs.items()
        )
    )


def site_top_accounts(
    members: DataFrame, activity: DataFrame, countries: DataFrame, n: int = 100
) -> DataFrame:
    """Return the site-wide top ``n`` accounts for each year, with name and country for those that are members.

    An account listed in two countries is ranked once, using the member row with the lower country ID.
    """
    top_accounts = top_n(activity, n, by=(), identity="link").join(
        accounts(members, "name", "country_id"), "link", "left"
    )
    return (
        first_per_key(top_accounts, ["year", "rank"], ["country_id"])
        .join(countries, "country_id", "left")
        .select("year", "rank", "link", "name", "country_name", "points_gained")
    )


def _pivot_ranks(
    ranked: DataFrame, groups: Sequence[str], value_col: str, prefix: str, places: int
) -> DataFrame:
    return ranked.groupBy(*groups).agg(
        *(
            F.max(when(col("rank") == rank, col(value_col))).alias(f"{prefix}_{rank}")
            for rank in range(1, places + 1)
        )
    )
