"""Detect changes between consecutive successful fetches of each profile page.

Reports read only the latest version of a page, so a broken one silently erases an account's history. Here that
shows up as lost solves. Versions are ordered with a range-partitioned sort and compared solve by solve, so neither
a frequently fetched URL nor a very long history is concentrated in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from cohortlens.functions.cells import counter
from cohortlens.functions.numbers import total
from cohortlens.functions.urls import is_profile_url
from cohortlens.operators.cleaning import (
    FETCH_ORDER,
    clean_profile_name,
    add_typed_activity_columns,
)
from cohortlens.operators.joins import fits_broadcast
from cohortlens.operators.pages import (
    parse_profiles,
    materialize_parsed,
    is_successful_fetch,
)
from cohortlens.operators.ranking import add_row_numbers
from cohortlens.settings import DEFAULT_SITE, Site
from cohortlens.sources.scratch import materialize

ADDED, LOST, KEPT = "added", "lost", "kept"

# Composite key of a pair of consecutive page versions.
VERSION_PAIR_KEY = ("link", "fetch_id", "previous_fetch_id")


@dataclass(frozen=True)
class PageChanges:
    """Profile-level (``profiles``) and solve-level (``solves``) diffs for all pairs of consecutive versions."""

    profiles: DataFrame
    solves: DataFrame

    def changed_solves(self) -> DataFrame:
        """Return the solves that were added or lost."""
        return self.solves.filter(col("change") != KEPT)

    def feed(self) -> DataFrame:
        """Return one row per version pair, changed or not, with solve counts by change type and points added or lost."""
        change = col("change")
        points_exprs = {
            f"points_{change_type}": when(change == change_type, col("points"))
            for change_type in (ADDED, LOST)
        }
        stats = self.solves.withColumns(points_exprs).groupBy("fetch_id")
        stats = stats.agg(
            *(
                count_if(change == change_type).alias(f"solves_{change_type}")
                for change_type in (ADDED, LOST, KEPT)
            ),
            *(total(name).alias(name) for name in points_exprs),
        )
        stat_cols = stats.columns[1:]
        return (
            self.profiles.join(stats, "fetch_id", "left")
            .fillna(0, stat_cols)
            .select(*self.profiles.columns, *stat_cols)
        )


def pair_consecutive_fetches(fetches: DataFrame) -> DataFrame:
    """Pair each fetch with the ID of the previous fetch of its URL (``link``), omitting each URL's first fetch."""
    fetch_keys = fetches.select(col("url").alias("link"), *FETCH_ORDER)
    ranked = add_row_numbers(fetch_keys, ["link"], [col(name) for name in FETCH_ORDER])
    previous = ranked.select(
        "link",
        (col("rank") + 1).alias("rank"),
        col("fetch_id").alias("previous_fetch_id"),
    )
    return ranked.join(previous, ["link", "rank"]).select(*VERSION_PAIR_KEY)


def compare_profile_versions(
    fetches: DataFrame, site: Site = DEFAULT_SITE
) -> PageChanges:
    """Compare each successful fetch of a profile, listed in the directory or not, with the previous one.

    Pages are parsed as for the members and activity tables, so a broken or empty page has no name, a score of 0 and
    no solves. Solves are matched on raw date, label prefix and points, regardless of order.
    """
    versions = fetches.filter(is_successful_fetch() & is_profile_url(col("url"), site))
    pairs = materialize(pair_consecutive_fetches(versions), "page-pairs")
    exploded_pairs = pairs.withColumn(
        "page", explode(array("fetch_id", "previous_fetch_id"))
    )
    paired_fetch_ids = exploded_pairs.select(col("page").alias("fetch_id"))
    # Filter out single-version pages only if a broadcast join is possible: a shuffle costs more than parsing them.
    if fits_broadcast(paired_fetch_ids):
        versions = versions.join(broadcast(paired_fetch_ids), "fetch_id", "left_semi")
    parsed = parse_profiles(versions).select(col("fetch_id").alias("page"), "profile.*")
    name = clean_profile_name(lit(None)).alias("name")
    score = counter(col("score_raw")).alias("score")
    pages = materialize_parsed(
        parsed.select("page", name, score, "history"), "page-versions"
    )
    paired_pages = exploded_pairs.join(pages, "page").withColumn(
        "is_later", col("page") == col("fetch_id")
    )
    return PageChanges(
        _diff_profiles(paired_pages),
        materialize(_diff_solves(paired_pages), "solve-changes"),
    )


def _diff_profiles(paired_pages: DataFrame) -> DataFrame:
    def get_old_and_new_values(col_name: str) -> list[Column]:
        return [
            F.max(when(col("is_later") == is_later, col(col_name)))
            for is_later in (False, True)
        ]

    (old_name, new_name), (old_score, new_score) = map(
        get_old_and_new_values, ("name", "score")
    )
    is_renamed = ~new_name.eqNullSafe(old_name)
    return paired_pages.groupBy(*VERSION_PAIR_KEY).agg(
        is_renamed.alias("renamed"), (new_score - old_score).alias("score_change")
    )


def _diff_solves(paired_pages: DataFrame) -> DataFrame:
    history_rows = add_typed_activity_columns(
        paired_pages.select(*VERSION_PAIR_KEY, "is_later", inline("history"))
    )
    change = (
        when(bool_and("is_later"), ADDED)
        .when(bool_or("is_later"), KEPT)
        .otherwise(LOST)
    )
    solves = history_rows.groupBy(
        *VERSION_PAIR_KEY, "date_raw", "label_key", "points", "event_date"
    ).agg(change.alias("change"))
    return solves.filter(col("event_date").isNotNull())
