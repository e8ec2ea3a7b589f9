"""Parse and deduplicate raw text cells into the typed members and activity tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, year

from cohortlens.functions import cells
from cohortlens.functions.dates import activity_date, french_date
from cohortlens.functions.text import strip
from cohortlens.functions.urls import absolute_link
from cohortlens.operators.ranking import first_per_key, last_per_key
from cohortlens.schemas import ACTIVITY_SCHEMA, MEMBERS_SCHEMA
from cohortlens.settings import DEFAULT_SITE, Site

# Sort key for repeated fetches of a page; the last fetch is the current one.
FETCH_ORDER = ("fetched_at", "fetch_id")

# History rows that match on these columns are the same solve. The raw date includes the time of day.
SOLVE_DEDUP_KEY = ("link", "date_raw", "label_key", "points")


def clean_profile_name(fallback: Column) -> Column:
    """Return the profile name with only leading and trailing whitespace removed, or ``fallback`` if it is missing."""
    return coalesce(strip(col("name_raw")), fallback)


def add_typed_profile_columns(
    raw_profiles: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Add the three counters, ``signup_date`` and ``gender`` to raw profile cells."""
    signup_text = cells.extract_signup_date_text(col("evolution_text"), site.name)
    return raw_profiles.withColumn("signup_date", signup_text).withColumns(
        {
            "score": cells.counter(col("score_raw")),
            "exercises_completed": cells.counter(col("exercises_raw")),
            "problems_solved": cells.counter(col("problems_raw")),
            "signup_date": french_date(col("signup_date")),
            "gender": cells.extract_signup_gender(col("evolution_text"), site.name),
        }
    )


def clean_members(raw_profiles: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build the members table from raw profile cells, keeping the latest fetch for each non-null link."""
    with_link = raw_profiles.filter(col("href").isNotNull()).withColumns(
        {
            "link": absolute_link(col("href"), site),
            "name": clean_profile_name(col("listing_name")),
        }
    )
    typed = add_typed_profile_columns(with_link, site).select(
        *MEMBERS_SCHEMA.names, *FETCH_ORDER
    )
    return last_per_key(typed, ["link"], FETCH_ORDER).select(*MEMBERS_SCHEMA.names)


def add_typed_activity_columns(raw_activity: DataFrame) -> DataFrame:
    """Add the typed activity columns and ``label_key`` to raw history cells. No rows are dropped."""
    return raw_activity.withColumn(
        "event_date", activity_date(col("date_raw"))
    ).withColumns(
        {
            "year": year("event_date"),
            "points": cells.points_awarded(col("points_raw")),
            "event_type": cells.activity_type(col("label")),
            "label_key": cells.label_key(col("label")),
        }
    )


def dedup_activity(
    raw_activity: DataFrame, columns: Sequence[str] = tuple(ACTIVITY_SCHEMA.names)
) -> DataFrame:
    """Deduplicate solves, keeping the first occurrence and dropping rows without a valid date.

    Returns ``fetch_id``, ``row_pos`` and the typed or raw ``columns``. Solves that differ only in time of day or
    label are both kept, so the result may contain identical rows.
    """
    order_columns = ("fetch_id", "row_pos")
    required_columns = dict.fromkeys(
        [*SOLVE_DEDUP_KEY, *order_columns, "event_date", *columns]
    )
    solves = first_per_key(
        add_typed_activity_columns(raw_activity).select(*required_columns),
        SOLVE_DEDUP_KEY,
        order_columns,
    )
    # Filtering earlier would make Spark parse every date twice, just to avoid shuffling a few rows with null dates.
    return solves.filter(col("event_date").isNotNull()).select(*order_columns, *columns)
