"""Parsers for the site's date formats, and date arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    hour,
    lit,
    lower,
    lpad,
    map_from_arrays,
    minute,
    regexp_extract,
    regexp_replace,
    sequence,
    try_element_at,
    unix_date,
    when,
)

from cohortlens.functions.text import extract_integer

# French month names in calendar order.
FRENCH_MONTHS = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)

# Format of the sign-up date in member exports.
EXPORT_DATE_FORMAT = "MM/dd/yyyy"

_FRENCH_DATE_PATTERN = (
    r"(?U)\A\s*+(?:0*([0-9]{1,2})\s++)?(\S++)\s++0*+([1-9][0-9]{0,3})\s*+\z"
)
_SHORT_DATE_PREFIX_PATTERN = r"(?sU)\A(?:\s*+([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}))?.*"
_DATETIME_PATTERN = r"(?s)\A(?:([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([01][0-9]|2[0-3])h([0-5][0-9])\z)?.*"
_YEAR_PART_PATTERN = r"(?U)\A[^/]*+/[^/]*+/\s*+([+-]?[0-9]++)\s*+\z"
_EXPORT_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z"


def french_date(text: Column) -> Column:
    """Parse ``3 août 2024``, or ``août 2024`` as the first of the month, for years 1 to 9999.

    Month names are case-insensitive but accent-sensitive. Any other format, such as ``1er mai 2020``, returns null.
    """
    day, month_name, year = (
        regexp_extract(text, _FRENCH_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month_lookup = map_from_arrays(lit(list(FRENCH_MONTHS)), sequence(lit(1), lit(12)))
    month = try_element_at(month_lookup, lower(month_name)).cast("string")
    dash = lit("-")
    return concat(
        lpad(year, 4, "0"), dash, month, dash, regexp_replace(day, "^$", "1")
    ).try_cast("date")


def activity_date(text: Column) -> Column:
    """Read the day-first date that begins a history cell such as ``4/07/24 08h15``.

    The year is 2000 plus two digits and whatever follows is ignored, so ``9/09/2025`` falls in 2020.
    """
    # Rewrite the cell as an ISO date in a single regex pass. Non-matching text becomes '20--', which casts to null.
    return regexp_replace(text, _SHORT_DATE_PREFIX_PATTERN, "20$3-$2-$1").try_cast(
        "date"
    )


def activity_time(text: Column) -> Column:
    """The zoneless time of a history cell written exactly like ``4/07/24 08h15``; null for any other."""
    return regexp_replace(text, _DATETIME_PATTERN, "20$3-$2-$1 $4:$5").try_cast(
        "timestamp_ntz"
    )


def export_date(text: Column) -> Column:
    """Parse a valid date in strict ``MM/DD/YYYY`` format; null otherwise."""
    iso_date = regexp_replace(text, _EXPORT_DATE_PATTERN, "$3-$1-$2")
    return when(text.rlike(_EXPORT_DATE_PATTERN), iso_date.try_cast("date"))


def export_year(text: Column) -> Column:
    """Extract the year, as written, from a three-part ``/``-separated date. Day and month are not validated."""
    return extract_integer(text, _YEAR_PART_PATTERN, "int")


def to_epoch_minutes(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to minutes since 1970. Unlike ``timestamp_diff``, ignores the session time zone."""
    return (
        unix_date(timestamp.cast("date")).cast("long") * 1440
        + hour(timestamp) * 60
        + minute(timestamp)
    )


def to_epoch_months(date: Column) -> Column:
    """Convert a date to months since January 1970, so that consecutive months differ by one."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_start(epoch_months: Column) -> Column:
    """Convert a ``to_epoch_months`` value to the first day of that month."""
    return add_months(lit("1970-01-01").cast("date"), epoch_months)
