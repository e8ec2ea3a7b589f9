"""Parse typed values from the text cells of a profile and its solved-task history."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from cohortlens.functions.numbers import coalesce_zero
from cohortlens.functions.text import try_cast_integer, escape_regex, extract_integer
from cohortlens.settings import EXERCISE, FEMALE, MALE, PROBLEM, DEFAULT_SITE, UNKNOWN

# Matches the marker that identifies a history label as a problem.
PROBLEM_LABEL_PATTERN = "Problème ?#"

# Two history rows are duplicates if they match on date, points and a label prefix of this length.
LABEL_KEY_LENGTH = 80

# Template for the sign-up sentence. The French participle agrees with the member's gender.
SIGNUP_PHRASE_TEMPLATE = "s'est {participle} sur {site} le"
PARTICIPLE_BY_GENDER = {FEMALE: "inscrite", MALE: "inscrit"}
SIGNUP_DATE_PATTERN = r"\p{IsWhite_Space}*+([0-9]{1,2} [\p{L}\p{N}_]++ [0-9]{4})"


def counter(text: Column) -> Column:
    """Parse a profile counter, ignoring non-digits (``1 234`` is 1234). Return 0 if it has no digits or overflows."""
    return coalesce_zero(try_cast_integer(regexp_replace(text, "[^0-9]+", "")))


def points_awarded(text: Column) -> Column:
    """Extract the first number from a cell that contains a plus sign (``+ 6``). Return 0 for any other cell."""
    return coalesce_zero(when(text.contains("+"), extract_integer(text, "([0-9]+)")))


def activity_type(label: Column) -> Column:
    """Classify a label as ``problem`` if it contains the problem marker, otherwise as ``exercise``."""
    return when(label.rlike(PROBLEM_LABEL_PATTERN), PROBLEM).otherwise(EXERCISE)


def problem_number(label: Column) -> Column:
    """Extract the digits after the problem marker as a string, or null if there are none."""
    return nullif(regexp_extract(label, f"{PROBLEM_LABEL_PATTERN}([0-9]+)", 1), lit(""))


def label_key(label: Column) -> Column:
    """Return the label prefix used to deduplicate solves, or an empty string for a null label."""
    return substring(coalesce(label, lit("")), 1, LABEL_KEY_LENGTH)


def extract_signup_gender(text: Column, site_name: str = DEFAULT_SITE.name) -> Column:
    """Return the grammatical gender of the sign-up sentence, or ``unknown``. The feminine form takes precedence."""
    return (
        when(text.rlike(_build_signup_pattern(FEMALE, site_name)), FEMALE)
        .when(text.rlike(_build_signup_pattern(MALE, site_name)), MALE)
        .otherwise(UNKNOWN)
    )


def extract_signup_date_text(
    text: Column, site_name: str = DEFAULT_SITE.name
) -> Column:
    """Extract the French date from the sentence matched by ``extract_signup_gender``; empty if there is no match."""
    feminine_date, masculine_date = (
        regexp_extract(text, _build_signup_pattern(gender, site_name), 1)
        for gender in (FEMALE, MALE)
    )
    return when(feminine_date != "", feminine_date).otherwise(masculine_date)


def _build_signup_pattern(gender: str, site_name: str) -> str:
    return (
        escape_regex(
            SIGNUP_PHRASE_TEMPLATE.format(
                participle=PARTICIPLE_BY_GENDER[gender], site=site_name
            )
        )
        + SIGNUP_DATE_PATTERN
    )
