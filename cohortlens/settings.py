"""Site and reporting-year defaults, plus constants for categorical column values."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Site:
    """Configuration for the crawled site."""

    name: str = "Example"
    base_url: str = "https://example.org"
    accounts_per_page: int = 50
    points_cap: int = 8178


DEFAULT_SITE = Site()

# Report year for operators and built-in queries, pinned so that reruns are reproducible. Jobs that start from a
# crawl default to the current year instead and store it in their snapshot.
AS_OF_YEAR = 2026

# Last year shown in charts; including the incomplete year would look like a decline.
LAST_COMPLETE_YEAR = AS_OF_YEAR - 1

# Operators process each group of their ``by`` columns independently. ``by=()`` treats the whole site as one group.
BY_COUNTRY = ("country_id",)

MALE = "male"
FEMALE = "female"
UNKNOWN = "unknown"
GENDERS = (MALE, FEMALE, UNKNOWN)

EXERCISE, PROBLEM = "exercise", "problem"

HTTP_OK, HTTP_TOO_MANY_REQUESTS = 200, 429


def resolve_year(year: int | None) -> int:
    """Return ``year``, defaulting to the current year."""
    return date.today().year if year is None else year
