"""Build, parse and classify the site's URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, regexp_extract, when

from cohortlens.functions.text import escape_regex
from cohortlens.settings import DEFAULT_SITE, Site

# Path template for a listing page. The placeholders are the country id and the page number.
LISTING_PATH = "/users?country=%s&page=%s&title=0"
PROFILE_PATH = "/users/"

LISTING = "listing"
PROFILE = "profile"
OTHER = "other"

_CANONICAL_INT_PATTERN = "(0|[1-9][0-9]*)"


def absolute_link(href: Column, site: Site = DEFAULT_SITE) -> Column:
    """Prepend the site's base URL to ``href`` unless it starts with ``http``. No separator is added."""
    return when(href.startswith("http"), href).otherwise(
        concat(lit(site.base_url), href)
    )


def build_listing_url(
    country_id: Column, page_number: Column, site: Site = DEFAULT_SITE
) -> Column:
    """Build the URL for one page of a country's member directory."""
    return concat(
        lit(site.base_url), format_string(LISTING_PATH, country_id, page_number)
    )


def listing_country(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Extract the country id from a URL in ``build_listing_url`` format; null for any other URL."""
    return regexp_extract(url, _build_listing_pattern(site), 1).try_cast("long")


def extract_listing_page(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Extract the page number from a URL in ``build_listing_url`` format; null for any other URL."""
    return regexp_extract(url, _build_listing_pattern(site), 2).try_cast("int")


def is_listing_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Return whether ``url`` is a listing page. The prefix check allows predicate pushdown to the Parquet scan."""
    prefix = site.base_url + LISTING_PATH.partition("%s")[0]
    return url.startswith(prefix) & listing_country(url, site).isNotNull()


def is_profile_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Return whether ``url`` exactly matches a profile URL with a numeric id."""
    return url.rlike(rf"\A{escape_regex(site.base_url + PROFILE_PATH)}[0-9]+\z")


def classify_url(url: Column) -> Column:
    """Classify a URL as listing, profile or other for monitoring. Matching is lenient to cover malformed URLs."""
    return (
        when(url.contains("/users?"), LISTING)
        .when(url.contains(PROFILE_PATH), PROFILE)
        .otherwise(OTHER)
    )


def _build_listing_pattern(site: Site) -> str:
    path_pattern = _CANONICAL_INT_PATTERN.join(
        escape_regex(part) for part in LISTING_PATH.split("%s")
    )
    return rf"\A{escape_regex(site.base_url)}{path_pattern}\z"
