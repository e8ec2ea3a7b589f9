"""Parse pages from the fetch log.

Pages are parsed map-side and only then deduplicated to the latest fetch per URL. Parsing the few
superseded fetches costs far less than shuffling all the HTML, and a frequently fetched URL stays
distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from cohortlens.functions.page_cells import (
    HTML_BYTES_PER_PART,
    extract_listing_cells,
    profile_cells,
)
from cohortlens.functions.urls import is_listing_url, listing_country
from cohortlens.operators.cleaning import FETCH_ORDER
from cohortlens.session import default_settings
from cohortlens.settings import HTTP_OK, DEFAULT_SITE, Site
from cohortlens.sources.scratch import materialize

_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(HTML_BYTES_PER_PART)
}


def is_successful_fetch() -> Column:
    """Return whether a fetch succeeded. Timeouts have a null status and count as failures."""
    return col("status").eqNullSafe(HTTP_OK)


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each URL, with all its columns and the URL's number of ``attempts``.

    A later failure does not override an earlier success. All columns are shuffled, so select the needed ones first.
    If ``html`` is included, the result is a compacted fetch log that yields the same extraction results.
    """
    other_cols = [name for name in fetches.columns if name not in ("url", *FETCH_ORDER)]
    latest_fetch = F.max(when(is_successful_fetch(), struct(*FETCH_ORDER, *other_cols)))
    per_url = fetches.groupBy("url").agg(
        latest_fetch.alias("latest"), count("*").alias("attempts")
    )
    return per_url.filter(col("latest").isNotNull()).select(
        "url", "latest.*", "attempts"
    )


def parse_listings(fetches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Parse successful fetches of directory pages, replacing the HTML with the extracted ``listing`` cells."""
    return _parse_successful_fetches(
        fetches.filter(is_listing_url(col("url"), site)), _listing_column(site)
    )


def parse_profiles(fetches: DataFrame, with_history: bool = True) -> DataFrame:
    """Parse successful fetches, replacing the HTML with the extracted ``profile`` cells."""
    return _parse_successful_fetches(fetches, _profile_column(with_history))


def parse_pages(
    fetches: DataFrame, site: Site = DEFAULT_SITE, with_history: bool = True
) -> DataFrame:
    """Combine ``parse_listings`` and ``parse_profiles`` in a single pass over the HTML.

    Every page is also parsed as a profile, since only the directory identifies which URLs are accounts.
    """
    return _parse_successful_fetches(
        fetches, _listing_column(site), _profile_column(with_history)
    )


def materialize_parsed(parsed: DataFrame, purpose: str) -> DataFrame:
    """Materialize parsed rows, using small Arrow batches to limit the HTML sent to Python workers at a time."""
    with default_settings(parsed.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return materialize(parsed, purpose)


def _listing_column(site: Site) -> Column:
    html = when(is_listing_url(col("url"), site), col("html"))
    return extract_listing_cells(html, listing_country(col("url"), site)).alias(
        "listing"
    )


def _profile_column(with_history: bool) -> Column:
    return profile_cells(col("html"), with_history).alias("profile")


def _parse_successful_fetches(fetches: DataFrame, *parsed_cols: Column) -> DataFrame:
    pages = fetches.filter(is_successful_fetch()).select("url", *FETCH_ORDER, "html")
    # Parsing is CPU-bound. An input with fewer partitions than cores is small enough to repartition cheaply.
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < parallelism:
        pages = pages.repartition(parallelism, "fetch_id")
    return pages.select("url", *FETCH_ORDER, *parsed_cols)
