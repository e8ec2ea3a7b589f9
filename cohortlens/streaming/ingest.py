"""Streaming jobs that run alongside the crawler to parse its output and monitor crawl health."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlens.functions.urls import is_profile_url
from cohortlens.operators.cleaning import (
    FETCH_ORDER,
    SOLVE_DEDUP_KEY,
    add_typed_activity_columns,
)
from cohortlens.operators.crawl import crawl_health
from cohortlens.operators.pages import parse_profiles
from cohortlens.operators.profiles import profile_summaries
from cohortlens.schemas import COUNTER_COLUMNS, DATE, LONG, STRING, TIMESTAMP_NTZ, table
from cohortlens.settings import DEFAULT_SITE, Site
from cohortlens.sources.stored_table import StoredTable
from cohortlens.streaming.runner import LiveTable, StreamJob, cached

LIVE_MEMBERS_SCHEMA = table(
    link=STRING,
    fetched_at=TIMESTAMP_NTZ,
    fetch_id=LONG,
    name=STRING,
    **dict.fromkeys(COUNTER_COLUMNS, LONG),
    signup_date=DATE,
    gender=STRING,
    activity_rows=LONG,
    points=LONG,
)
HOURLY_CRAWL_STATS_SCHEMA = table(
    hour_start=TIMESTAMP_NTZ,
    kind=STRING,
    fetches=LONG,
    succeeded=LONG,
    throttled=LONG,
    timeouts=LONG,
    failed=LONG,
)


def ingest_pages(
    fetches: DataFrame, job: StreamJob, site: Site = DEFAULT_SITE
) -> LiveTable:
    """Upsert one row per profile from its latest fetch. Late-arriving older fetches do not overwrite newer ones."""
    members_table = StoredTable(
        fetches.sparkSession,
        job.path(),
        LIVE_MEMBERS_SCHEMA,
        key=["link"],
        precedence=FETCH_ORDER,
    )

    def upsert_profiles(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_profiles(batch_df)) as parsed_df:
            members_table.upsert(profile_summaries(parsed_df, site), batch_id)

    profile_fetches_df = fetches.filter(is_profile_url(col("url"), site))
    return LiveTable(
        job.for_each_batch(profile_fetches_df, upsert_profiles), members_table.read
    )


def ingest_activity(raw_activity: DataFrame, job: StreamJob) -> LiveTable:
    """Append each solve with a non-null date to a Parquet table exactly once, deduplicating across fetches.

    Every re-crawl returns full histories, so all previously seen solves are kept in the state store. The cost of
    a micro-batch is then proportional to its size, with no need to scan the output table.
    """
    solves_df = add_typed_activity_columns(raw_activity).select(
        *SOLVE_DEDUP_KEY, "event_date", "year"
    )
    locally_deduped_df = solves_df.mapInArrow(_drop_local_duplicates, solves_df.schema)
    new_solves_df = locally_deduped_df.filter(
        col("event_date").isNotNull()
    ).dropDuplicates(list(SOLVE_DEDUP_KEY))
    query = job.start(
        new_solves_df,
        lambda writer: writer.format("parquet").option("path", job.path()),
    )
    return LiveTable(
        query,
        lambda: solves_df.sparkSession.read.schema(solves_df.schema).parquet(
            job.path()
        ),
    )


def monitor_crawl_health(fetches: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain hourly counts of successful, throttled, timed-out and failed fetches."""
    hourly_stats_table = StoredTable(
        fetches.sparkSession,
        job.path(),
        HOURLY_CRAWL_STATS_SCHEMA,
        ["hour_start", "kind"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_stats_table.accumulate(crawl_health(batch_df), batch_id)

    return LiveTable(
        job.for_each_batch(fetches.drop("html"), process_batch), hourly_stats_table.read
    )


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, as streaming deduplication sends all copies to one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
