"""Update the stored members, activity and yearly metrics after a re-crawl.

Each table is replaced in one commit and each step is idempotent, so the whole refresh can be retried after a
failure. Each version's files also record the change applied to each row, in an audit column that is not
part of the table's schema. A no-op merge skips the write and returns the result of the last merge that made changes,
so a retry still shows which rows were restated.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from cohortlens.operators.accounts import account_years
from cohortlens.operators.cleaning import clean_members, dedup_activity
from cohortlens.operators.merging import merge_rows, replace_histories
from cohortlens.operators.metrics import yearly_metrics
from cohortlens.schemas import (
    ACTIVITY_SCHEMA,
    MEMBERS_SCHEMA,
    STRING,
    YEARLY_METRICS_SCHEMA,
)
from cohortlens.session import run_concurrently
from cohortlens.settings import AS_OF_YEAR, DEFAULT_SITE, Site
from cohortlens.sources.scratch import materialize
from cohortlens.sources.stored_table import StoredTable, publish_table


@dataclass(frozen=True)
class Warehouse:
    """The three versioned tables updated by each re-crawl."""

    members: StoredTable
    activity: StoredTable
    yearly_metrics: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, warehouse_dir: str) -> "Warehouse":
        """Return the warehouse rooted at ``warehouse_dir``. Its tables need not exist yet."""
        schemas = {
            "members": MEMBERS_SCHEMA,
            "activity": ACTIVITY_SCHEMA,
            "yearly_metrics": YEARLY_METRICS_SCHEMA,
        }
        return cls(
            *(
                StoredTable(spark, posixpath.join(warehouse_dir, name), schema)
                for name, schema in schemas.items()
            )
        )

    def seed(
        self, members: DataFrame, activity: DataFrame, as_of_year: int = AS_OF_YEAR
    ) -> None:
        """Create any missing tables from saved ``members`` and ``activity``."""
        run_concurrently(
            members.sparkSession,
            [
                lambda: self.members.create(members.distinct()),
                lambda: self.activity.create(activity),
                lambda: self.yearly_metrics.create(
                    yearly_metrics(members, activity, as_of_year=as_of_year)
                ),
            ],
        )

    def refresh(
        self,
        raw_profiles: DataFrame,
        raw_activity: DataFrame,
        site: Site = DEFAULT_SITE,
        as_of_year: int = AS_OF_YEAR,
    ) -> DataFrame:
        """Apply a re-crawl to all three tables, and return the result of ``refresh_yearly_metrics``."""
        members, activity = run_concurrently(
            raw_profiles.sparkSession,
            [
                lambda: upsert_members(self.members, raw_profiles, site),
                lambda: refresh_activity(self.activity, raw_activity),
            ],
        )
        return refresh_yearly_metrics(
            self.yearly_metrics, members, activity, as_of_year
        )


def upsert_members(
    table: StoredTable, raw_profiles: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Insert new accounts, update re-crawled ones and keep the rest. Return the rows with their ``action``."""
    return _merge_into(
        table, clean_members(raw_profiles, site), ["link"], keep_unmatched=True
    )


def refresh_activity(table: StoredTable, raw_activity: DataFrame) -> DataFrame:
    """Replace the histories of re-crawled accounts. Return the rows with their ``source``."""
    recrawled = materialize(
        dedup_activity(raw_activity).select(*ACTIVITY_SCHEMA.names), "recrawled"
    )
    return publish_table(replace_histories(table.read(), recrawled), table.root)


def refresh_yearly_metrics(
    table: StoredTable,
    members: DataFrame,
    activity: DataFrame,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Recompute the metrics and delete years that no longer exist. Return the rows with their ``action``."""
    current_metrics = yearly_metrics(members, activity, as_of_year=as_of_year)
    return _merge_into(
        table, current_metrics, ["country_id", "year"], keep_unmatched=False
    )


def restate_yearly_metrics(
    table: StoredTable,
    members: DataFrame,
    activity: DataFrame,
    raw_profiles: DataFrame,
    raw_activity: DataFrame,
    site: Site = DEFAULT_SITE,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Run ``refresh_yearly_metrics`` for a re-crawl without rewriting the saved ``members`` and ``activity``.

    Histories are replaced as yearly aggregates rather than individual solves. If the table does not exist, it is
    initialized with the metrics from before the re-crawl.
    """
    yearly_totals = (
        account_years(solves) for solves in (activity, dedup_activity(raw_activity))
    )
    saved_totals, recrawled_totals = run_concurrently(
        table.spark, [partial(materialize, df, "account-years") for df in yearly_totals]
    )
    table.create(yearly_metrics(members, saved_totals, as_of_year=as_of_year))
    merged_members = merge_rows(
        members.distinct(),
        clean_members(raw_profiles, site),
        ["link"],
        keep_unmatched=True,
    )
    return refresh_yearly_metrics(
        table,
        merged_members,
        replace_histories(saved_totals, recrawled_totals),
        as_of_year,
    )


def _merge_into(
    table: StoredTable,
    incoming: DataFrame,
    merge_keys: Sequence[str],
    keep_unmatched: bool,
) -> DataFrame:
    action = col("action")
    last_merge = replace(
        table, schema=StructType([*table.schema, StructField("action", STRING)])
    ).read()
    if not last_merge.filter(action.isNotNull()).isEmpty():
        incoming = materialize(incoming, "incoming")
        changes = merge_rows(
            table.read(), incoming, merge_keys, keep_unmatched=False
        ).filter(action != "unchanged")
        if changes.isEmpty() and (
            keep_unmatched or incoming.count() == last_merge.count()
        ):
            return last_merge
    return publish_table(
        merge_rows(table.read(), incoming, merge_keys, keep_unmatched), table.root
    )
