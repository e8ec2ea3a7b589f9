"""Parquet snapshots of a report's data tables, so later analyses can skip extraction."""

import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schemas import SNAPSHOT_SCHEMAS
from cohortlens.session import (
    PARTITIONED_WRITE_CONF,
    default_settings,
    run_concurrently,
)
from cohortlens.sources import files
from cohortlens.sources.tables import empty_table
from cohortlens.sources.versions import get_current_version_dir, new_version

# Activity is by far the largest table, and queries on it usually filter by year.
PARTITION_COLUMNS = {"activity": ["year"]}


def save_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], snapshot_dir: str
) -> None:
    """Atomically replace the snapshot in ``snapshot_dir`` with the ``tables`` listed in ``SNAPSHOT_SCHEMAS``.

    Missing tables and scalars are skipped. Podiums and chart data are cheap to recompute and
    are not saved.
    """
    with new_version(spark, snapshot_dir) as version_dir:
        write_snapshot_tables(spark, tables, version_dir)


def write_snapshot_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], version_dir: str
) -> dict[str, DataFrame]:
    """Write the ``tables`` listed in ``SNAPSHOT_SCHEMAS`` to an uncommitted version and read them back."""

    def write_table(name: str) -> DataFrame:
        partition_cols = PARTITION_COLUMNS.get(name)
        # Without rebalancing, every task would write a file to every partition.
        df = (
            tables[name].hint("rebalance", *partition_cols)
            if partition_cols
            else tables[name]
        )
        df.write.parquet(posixpath.join(version_dir, name), partitionBy=partition_cols)
        return _read_snapshot_table(spark, version_dir, name)

    table_names = [name for name in tables if name in SNAPSHOT_SCHEMAS]
    with default_settings(spark, PARTITIONED_WRITE_CONF):
        return dict(
            zip(
                table_names,
                run_concurrently(
                    spark, [partial(write_table, name) for name in table_names]
                ),
            )
        )


def load_snapshot(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    """Load all snapshot tables with their declared schemas, keyed by table name.

    Missing tables are returned empty and missing scalars are null. Raises
    ``FileNotFoundError`` if the directory has no committed snapshot.
    """
    version_dir = get_current_version_dir(spark, snapshot_dir, "snapshot")
    saved_names = files.children(spark, version_dir)
    return {
        name: (
            _read_snapshot_table(spark, version_dir, name)
            if name in saved_names
            else empty_table(spark, schema)
        )
        for name, schema in SNAPSHOT_SCHEMAS.items()
    }


def _read_snapshot_table(spark: SparkSession, version_dir: str, name: str) -> DataFrame:
    schema = SNAPSHOT_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(posixpath.join(version_dir, name))
    return df.select(*schema.names) if name in PARTITION_COLUMNS else df
