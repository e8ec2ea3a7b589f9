"""Versioned Parquet tables with atomic overwrites and upserts, so readers never see partial writes."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.types import StructType

from cohortlens.functions.numbers import total
from cohortlens.operators.ranking import last_per_key
from cohortlens.session import run_concurrently
from cohortlens.sources import files
from cohortlens.sources.tables import empty_table
from cohortlens.sources.versions import Version, list_active_versions, new_version


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table stored in the versioned directory ``root``.

    ``key`` is required only for upserts. Rows with the same key are deduplicated by highest ``precedence``
    values, with ties going to the latest write. Each upsert writes only its own rows as a delta layer. Once there
    are ``max_changes`` deltas, the next upsert compacts the newest ones to keep reads cheap. Compaction rewrites a
    layer only when later layers add up to its size, so a full rewrite happens only when the deltas reach the base size.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    max_changes: int = 16

    def read(self) -> DataFrame:
        """Return the currently committed rows, isolated from later writes. Empty if nothing has been written."""
        return self._fold(self._layers(list_active_versions(self.spark, self.root)))

    def create(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it has no committed version."""
        if not list_active_versions(self.spark, self.root):
            self.replace(rows)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read()``."""
        self._write(rows, [], batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update ``rows`` by key. Keys must be unique within ``rows``."""
        if not self.key:
            raise ValueError("An upsert needs a table with a key.")
        active_versions = list_active_versions(self.spark, self.root)
        num_retained = (
            len(active_versions)
            if len(active_versions) <= self.max_changes
            else self._worth_keeping(active_versions)
        )
        merged_df = self._fold(
            [
                *self._layers(active_versions[num_retained:]),
                rows.select(*self.schema.names),
            ]
        )
        self._write(merged_df, active_versions[:num_retained], batch_id)

    def accumulate(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's increments to the stored totals by key. No-op if the batch was already committed."""
        active_versions = list_active_versions(self.spark, self.root)
        if active_versions and active_versions[-1].batch_id == batch_id:
            return
        combined_df = increments_df.withColumn("_changed", lit(True)).unionByName(
            self.read(), allowMissingColumns=True
        )
        sum_exprs = (
            total(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        )
        totals_df = combined_df.groupBy(*self.key).agg(
            bool_or("_changed").alias("_changed"), *sum_exprs
        )
        self.upsert(totals_df.filter("_changed"), batch_id)

    def _worth_keeping(self, active_versions: list[Version]) -> int:
        """Count the oldest layers to exclude from compaction: those larger than all later layers combined."""
        sizes = [files.size(self.spark, version.path) for version in active_versions]
        compactable_indices = (
            i for i in range(self.max_changes) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return next(compactable_indices, self.max_changes)

    def _layers(self, versions: list[Version]) -> list[DataFrame]:
        return [
            self.spark.read.schema(self.schema).parquet(version.path)
            for version in versions
        ]

    def _fold(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) <= 1:
            return layers[0] if layers else empty_table(self.spark, self.schema)
        combined_df = reduce(
            DataFrame.unionByName,
            (layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers)),
        )
        return last_per_key(combined_df, self.key, [*self.precedence, "_layer"]).drop(
            "_layer"
        )

    def _write(
        self, rows: DataFrame, base_versions: list[Version], batch_id: int | None
    ) -> None:
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        with new_version(self.spark, self.root, base_versions, batch_id) as version_dir:
            typed_df.write.parquet(version_dir)


def publish_table(rows: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at ``root`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, root, rows.schema)
    table.replace(rows)
    return table.read()


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Atomically replace the contents of ``root`` with ``tables``, one subdirectory per name, and read them back."""

    def write_table(name: str, path: str) -> DataFrame:
        tables[name].write.parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    with new_version(spark, root) as version_dir:
        write_jobs = [
            partial(write_table, name, posixpath.join(version_dir, name))
            for name in tables
        ]
        return dict(zip(tables, run_concurrently(spark, write_jobs)))


def publish_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], root: str
) -> DataFrame:
    """Publish ``metrics`` as a single-row table at ``root``. Integers are cast to long, all other values to double."""
    metric_cols = (
        lit(value).cast("long" if isinstance(value, int) else "double")
        for value in metrics.values()
    )
    return publish_table(
        spark.range(0, 1, numPartitions=1).select(*metric_cols).toDF(*metrics), root
    )
