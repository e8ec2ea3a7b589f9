"""Batch and streaming readers for the input tables, using their declared schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cohortlens.schemas import INPUT_SCHEMAS

# Approximate input size per micro-batch when processing a backlog, which limits reprocessing after a failure.
BYTES_PER_BATCH = 64 * 2**30


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, ...]:
    """Read multiple input tables in the given order."""
    return tuple(read_table(spark, data_dir, name) for name in names)


def read_members_and_activity(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    """Read ``members`` and ``activity``, the inputs to most operators."""
    return read_tables(spark, data_dir, "members", "activity")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream of both existing and newly added files."""
    # The file stream source rejects a single-file path but accepts a glob, which matches a file or a directory.
    pattern = posixpath.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)
