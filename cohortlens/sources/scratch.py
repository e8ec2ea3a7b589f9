"""Materialization of intermediate tables in the cluster's shared directory.

Results that are reused by several steps or across iterations are written there once. Unlike caching, this
survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics. Lazily evaluated
DataFrames may read the files at any time, so they are retained until the application that wrote them exits.
"""

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return posixpath.join(
        get_shared_dir(spark), "cohortlens", f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in the shared directory and return a DataFrame backed by those files."""
    spark = rows.sparkSession
    scratch_path = make_scratch_path(spark, purpose)
    rows.write.parquet(scratch_path, compression=compression)
    files.delete_on_exit(spark, scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)
