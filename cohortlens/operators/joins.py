"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cohortlens.functions.names import exact_column, unique_column_name
from cohortlens.functions.numbers import coalesce_zero

# A table is broadcast only if its measured size is within this limit.
BROADCAST_BYTES = 32 * 2**20

# Larger tables are repartitioned so that each task builds a hash table of about this size.
HASHED_BYTES = 8 * 2**20

# Keys with more rows than this are salted across tasks. The bucket count is capped at what a cluster can use.
ROWS_PER_SALT_BUCKET = 20_000
MAX_SALT_BUCKETS = 20_000

# Only the most frequent keys are salted, which bounds the hot key list. Any other key holds under 1/10,000 of
# the rows and is joined without salting.
MAX_HOT_KEYS = 10_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_split: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join unaggregated ``facts`` to a ``dimension`` that has one row per key.

    The dimension is scanned first to estimate its size, so it should be cheap to read twice. A small one is
    broadcast, which avoids shuffling the facts; a large one uses a shuffled hash join with bounded partition sizes
    and hot keys salted as in ``salted_join``. Either way the facts are streamed, so no task sorts or buffers them.
    """
    size_bytes = estimate_size_bytes(dimension)
    if _is_broadcast_enabled(dimension) and size_bytes <= BROADCAST_BYTES:
        return facts.join(broadcast(dimension), list(keys), how)
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * max(
        math.ceil(size_bytes / HASHED_BYTES / parallelism), 1
    )
    *salted_dfs, salt_col = _add_salt_key(
        facts, dimension, list(keys), None, rows_per_split
    )
    salted_facts, replicated_dimension = (
        df.repartition(num_partitions, *keys, salt_col) for df in salted_dfs
    )
    return salted_facts.join(
        replicated_dimension.hint("shuffle_hash"), [*keys, salt_col], how
    ).drop(salt_col)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the estimated table size is at most ``BROADCAST_BYTES``."""
    return _is_broadcast_enabled(rows) and estimate_size_bytes(rows) <= BROADCAST_BYTES


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate a table's in-memory size: 16 bytes per value, plus the length of each string, binary or nested value."""
    lengths = [
        coalesce_zero(octet_length(col(field.name).cast("string")))
        for field in rows.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, StructType, ArrayType, MapType)
        )
    ]
    row_bytes = sum(lengths, lit(16 * len(rows.columns)).cast("long"))
    return rows.agg(coalesce_zero(F.sum(row_bytes))).first()[0]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Column | None = None,
    rows_per_split: int = ROWS_PER_SALT_BUCKET,
    num_partitions: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left`` to distribute them across tasks.

    Left rows of a hot key are assigned to salt buckets by ``spread_by``, and its right rows are replicated to each
    bucket. The default salt hashes the row content and input partition ID, which separates even identical rows
    and, unlike a random salt, is deterministic across task retries.

    Spark broadcasts or coalesces small inputs, which defeats the salting. When small inputs produce a large
    result, set ``num_partitions`` to prevent that.
    """
    salted_left, replicated_right, salt_col = _add_salt_key(
        left, right, list(keys), spread_by, rows_per_split
    )
    if num_partitions:
        salted_left = salted_left.repartition(num_partitions, *keys, salt_col).hint(
            "merge"
        )
    return salted_left.join(replicated_right, [*keys, salt_col], how).drop(salt_col)


def salted_summary_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join ``rows`` to a ``summary`` of their few large groups, without running a job to detect hot keys.

    Every group is treated as hot: its rows are salted by the ``spread_by`` column into one bucket per core,
    and its summary row is replicated to each bucket.
    """
    num_buckets = rows.sparkSession.sparkContext.defaultParallelism
    salted_rows = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(num_buckets)))
    replicated_summary = summary.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted_rows.join(replicated_summary, [*keys, "_salt"]).drop("_salt")


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _add_salt_key(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    spread_by: Column | None,
    rows_per_split: int,
) -> tuple[DataFrame, DataFrame, str]:
    """Add a salt column that splits the hot keys of ``left``, and return both sides and the column's name."""
    salt_col, num_buckets_col = (
        unique_column_name(name, left, right) for name in ("_salt", "_splits")
    )
    hot_keys = broadcast(
        left.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > rows_per_split)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            least(ceil(col("_rows") / rows_per_split), lit(MAX_SALT_BUCKETS)).alias(
                num_buckets_col
            ),
        )
    )
    num_buckets = coalesce(num_buckets_col, lit(1))
    # Spark cannot hash maps.
    hashable_cols = (
        exact_column(name) for name, dtype in left.dtypes if "map<" not in dtype
    )
    salted_left = (
        left.withColumn(
            salt_col,
            (
                F.hash(spark_partition_id(), *hashable_cols)
                if spread_by is None
                else spread_by
            ),
        )
        .join(hot_keys, keys, "left")
        .withColumn(salt_col, pmod(salt_col, num_buckets))
    )
    replicated_right = right.join(hot_keys, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_left.drop(num_buckets_col),
        replicated_right.drop(num_buckets_col),
        salt_col,
    )
