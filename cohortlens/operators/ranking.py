"""Skew-tolerant row selection and ranking that avoids shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from cohortlens.operators.joins import lookup
from cohortlens.sources.scratch import materialize

# Up to this rank limit, Spark prunes each group before the shuffle (windowGroupLimitThreshold).
MAX_GROUP_LIMIT = 1000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _extreme_per_key(df, keys, order_by, F.max)


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. ``order_by`` must define a total order."""
    if n < MAX_GROUP_LIMIT:
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
        )
    else:
        ranked = add_row_numbers(df, groups, order_by)
    return ranked.filter(col("rank") <= n).withColumn("rank", col("rank").cast("int"))


def add_row_numbers(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. ``order_by`` must define a total order.

    A global sort splits large groups across consecutive partitions. Rows are numbered within each partition, then
    offset by the group's row count in the preceding partitions.
    """
    position_columns = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*groups, *order_by).withColumns(position_columns), "sorted"
    )
    partition_stats = sorted_df.groupBy(*groups, "_slice").agg(
        count("*").alias("_rows"), F.min("_position").alias("_start")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*groups).orderBy("_slice")
    ) - col("_rows")
    # Use a struct as the join key so that null group columns also match.
    join_key = struct(*groups, "_slice")
    offsets = partition_stats.select(
        join_key.alias("_key"), (preceding_rows + 1 - col("_start")).alias("_shift")
    )
    with_offsets = lookup(sorted_df.withColumn("_key", join_key), offsets, ["_key"])
    return with_offsets.select(
        *df.columns, (col("_position") + col("_shift")).alias("rank")
    )


def value_counts(df: DataFrame, groups: Sequence[str], value_column: str) -> DataFrame:
    """Count the occurrences (``frequency``) of each value of ``value_column`` per group.

    Exact ranks and quantiles can be derived from this histogram, which is much smaller than its input: k distinct
    non-negative integers sum to at least about k^2/2, so even 10^12 points allow only 1.4 million distinct values.
    """
    return df.groupBy(*groups, value_column).agg(count("*").alias("frequency"))


def count_above(groups: Sequence[str], value_column: str) -> Column:
    """Return an expression over ``value_counts`` output that counts the group's rows with a higher value."""
    count_at_or_above = F.sum("frequency").over(
        Window.partitionBy(*groups).orderBy(desc(value_column))
    )
    return count_at_or_above - F.sum("frequency").over(
        Window.partitionBy(*groups, value_column)
    )


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Unlike a window, partial aggregation reduces each task to one row per key before the shuffle.
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*df.columns)
