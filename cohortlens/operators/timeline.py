"""Convert sparse aggregates into dense time series.

Inputs already have one row per group and period, so window sizes are bounded by the number of periods.
Gaps are filled from the existing rows because a separate date spine would scan the large inputs a second time.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lead,
    posexplode,
    sequence,
    when,
)

from cohortlens.functions.names import quoted
from cohortlens.functions.numbers import count_total, total
from cohortlens.schemas import COUNT_METRICS
from cohortlens.settings import LAST_COMPLETE_YEAR

# A constant year, or a column expression evaluated per row.
Year = int | Column


def filter_year_range(
    df: DataFrame,
    first_year: Year | None = None,
    last_year: Year = LAST_COMPLETE_YEAR,
    column: str = "year",
) -> DataFrame:
    """Return the rows from ``first_year`` (if given) through ``last_year``, inclusive."""
    df = df.filter(col(column) <= last_year)
    return df if first_year is None else df.filter(col(column) >= first_year)


def merge_aggregates(
    aggregates: Sequence[DataFrame],
    by: Sequence[str],
    axes: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Merge aggregates that each contain a subset of ``measures``. A measure with no input values stays null.

    The result is partitioned by ``by``, so the other transformations in this module need no further shuffle.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    partitioned = unioned.repartition(*by) if by else unioned
    return partitioned.groupBy(*by, *axes).agg(
        *(_sum_measure(name).alias(name) for name in measures)
    )


def fill_gaps(
    sparse_df: DataFrame, by: Sequence[str], axis: str, measures: Sequence[str]
) -> DataFrame:
    """Return one row per integer from each group's minimum to maximum ``axis``, filling missing measures with 0."""
    next_period = lead(axis).over(Window.partitionBy(*by).orderBy(axis))
    ranges = sparse_df.withColumn("_until", coalesce(next_period - 1, col(axis)))
    exploded = ranges.select(
        *by, *measures, posexplode(sequence(axis, "_until")).alias("_step", axis)
    )
    fill_exprs = (
        f"if(_step = 0, coalesce({name}, 0), 0) AS {name}"
        for name in map(quoted, measures)
    )
    return exploded.selectExpr(*map(quoted, [*by, axis]), *fill_exprs)


def fill_grid(
    sparse_df: DataFrame,
    by: Sequence[str],
    axis: str,
    segment: str,
    measures: Sequence[str],
    segments_where: Column | None = None,
) -> DataFrame:
    """Return one row per combination of a group's ``axis`` and ``segment`` values, filling missing measures with 0.

    ``segment`` must have low cardinality (e.g. gender), and each combination at most one value per measure. If
    ``segments_where`` is given, only the segments of matching rows are kept; the other rows still contribute their
    ``axis`` value.
    """
    eligible_segment = (
        col(segment) if segments_where is None else when(segments_where, col(segment))
    )
    exploded = (
        sparse_df.withColumn(
            "_segments", collect_set(eligible_segment).over(Window.partitionBy(*by))
        )
        .withColumnRenamed(segment, "_own")
        .withColumn(segment, explode("_segments"))
    )
    agg_exprs = (
        f"coalesce(max(if(_own = {quoted(segment)}, {name}, NULL)), 0) AS {name}"
        for name in map(quoted, measures)
    )
    return exploded.groupBy(*by, axis, segment).agg(*map(expr, agg_exprs))


def add_running_totals(
    df: DataFrame, by: Sequence[str], axis: str, total_columns: Mapping[str, str]
) -> DataFrame:
    """Add per-group cumulative sums along ``axis``. ``total_columns`` maps each measure to its output column."""
    return df.withColumns(
        {
            name: _sum_measure(measure, by, axis)
            for measure, name in total_columns.items()
        }
    )


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``(metric, value)`` rows."""
    return df.unpivot(list(keys), list(metrics), "metric", "value")


def _sum_measure(
    measure: str, partition_by: Sequence[str] | None = None, order_by: str | None = None
) -> Column:
    return (count_total if measure in COUNT_METRICS else total)(
        measure, partition_by, order_by
    )
