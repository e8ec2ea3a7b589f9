"""Approximate aggregations using mergeable sketches, for when an exact result would shuffle every account."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)
from pyspark.sql.types import BinaryType

from cohortlens.operators.distribution import CUMULATIVE_POINTS_COLUMN
from cohortlens.schemas import INT, LONG, table

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

ACTIVE_SKETCH_SCHEMA = table(
    country_id=LONG, year=INT, solves=LONG, accounts_sketch=BinaryType()
)

# A frequent-items sketch with m counters has an error of at most 3.5/m times its input row count.
COUNTERS_PER_ERROR = 3.5


def approx_points_distribution(
    running_points: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate site-wide percentiles of ``member_running_points`` per year, to within ``rank_error``."""
    estimates = percentile_approx(
        CUMULATIVE_POINTS_COLUMN,
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    return running_points.groupBy("year").agg(
        count("*").alias("members"),
        F.max(CUMULATIVE_POINTS_COLUMN).alias("max_points"),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def build_active_account_sketches(activity: DataFrame) -> DataFrame:
    """Compute the solve count and a HyperLogLog sketch of active accounts per country and year."""
    return (
        activity.filter(col("year").isNotNull())
        .groupBy("country_id", "year")
        .agg(
            count("*").alias("solves"),
            hll_sketch_agg("link", SKETCH_PRECISION).alias("accounts_sketch"),
        )
    )


def approx_active_members(sketches: DataFrame) -> DataFrame:
    """Merge sketches into solve counts and estimated accounts per country and year, with ``all`` subtotals for both."""
    merged = sketches.cube("country_id", "year").agg(
        F.sum("solves").alias("solves"),
        hll_sketch_estimate(hll_union_agg("accounts_sketch")).alias("active_accounts"),
    )
    return merged.select(
        coalesce(col("country_id").cast("string"), lit("all")).alias("country"),
        coalesce(col("year").cast("string"), lit("all")).alias("period"),
        "solves",
        "active_accounts",
    )


def approx_heavy_hitters(
    activity: DataFrame, min_share: float = 0.02, max_error: float = 0.0025
) -> DataFrame:
    """Find links with at least ``min_share`` of their country's rows, using one frequent-items sketch per country.

    Estimates are accurate to within ``max_error`` times the country's row count. Every link that reaches ``min_share``
    is returned, and false positives fall short of it by at most twice ``max_error``.
    """
    share_threshold = min_share - max_error
    num_candidates = math.ceil(1 / (share_threshold - max_error))
    num_counters = math.ceil(COUNTERS_PER_ERROR / max_error)
    frequent_items = call_function(
        "approx_top_k", col("link"), lit(num_candidates), lit(num_counters)
    )
    return (
        activity.groupBy("country_id")
        .agg(count("*").alias("country_rows"), frequent_items.alias("frequent"))
        .select(
            "country_id",
            inline("frequent").alias("link", "estimated_rows"),
            "country_rows",
        )
        .filter(col("estimated_rows") >= share_threshold * col("country_rows"))
    )
