"""Engagement segmentation: k-means clustering of accounts by solve volume and frequency."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from cohortlens.operators.accounts import TOTAL_COLUMNS, solve_total_aggregates, tally
from cohortlens.sources.scratch import materialize

FEATURE_COLUMNS = (*TOTAL_COLUMNS, "active_days")


def segment_members(activity: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each account's totals and ``segment``, numbered from 1 in ascending order of mean points.

    Features are log-transformed and standardised so that a few very large accounts do not dominate.
    """
    per_day = tally(activity, "link", "event_date")
    per_account = per_day.groupBy("link").agg(
        *solve_total_aggregates(per_day), count("event_date").alias("active_days")
    )
    totals = materialize(per_account, "account-totals")
    features = _standardise_features(totals)
    # Most accounts are small and similar, so deduplicate the feature vectors and weight them by account count.
    weighted = totals.groupBy(array(*features).alias("position")).agg(
        count("*").alias("accounts")
    )
    feature_vectors = materialize(weighted, "positions")
    num_clusters = min(segments, feature_vectors.count())
    if num_clusters < 2:
        return totals.withColumn("segment", lit(1))

    kmeans = KMeans(
        k=num_clusters,
        weightCol="accounts",
        initSteps=num_clusters - 1,
        tol=0.01,
        maxIter=100,
        seed=seed,
    )
    model = kmeans.fit(
        feature_vectors.select(
            array_to_vector(col("position")).alias("features"), "accounts"
        )
    )
    cluster = _nearest_centroid(features, model.clusterCenters())
    cluster_means = (
        totals.groupBy(cluster.alias("cluster"))
        .agg(avg("points").alias("mean"))
        .collect()
    )
    sorted_clusters = [
        row["cluster"]
        for row in sorted(cluster_means, key=lambda row: (row["mean"], row["cluster"]))
    ]
    return totals.withColumn(
        "segment", array_position(lit(sorted_clusters), cluster).cast("int")
    )


def _standardise_features(totals: DataFrame) -> list[Column]:
    """Return expressions for the log-transformed features, scaled to mean 0 and variance 1 over ``totals``."""
    log_features = [log1p(greatest(col(name), lit(0))) for name in FEATURE_COLUMNS]
    stats = totals.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    return [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = array(
        *(
            sum((value - float(coord)) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances))
