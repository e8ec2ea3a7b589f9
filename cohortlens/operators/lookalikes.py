"""Detect accounts with near-duplicate solve histories, such as secondary accounts that inflate a report.

A history is the set of (day, task) pairs of an account. Accounts with identical histories are deduplicated to
one representative. MinHash LSH then generates candidate pairs of representatives, and each candidate is verified
against the full histories, so all reported values are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    transform,
    xxhash64,
)

from cohortlens.functions.dates import activity_date
from cohortlens.operators.joins import lookup, salted_join
from cohortlens.operators.ranking import add_row_numbers
from cohortlens.operators.tasks import labelled
from cohortlens.sources.scratch import materialize

# A pair is a candidate if any band matches. The probability is 99.1% at similarity 0.8, 99.9% at 0.85 and 0.4% at 0.2.
NUM_BANDS = 12
HASHES_PER_BAND = 5

# The cost of a bucket is quadratic in its size, so large buckets are subdivided. Any that remain large, because
# their accounts really are similar, are salted across tasks.
LARGE_BUCKET_THRESHOLD = 100
ACCOUNTS_PER_SALT_BUCKET = 500


def find_similar_accounts(
    raw_activity: DataFrame, threshold: float = 0.8, min_solves: int = 10
) -> DataFrame:
    """Find pairs of accounts with at least ``min_solves`` each and a Jaccard similarity of at least ``threshold``.

    The LSH bands are tuned for thresholds of 0.8 and above; lower thresholds reduce recall.
    """
    solves = labelled(raw_activity).select(
        "link", activity_date(col("date_raw")).alias("day"), "label"
    )
    histories = materialize(solves.distinct(), "records").filter(col("day").isNotNull())
    signatures = materialize(
        _compute_minhash_signatures(histories).filter(col("size") >= min_solves),
        "signatures",
    )
    representatives = materialize(
        signatures.groupBy("fingerprint", "size", "bands").agg(
            F.min("link").alias("link"), count("*").alias("twins")
        ),
        "originals",
    )
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(
            _assign_lsh_buckets(representatives, histories, threshold), threshold
        ),
        histories,
        threshold,
    )
    self_pairs = representatives.filter(col("twins") > 1).select(
        "link", "link", "size", lit(1.0)
    )
    duplicate_groups = lookup(
        signatures,
        representatives.select("fingerprint", col("link").alias("original")),
        ["fingerprint"],
    )
    return _expand_exact_duplicates(
        similar_pairs.union(self_pairs), duplicate_groups.select("original", "link")
    )


def _compute_minhash_signatures(histories: DataFrame) -> DataFrame:
    """Compute the ``size``, 128-bit ``fingerprint`` and MinHash ``bands`` of each account's history."""
    hashed_solves = histories.select("link", xxhash64("day", "label").alias("solve"))
    minhashes = [
        F.min(xxhash64(lit(seed), "solve"))
        for seed in range(NUM_BANDS * HASHES_PER_BAND)
    ]
    bands = [
        xxhash64(lit(band), *minhashes[band::NUM_BANDS]) for band in range(NUM_BANDS)
    ]
    fingerprint_parts = [
        F.hex(bit_xor(xxhash64(lit(part), "solve"))) for part in ("high", "low")
    ]
    return hashed_solves.groupBy("link").agg(
        count("*").alias("size"),
        concat_ws("-", *fingerprint_parts).alias("fingerprint"),
        array(*bands).alias("bands"),
    )


def _assign_lsh_buckets(
    representatives: DataFrame, histories: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per account and LSH ``bucket``, with the ``size`` of the account's history.

    Dissimilar accounts can collide in one large bucket, for example when a class did the same homework. Such
    buckets are subdivided by each account's rarest solves (prefix filtering). Results are unaffected, as similar
    histories must share one (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
    """
    band_buckets = representatives.select(
        explode("bands").alias("bucket"), "link", "size"
    )
    large_buckets = (
        band_buckets.groupBy("bucket")
        .count()
        .filter(col("count") > LARGE_BUCKET_THRESHOLD)
    )
    if large_buckets.isEmpty():
        return band_buckets
    grouped_by_account = lookup(
        band_buckets, large_buckets, ["bucket"], "inner"
    ).groupBy("link", "size")
    large_bucket_accounts = materialize(
        grouped_by_account.agg(collect_list("bucket").alias("buckets")), "crowd"
    )
    large_bucket_histories = lookup(
        histories, large_bucket_accounts.select("link", "size"), ["link"], "inner"
    )
    solves = materialize(
        large_bucket_histories.select(
            xxhash64("day", "label").alias("solve"), "link", "size"
        ),
        "solves",
    )
    with_frequency = lookup(solves, solves.groupBy("solve").count(), ["solve"])
    ranked = add_row_numbers(with_frequency, ["link"], [col("count"), col("solve")])
    # A solve is in the prefix if the history could still reach the threshold without any of its rarer solves.
    prefix_solves = ranked.filter(
        (col("size") - col("rank") + 1) / col("size") >= threshold
    )
    sub_bucket = explode(
        transform("buckets", lambda bucket: xxhash64(bucket, "solve"))
    ).alias("bucket")
    split_buckets = lookup(
        prefix_solves, large_bucket_accounts.drop("size"), ["link"], "inner"
    ).select(sub_bucket, "link", "size")
    return materialize(
        lookup(band_buckets, large_buckets, ["bucket"], "left_anti").unionByName(
            split_buckets
        ),
        "buckets",
    )


def _generate_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs that share a bucket and whose sizes allow a similarity of ``threshold``."""
    left, right = (
        buckets.toDF("bucket", f"link_{side}", f"size_{side}") for side in ("a", "b")
    )
    pairs = _salted_pair_join(left, right, "bucket", "link_a")
    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    return (
        pairs.filter((col("link_a") < col("link_b")) & (size_ratio >= threshold))
        .drop("bucket")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, histories: DataFrame, threshold: float
) -> DataFrame:
    """Keep candidates whose exact similarity reaches ``threshold``. Histories are joined by row, never as arrays."""
    left_solves = salted_join(
        histories.withColumnRenamed("link", "link_a"), candidates, ["link_a"]
    )
    similarity = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return (
        left_solves.join(
            histories.withColumnRenamed("link", "link_b"), ["link_b", "day", "label"]
        )
        .groupBy("link_a", "link_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .select("link_a", "link_b", "shared", similarity.alias("similarity"))
        .filter(col("similarity") >= threshold)
    )


def _expand_exact_duplicates(
    pairs: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Expand each pair of representatives, including self-pairs, into pairs of the accounts they represent."""
    left_expanded = materialize(
        duplicate_groups.toDF("link_a", "twin_a").join(pairs, "link_a"), "lookalikes"
    )
    expanded = _salted_pair_join(
        left_expanded, duplicate_groups.toDF("link_b", "twin_b"), "link_b", "twin_a"
    )
    is_unique_pair = (col("link_a") != col("link_b")) | (col("twin_a") < col("twin_b"))
    return expanded.filter(is_unique_pair).select(
        least("twin_a", "twin_b").alias("link_a"),
        greatest("twin_a", "twin_b").alias("link_b"),
        "shared",
        "similarity",
    )


def _salted_pair_join(
    left: DataFrame, right: DataFrame, join_key: str, account_col: str
) -> DataFrame:
    """Join on ``join_key``, salting the hot keys of ``left`` by ``account_col`` to distribute them across tasks."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_join(
        left,
        right,
        [join_key],
        "inner",
        xxhash64(account_col),
        ACCOUNTS_PER_SALT_BUCKET,
        num_partitions,
    )
