"""Tests that skew-aware joins and rankings match their plain equivalents and keep partitions balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from cohortlens.operators import joins, ranking
from tests.support import get_physical_plan, rows


@pytest.fixture
def facts(scattered):
    """Build 6,000 rows in 24 partitions. A third are exact duplicates with hot key 0, and some have a null key."""
    row_id = col("id")
    is_hot = row_id % 3 == 0
    return scattered.range(0, 6000, numPartitions=24).select(
        when(is_hot, 0).when(row_id % 100 != 1, row_id % 500).alias("key"),
        when(is_hot, 0).otherwise(row_id).alias("fact"),
    )


@pytest.fixture
def dimension(scattered):
    return scattered.range(0, 500, 2).select(
        col("id").alias("key"), concat(lit("n"), "id").alias("name")
    )


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, how):
    salted = joins.salted_join(facts, dimension, ["key"], how, rows_per_split=100)
    assert rows(salted) == rows(facts.join(dimension, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(facts, dimension):
    assert get_max_partition_size(facts.join(dimension, "key", "left")) > 2000
    assert (
        get_max_partition_size(
            joins.salted_join(facts, dimension, ["key"], "left", rows_per_split=100)
        )
        < 1500
    )


def test_salted_join_handles_keys_beyond_max_hot_keys(facts, dimension, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    salted = joins.salted_join(
        facts, dimension, ["key"], spread_by=col("fact"), rows_per_split=2
    )
    assert rows(salted) == rows(facts.join(dimension, "key"))


@pytest.mark.parametrize(("spare_bytes", "salted"), [(0, False), (-1, True)])
def test_lookup_broadcasts_only_within_size_threshold(
    spark, monkeypatch, spare_bytes, salted
):
    facts = spark.range(4)
    dimension = spark.createDataFrame(
        [(1, "é"), (2, None), (9, "abc")], "id long, name string"
    )
    assert joins.estimate_size_bytes(dimension) == 6 * 16 + 5
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 6 * 16 + 5 + spare_bytes)
    joined = joins.lookup(facts, dimension, ["id"])
    assert ("_salt" in get_physical_plan(joined)) == salted
    assert rows(joined) == [(0, None), (1, "é"), (2, None), (3, None)]


def test_lookup_uses_salted_join_when_broadcast_is_disabled(facts, dimension):
    assert "_salt" in get_physical_plan(joins.lookup(facts, dimension, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_dimension_uses_bounded_hash_join_partitions_despite_spark_estimate(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "HASHED_BYTES", 1000)
    facts = spark.range(5000)
    dimension = spark.range(0, 4000, 2)
    joined = joins.lookup(facts, dimension, ["id"], how)
    assert "ShuffledHashJoin" in get_physical_plan(
        joined
    ) and "SortMergeJoin" not in get_physical_plan(joined)
    assert joined.rdd.getNumPartitions() >= joins.estimate_size_bytes(dimension) / 1000
    assert rows(joined) == rows(facts.join(dimension, "id", how))


def test_salted_summary_join_matches_plain_join(facts, dimension):
    assert rows(joins.salted_summary_join(facts, dimension, ["key"], "fact")) == rows(
        facts.join(dimension, "key")
    )


@pytest.fixture
def entries(scattered):
    """Build ranking input with two thirds of the rows in one group and many tied scores."""
    row_id = col("id")
    group = when(row_id % 3 > 0, 0).when(row_id % 7 > 0, row_id % 7)
    return scattered.range(4000).select(
        "id", group.alias("group"), (F.hash(row_id) % 3).alias("score")
    )


@pytest.mark.parametrize("places", [1, 1500, 4000])
def test_top_n_per_group_matches_window_row_number(entries, places):
    order = [desc("score"), asc("id")]
    expected = entries.withColumn(
        "rank", row_number().over(Window.partitionBy("group").orderBy(*order))
    )
    ranked = ranking.top_n_per_group(entries, ["group"], order, places)
    assert rows(ranked) == rows(expected.filter(col("rank") <= places))


def test_first_and_last_per_key_return_whole_rows(spark):
    df = spark.createDataFrame(
        [("a", 2, None), ("a", 1, "x"), ("b", 1, "y")],
        "key string, at int, value string",
    )
    assert rows(ranking.first_per_key(df, ["key"], ["at"])) == [
        ("a", 1, "x"),
        ("b", 1, "y"),
    ]
    assert rows(ranking.last_per_key(df, ["key"], ["at"])) == [
        ("a", 2, None),
        ("b", 1, "y"),
    ]
