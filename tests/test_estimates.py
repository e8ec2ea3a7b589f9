"""Tests that approximate results stay within their stated error bounds."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from cohortlens.operators import sketches
from cohortlens.queries import estimates
from cohortlens.queries.catalog import load_sql_definitions
from cohortlens.sources.stored_table import StoredTable
from tests.support import read_records, rows


def test_active_members_are_estimated_from_stored_sketches(spark, data_dir, tmp_path):
    links_by_group = defaultdict(list)
    for row in read_records(data_dir, "activity"):
        if row["year"] is not None:
            for country in (str(row["country_id"]), "all"):
                for period in (str(row["year"]), "all"):
                    links_by_group[country, period].append(row["link"])
    query_rows = rows(
        estimates.approx_active_members(spark, str(data_dir), str(tmp_path))
    )
    stored_sketches = StoredTable(
        spark, str(tmp_path), sketches.ACTIVE_SKETCH_SCHEMA
    ).read()
    for actual in (query_rows, rows(sketches.approx_active_members(stored_sketches))):
        assert [row[:3] for row in actual] == sorted(
            (*key, len(links)) for key, links in links_by_group.items()
        )
        for country, period, _, estimate in actual:
            exact = len(set(links_by_group[country, period]))
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    activity = spark.range(600_000).select(
        lit(1).alias("country_id"),
        (col("id") % 2).alias("year"),
        (col("id") % 299_999).cast("string").alias("link"),
    )
    account_sketches = sketches.build_active_account_sketches(activity)
    assert account_sketches.agg(F.max(length("accounts_sketch"))).first()[0] < 17_000
    assert (
        abs(rows(sketches.approx_active_members(account_sketches))[-1][3] - 299_999)
        < 0.03 * 299_999
    )


def assert_heavy_hitters(actual, counts):
    totals = Counter()
    for (country, _), count in counts.items():
        totals[country] += count
    assert {row[:2] for row in actual} >= {
        key for key, count in counts.items() if 50 * count >= totals[key[0]]
    }
    for country, link, estimate, total in actual:
        assert total == totals[country]
        assert counts[country, link] >= 0.015 * total
        assert abs(estimate - counts[country, link]) <= 0.0025 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        (row["country_id"], row["link"]) for row in read_records(data_dir, "activity")
    )
    assert_heavy_hitters(
        rows(estimates.approx_heavy_accounts(spark, str(data_dir))), counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    """One link has exactly 2%, all in the first partition; another is spread evenly; a third is below the threshold."""
    row_id = col("id")
    link = (
        when(row_id < 4000, "burst")
        .when(row_id % 40 == 0, "steady")
        .when(row_id % 120 == 1, "light")
    )
    activity = spark.range(0, 200_000, numPartitions=16).select(
        lit(1).alias("country_id"), link.otherwise(row_id.cast("string")).alias("link")
    )
    actual = rows(sketches.approx_heavy_hitters(activity))
    assert [link for _, link, *_ in actual] == ["burst", "steady"]
    assert_heavy_hitters(actual, Counter(rows(activity)))
