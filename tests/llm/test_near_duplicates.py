"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, udf, unhex, when

from cohortlens.llm import definitions, near_duplicates, queries, tiles
from cohortlens.llm.near_duplicates import DEFAULT_SETTINGS, NearDuplicateSettings
from cohortlens.llm.tiles import ComparisonSpec, cluster_within_groups
from tests.llm.support import (
    assert_columns_match_sql,
    column,
    make_corpus_df,
    generate_random_words,
)
from tests.support import rows


def reference_components(texts):
    shingle_sets = [
        set(zip(*(text.split()[shift:] for shift in range(5)))) for text in texts
    ]
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if component_ids[i] != component_ids[j] and 100 * len(left & right) >= 75 * len(
            left | right
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def test_components_match_reference_sql(spark, corpus_dir):
    result_df = queries.near_duplicate_components(spark, str(corpus_dir))
    assert_columns_match_sql(
        result_df, definitions.NEAR_DUPLICATE_COMPONENTS_SQL, corpus_dir
    )


def test_large_clusters_chains_and_borderline_pairs_match_reference(scattered):
    rng = random.Random(1)
    base_words = generate_random_words(rng, 120)
    chain_words = generate_random_words(rng, 700)

    def mutate_base(num_edits):
        replacements = dict(
            zip(
                rng.sample(range(len(base_words)), num_edits),
                generate_random_words(rng, num_edits),
            )
        )
        return [
            replacements.get(position, word) for position, word in enumerate(base_words)
        ]

    cluster = [mutate_base(rng.randint(0, 6)) for _ in range(120)]
    # Each outlier matches only one peripheral cluster member, so the initial tile assignment is unlikely to pair them.
    outliers = [words + ["more"] for words in cluster[:40]]
    chain = [chain_words[start : start + 104] for start in range(0, 500, 10)]
    # In each triple, the first text shares exactly 75 of the second's 100 shingles and the third shares 74.
    originals = [generate_random_words(rng, 104) for _ in range(15)]
    borderline = [
        part for words in originals for part in (words[:79], words, words[-78:])
    ]
    texts = [" ".join(words) for words in cluster + outliers + chain + borderline]
    rng.shuffle(texts)
    result_df = near_duplicates.find_near_duplicates(
        make_corpus_df(scattered, texts), replace(DEFAULT_SETTINGS, tile_seats=12)
    )
    assert column(result_df, "component_id") == reference_components(texts)


def test_templated_pages_scale_linearly_and_match_reference(spark, monkeypatch):
    rng = random.Random(3)
    comparison_count = spark.sparkContext.accumulator(0)
    long_template = generate_random_words(rng, 84)
    short_template = generate_random_words(rng, 64)

    def add_comparison_counter(compare):
        def wrapper(settings, data, offsets):
            comparison_count.add((len(offsets) - 1) ** 2)
            return compare(settings, data, offsets)

        return wrapper

    for name in ("_similar_sets", "_within_radius"):
        monkeypatch.setattr(
            near_duplicates,
            name,
            add_comparison_counter(getattr(near_duplicates, name)),
        )

    def count_comparisons(num_pages):
        # Pairwise Jaccard similarity is 0.67 for pages of the long template and 0.43 for the short one.
        pages = [
            words + generate_random_words(rng, 104 - len(words))
            for words in (long_template, short_template)
            for _ in range(num_pages)
        ]
        # Add a few near duplicates, plus short pages connected only through a page that is almost all template.
        pages += [words[:-3] for words in pages[:: num_pages // 5]]
        pages += [
            long_template + generate_random_words(rng, num_extra)
            for num_extra in (8, 16, 17, 18)
        ]
        texts, comparison_count.value = list(map(" ".join, pages)), 0
        result_df = near_duplicates.find_near_duplicates(
            make_corpus_df(spark, texts), replace(DEFAULT_SETTINGS, tile_seats=10)
        )
        assert column(result_df, "component_id") == reference_components(texts)
        return comparison_count.value

    assert count_comparisons(1000) <= 2.5 * count_comparisons(500)


def test_duplicate_rows_and_skewed_id_cluster_without_tile_overflow(spark):
    rng = random.Random(2)
    texts = [
        " ".join(words[:size])
        for words in (generate_random_words(rng, 40) for _ in range(10))
        for size in (39, 40)
    ]
    docs_df = make_corpus_df(spark, texts)
    range_df = spark.range(40_000)
    skewed_df = range_df.select(
        lit(0), when(col("id") % 2 == 0, texts[0]).otherwise(col("id").cast("string"))
    )
    result_df = near_duplicates.find_near_duplicates(
        docs_df.union(docs_df).union(skewed_df)
    )
    expected = [
        (doc_id, doc_id - doc_id % 2, 2 if doc_id else 40_002) for doc_id in range(20)
    ]
    assert rows(result_df.groupBy("doc_id", "component_id").count()) == expected


@pytest.mark.parametrize(
    "settings",
    [
        DEFAULT_SETTINGS,
        NearDuplicateSettings(chunks=6, chunk_symbols=6, chunk_errors=2),
    ],
)
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, settings):
    rng, signatures = np.random.default_rng(0), []
    for pair_index in range(200):
        original = rng.integers(
            2**16, size=(settings.chunks, settings.chunk_symbols)
        ).astype("<u2")
        # Worst case: all chunks but one exceed the error limit by one. Odd pairs get an extra error in another chunk.
        errors = np.full(settings.chunks, settings.chunk_errors + 1)
        errors[rng.choice(settings.chunks, 2, replace=False)] += [-1, pair_index % 2]
        error_mask = rng.permuted(
            np.arange(settings.chunk_symbols) < errors[:, None], axis=1
        )
        signatures += [original.tobytes(), (original ^ error_mask).tobytes()]
    clusters_df = near_duplicates.cluster_by_hamming_distance(
        make_corpus_df(spark, [""] * 400, "member", signature=signatures), settings
    )
    assert rows(clusters_df) == [
        (first_id + offset, first_id)
        for first_id in range(0, 400, 4)
        for offset in (0, 1)
    ]


def test_large_duplicate_group_scales_linearly_with_bounded_tiles(spark):
    comparison_count = spark.sparkContext.accumulator(0)
    group_size = 30_000
    tile_size = 50

    def match_all_pairs(_, offsets):
        num_members = len(offsets) - 1
        assert num_members < 2 * tile_size
        comparison_count.add(num_members**2)
        return np.ones((num_members, num_members), bool)

    members_df = spark.range(group_size).select(
        lit(7).cast("long").alias("group"), col("id").alias("member")
    )
    comparison = ComparisonSpec(members_df.select("member"), lit(b"x"), match_all_pairs)
    weighted_df = members_df.withColumns({"label": col("member"), "weight": lit(1)})
    components_df = cluster_within_groups(weighted_df, comparison, tile_size)
    assert rows(components_df.groupBy("component").count()) == [(0, group_size)]
    assert comparison_count.value < 3 * tile_size * group_size


def test_near_duplicate_cluster_is_not_joined_once_per_key(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_lookup = near_duplicates.lookup
    joined_dfs = []
    cluster_size = 1000
    original, edits = (
        rng.integers(2**16, size=(count, DEFAULT_SETTINGS.symbols)).astype("<u2")
        for count in (1, cluster_size)
    )
    signatures = [
        signature.tobytes()
        for signature in np.where(rng.random(edits.shape) < 0.05, edits, original)
    ]
    monkeypatch.setattr(
        near_duplicates,
        "lookup",
        lambda *args: joined_dfs.append(original_lookup(*args)) or joined_dfs[-1],
    )
    clusters_df = near_duplicates.cluster_by_hamming_distance(
        make_corpus_df(spark, [""] * cluster_size, "member", signature=signatures)
    )
    assert rows(clusters_df) == [(member, 0) for member in range(cluster_size)]
    assert (
        sum(df.count() for df in joined_dfs if "group" in df.columns)
        < 40 * cluster_size
    )


def test_exact_duplicate_anti_join_runs_once_across_iterations(spark, monkeypatch):
    rng = random.Random(4)
    original_lookup = near_duplicates.lookup
    row_count = spark.sparkContext.accumulator(0)
    base_words = generate_random_words(rng, 100)
    texts = [" ".join([*base_words, word]) for word in generate_random_words(rng, 40)]
    count_rows_udf = udf(
        lambda _: row_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def lookup_spy(facts, dimension, keys, how="left"):
        joined_df = original_lookup(facts, dimension, keys, how)
        return (
            joined_df.filter(count_rows_udf("member"))
            if (keys, how) == (["fingerprint"], "left_anti")
            else joined_df
        )

    monkeypatch.setattr(near_duplicates, "lookup", lookup_spy)
    result_df = near_duplicates.find_near_duplicates(
        make_corpus_df(spark, texts + texts[:5]),
        replace(DEFAULT_SETTINGS, tile_seats=10),
    )
    assert column(result_df, "component_id") == [0] * 45
    assert row_count.value == 35


def test_small_tables_are_not_written_as_one_file_per_shuffle_partition(
    spark, monkeypatch
):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    original_materialize = tiles.materialize
    materialized_dfs = []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 3 * num_cores)
    monkeypatch.setattr(
        tiles,
        "materialize",
        lambda *args: materialized_dfs.append(original_materialize(*args))
        or materialized_dfs[-1],
    )
    members_df = session.range(400).select(
        lit(7).cast("long").alias("group"), col("id").alias("member")
    )
    parity_col = unhex(F.hex(col("member") % 2))
    parity_comparison = ComparisonSpec(
        members_df.select("member"),
        parity_col,
        lambda parities, _: parities[:, None] == parities,
    )
    components_df = cluster_within_groups(
        members_df.withColumns({"label": col("member"), "weight": lit(1)}),
        parity_comparison,
        50,
    )
    assert rows(components_df.groupBy("component").count()) == [(0, 200), (1, 200)]
    assert max(len(df.inputFiles()) for df in materialized_dfs) <= num_cores


def test_keys_per_task_are_bounded(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_distinct_groups = near_duplicates._distinct_groups
    partition_sizes = []
    signatures = [
        row.tobytes()
        for row in rng.integers(2**16, size=(1000, DEFAULT_SETTINGS.symbols)).astype(
            "<u2"
        )
    ]

    def distinct_groups_spy(keys_df, *args):
        partition_sizes.extend(
            size for _, size in keys_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_distinct_groups(keys_df, *args)

    monkeypatch.setattr(near_duplicates, "KEYS_PER_TASK", 8000, raising=False)
    monkeypatch.setattr(near_duplicates, "_distinct_groups", distinct_groups_spy)
    signatures_df = make_corpus_df(
        spark, [""] * 1000, "member", signature=signatures
    ).coalesce(1)
    assert near_duplicates.cluster_by_hamming_distance(signatures_df).isEmpty()
    assert sum(partition_sizes) == 160_000 and max(partition_sizes) < 16_000
