"""Tests for repeated-passage removal against a brute-force window count, and for the suffix sort components."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm import queries, suffix_runs
from cohortlens.llm.repeated_passages import SortLayout, remove_repeated_passages
from cohortlens.llm.suffix_runs import (
    front_encode,
    front_decode,
    merge_runs,
    build_sorted_run,
)
from cohortlens.llm.suffix_sampling import (
    iter_minimizer_spans,
    hash_kmers,
    build_frequent_kmer_table,
)
from cohortlens.llm.words import lengths_to_offsets
from tests.llm.support import by_id, make_corpus_df, generate_random_words
from tests.support import read_records, rows

KEYS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes),
    min_size=1,
    max_size=8,
)


def reference_removal(texts, window):
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def collect_removals(result_df):
    return [
        ([(span["start"], span["end"]) for span in row["removed"]], row["kept_bytes"])
        for row in by_id(result_df)
    ]


def make_sorted_run(keys):
    return build_sorted_run(
        keys,
        [key[::-1] for key in keys],
        np.array([[len(key), -1, 2**40] for key in keys]),
    )


def test_query_matches_brute_force_window_count(spark, corpus_dir):
    documents = sorted(
        read_records(corpus_dir, "documents"), key=lambda document: document["doc_id"]
    )
    expected = []
    for document, (spans, kept_bytes) in zip(
        documents, reference_removal([document["text"] for document in documents], 200)
    ):
        size = len((document["text"] or "").encode())
        expected.append(
            (
                document["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert rows(queries.repeated_passages(spark, str(corpus_dir))) == expected


@pytest.mark.parametrize("window", [1, 9, 24, 200])
def test_multilevel_sort_with_small_runs_matches_reference(scattered, window):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("ab\0é", k=rng.randint(1, 2 * window))) for _ in range(12)
    ]
    texts = [
        "".join(
            rng.choice([*fragments, *rng.choices("ab\0é", k=12)])
            for _ in range(rng.randint(0, 9))
        )
        for _ in range(80)
    ]
    total_bytes = sum(len(text.encode()) for text in texts)
    layout = SortLayout(
        run_suffixes=20, bucket_bytes=total_bytes // 20, fan_out=3, sample_step=2
    )
    assert len(layout.range_widths(total_bytes)) == 4
    assert collect_removals(
        remove_repeated_passages(make_corpus_df(scattered, texts), window, layout)
    ) == reference_removal(texts, window)


def test_repeat_requires_full_window_within_one_document(spark):
    rng = random.Random(1)
    exact, short, split = (
        "".join(generate_random_words(rng, 30))[:size] for size in (200, 199, 200)
    )
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        split,
        split[:100],
        split[100:],
    ]
    texts += ["z" * 200, "y" * 201]
    result_rows = by_id(remove_repeated_passages(make_corpus_df(spark, texts)))
    assert [row["text"] for row in result_rows] == ["12", "34", *texts[2:-1], ""]


def test_long_and_periodic_texts_match_reference(spark):
    rng = random.Random(2)
    prose = " ".join(generate_random_words(rng, 30_000))
    texts = [prose + prose[65_000:66_000], "\n" * 300_000 + "end", "ab" * 40_000]
    assert collect_removals(
        remove_repeated_passages(make_corpus_df(spark, texts))
    ) == reference_removal(texts, 200)


def test_handles_nulls_duplicate_ids_and_column_name_collisions(spark):
    passage, other_passage = (
        " ".join(generate_random_words(random.Random(seed), 25)) for seed in (3, 4)
    )
    input_rows = [
        (1, None),
        (2, ""),
        (3, other_passage),
        (3, other_passage),
        (None, f"é{passage}à"),
        (None, f"©{passage}â"),
        (3, "x"),
    ]
    docs_df = spark.createDataFrame(input_rows, "doc_id long, text string")
    docs_df = docs_df.selectExpr(
        "*", "7 AS _owner", "8 AS _spans", "9 AS removed", "10 AS `a.b`", "11 AS owner"
    )
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [*docs_df.columns, "kept_bytes"]
    assert rows(result_df.select("_owner", "_spans", "`a.b`", "owner").distinct()) == [
        (7, 8, 10, 11)
    ]
    assert rows(result_df, "doc_id", "text", "kept_bytes") == [
        *[
            (None, "", b"\xc2\xa2"),
            (None, "", b"\xc3\xa0"),
            (1, None, b""),
            (2, "", b""),
        ],
        *[(3, "", b""), (3, "", b""), (3, "x", b"x")],
    ]
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_frequent_kmers_are_not_selected_as_minimizers():
    rng = random.Random(5)
    boilerplate = " ".join(generate_random_words(rng, 15))
    texts = [
        " ".join(
            [
                *generate_random_words(rng, 20),
                boilerplate,
                *generate_random_words(rng, 20),
            ]
        ).encode()
        for _ in range(300)
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    hashes, counts = np.unique(hash_kmers(data, 32), return_counts=True)

    def get_max_group_size(frequent_hashes):
        spans = np.vstack(
            list(
                iter_minimizer_spans(
                    data, offsets, 200, build_frequent_kmer_table(frequent_hashes)
                )
            )
        )
        return max(
            Counter(
                data[anchor : anchor + 32].tobytes() for anchor in spans[:, 2]
            ).values()
        )

    assert get_max_group_size(hashes[:0]) > len(texts) / 2
    assert get_max_group_size(hashes[counts >= 8]) <= 8


@pytest.mark.parametrize("text_bytes", [0, 10**9, 10**12, 10**14])
def test_splits_per_run_do_not_exceed_fan_out(text_bytes):
    layout = SortLayout()
    widths = layout.range_widths(text_bytes)
    assert widths[-1] == 1 and text_bytes <= widths[0] * layout.bucket_bytes
    assert all(
        parent_width <= child_width * layout.fan_out
        for parent_width, child_width in zip(widths, widths[1:])
    )


@given(st.lists(KEYS, min_size=1, max_size=7))
def test_merging_front_coded_runs_sorts_keys_and_maintains_prefix_lengths(key_lists):
    merged = merge_runs(
        [front_decode(*front_encode(make_sorted_run(keys))) for keys in key_lists]
    )
    keys = sorted(key for run_keys in key_lists for key in run_keys)
    assert merged.keys == keys
    assert merged.shared.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *keys], keys)
    ]
    assert merged.before == [key[::-1] for key in keys]
    assert merged.origins.tolist() == [[len(key), -1, 2**40] for key in keys]


def test_loser_tree_skips_known_common_prefixes(monkeypatch):
    rng = random.Random(6)
    runs = [
        make_sorted_run(
            [b"x" * 100 + bytes(rng.choices(b"ab", k=20)) for _ in range(50)]
        )
        for _ in range(13)
    ]
    original_common_prefix = suffix_runs.common_prefix
    matched_lengths = []

    def common_prefix_spy(left, right, known_length):
        matched_lengths.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    lcp_increase = merge_runs(runs).shared.sum() - sum(run.shared.sum() for run in runs)
    assert sum(matched_lengths) == lcp_increase
