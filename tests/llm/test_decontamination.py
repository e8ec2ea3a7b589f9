"""Test benchmark decontamination: randomized SVD against exact SVD, and retrieval against exhaustive search."""

import random
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import decontamination, queries, svd
from cohortlens.llm.decontamination import DEFAULT_SETTINGS
from cohortlens.llm.passages import (
    OOV_TERM,
    STRIDE,
    common_subsequence_weights,
    longest_common_substring_lengths,
    tokenize_for_search,
)
from tests.llm.support import by_id, column, make_corpus_df, generate_random_words
from tests.support import read_records, rows


def test_distributed_svd_matches_exact_top_components(scattered, monkeypatch):
    monkeypatch.setattr(svd, "ROWS_PER_TASK", 100)
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(300, 5)) @ rng.normal(size=(5, 600))
        + rng.normal(size=(300, 600)) / 10
    )
    entries = pa.table({"terms": [list(range(600))] * 300, "weights": matrix.tolist()})
    values, vectors = svd.randomized_svd(
        scattered.createDataFrame(entries), columns=600, rank=5
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_values[:5], rel=1e-4)
    assert np.abs(exact_vectors[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-3)


def test_common_subsequence_weights_match_recursive_reference():
    rng = np.random.default_rng(0)
    query_terms = rng.integers(6, size=(50, 9))
    passage_terms = rng.integers(6, size=(50, 14))
    weights = rng.random((50, 9))

    @cache
    def weighted_lcs(row, i, j):
        if i < 0 or j < 0:
            return 0
        match_weight = weighted_lcs(row, i - 1, j - 1) + weights[row, i] * (
            query_terms[row, i] == passage_terms[row, j]
        )
        return max(
            match_weight, weighted_lcs(row, i - 1, j), weighted_lcs(row, i, j - 1)
        )

    expected = [weighted_lcs(row, 8, 13) for row in range(50)]
    assert common_subsequence_weights(
        query_terms, weights, passage_terms
    ) == pytest.approx(expected, rel=1e-5)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_documents
):
    items = read_records(sample_dir, "benchmark")
    texts = [document["text"].casefold() for document in sample_documents]
    expected_ids = [
        sorted(item["item_id"] for item in items if item["text"].casefold() in text)
        for text in texts
    ]
    assert (
        any(expected_ids)
        and column(queries.benchmark_leaks(spark, str(sample_dir)), "item_ids")
        == expected_ids
    )


@pytest.mark.parametrize(
    ("items", "block_bytes"), [(60, 8000), (1200, DEFAULT_SETTINGS.block_bytes)]
)
def test_paraphrase_retrieval_has_high_recall_against_exhaustive_search(
    spark, sample_documents, items, block_bytes
):
    rng = random.Random(0)
    words = [
        word
        for document in sample_documents
        for word in document["text"].split()
        if word.isalpha()
    ]
    benchmark_items = [rng.choices(words, k=rng.randint(15, 70)) for _ in range(items)]

    def paraphrase(item):
        return [
            token
            for word in item
            for token in rng.choice([[word]] * 12 + [[], ["other"], [word, "added"]])
        ]

    def generate_filler():
        return rng.choices(words, k=rng.randint(0, 60))

    contaminated = [
        generate_filler() + paraphrase(item) + generate_filler()
        for item in benchmark_items[:60]
    ]
    docs_df = make_corpus_df(
        spark,
        map(
            " ".join,
            contaminated + [generate_filler() + generate_filler() for _ in range(100)],
        ),
    )
    benchmark_df = make_corpus_df(spark, map(" ".join, benchmark_items), "item_id")

    def collect_leaks(items_df, **overrides):
        return rows(
            decontamination.find_leaks(
                docs_df, items_df, replace(DEFAULT_SETTINGS, **overrides)
            ),
            "doc_id",
            "item_id",
        )

    exhaustive = collect_leaks(benchmark_df.filter("item_id < 60"), min_cosine=-2)
    retrieved = collect_leaks(benchmark_df, block_bytes=block_bytes)
    assert exhaustive == [(i, i) for i in range(60)]
    assert set(retrieved) <= set(exhaustive) and len(retrieved) >= 0.95 * len(
        exhaustive
    )


def test_detects_short_items_of_large_benchmark_in_shared_vocabulary_text(
    spark, sample_documents
):
    # Synthetic items and documents, built from words drawn at random from the sample corpus.
    rng = random.Random(0)
    words = [
        word
        for document in sample_documents
        for word in document["text"].split()
        if word.isalpha()
    ]
    short_items = [
        rng.choices(words, k=length) for length in (5, 6, 8, 12) for _ in range(STRIDE)
    ]
    benchmark_df = make_corpus_df(
        spark,
        map(" ".join, short_items + [rng.choices(words, k=40) for _ in range(1000)]),
        "item_id",
    )
    paraphrases = [[*item[:3], "added", *item[3:]] for item in short_items]
    texts = [
        rng.choices(words, k=STRIDE + i % STRIDE)
        + item
        + rng.choices(words, k=i % 3 * 20)
        for i, item in enumerate(short_items + paraphrases)
    ]
    # Include the sample corpus so that the latent space is not fitted only on the contaminated documents.
    docs_df = make_corpus_df(
        spark,
        [*map(" ".join, texts), *(document["text"] for document in sample_documents)],
    )
    leaks_df = decontamination.find_leaks(docs_df, benchmark_df).filter(
        f"overlap = 1 and doc_id < {len(texts)}"
    )
    assert rows(leaks_df, "doc_id", "item_id") == [
        (i, i % len(short_items)) for i in range(len(texts))
    ]


@pytest.mark.parametrize("shortest", ["one", "one two", "one two three"])
def test_verbatim_copies_bypass_cosine_threshold(scattered, shortest):
    items = [
        shortest,
        *(
            f"which of these is {word}"
            for word in generate_random_words(random.Random(0), 30)
        ),
    ]
    docs_df = make_corpus_df(
        scattered, ("so " * i + item for i, item in enumerate(items))
    )
    settings = replace(DEFAULT_SETTINGS, min_cosine=2)
    leaks_df = decontamination.find_leaks(
        docs_df, make_corpus_df(scattered, items, "item_id"), settings
    )
    assert rows(leaks_df, "doc_id", "item_id") == [(i, i) for i in range(len(items))]


def test_detects_very_short_items_and_scripts_without_spaces(spark):
    # The questions and answers are synthetic.
    items = [
        "Photosynthesis",
        "Capital: Ouagadougou",
        "What is entropy?",
        "Who wrote Moby Dick?",
    ]
    items += ["长江流经哪些省份？它流经十一个省份。", "แม่น้ำสายใดยาวที่สุดในโลก"]
    copies = [
        template.format(item)
        for template in ("{}", "as we asked before, {} And so on")
        for item in items
    ]
    copies += ["他问道长江流经哪些省份它流经十一个省份然后走了"]
    near_misses = [
        "photosynthetic",
        "Ouagadougou capital",
        "what is the entropy",
        "who really wrote Moby Dick",
        "长江很长",
    ]
    flagged_df = decontamination.flag_contaminated(
        make_corpus_df(spark, copies + near_misses),
        make_corpus_df(spark, items, "item_id"),
    )
    assert column(flagged_df, "item_ids") == [
        [item_id] for item_id in [*range(6), *range(6), 4]
    ] + [[]] * len(near_misses)


def test_block_size_does_not_affect_leaks_or_corpus_scan_count(
    scattered, sample_documents
):
    rng = random.Random(1)
    rows_read = scattered.sparkContext.accumulator(0)
    words = [
        word
        for document in sample_documents
        for word in document["text"].split()
        if word.isalpha()
    ]
    items = [rng.choices(words, k=30) for _ in range(60)]
    # Replacing every third word defeats phrase matching, so only latent-space retrieval can find these.
    paraphrases = [
        [word if i % 3 else "other" for i, word in enumerate(item)] for item in items
    ]
    docs_df = make_corpus_df(
        scattered,
        map(" ".join, paraphrases + [rng.choices(words, k=50) for _ in range(60)]),
    )
    benchmark_df = make_corpus_df(
        scattered, [*map(" ".join, items), None, "?"], "item_id"
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def collect_leaks_and_rows_read(**overrides):
        rows_read.value, instrumented_df = 0, docs_df.mapInArrow(
            count_rows, docs_df.schema
        )
        leaks_df = decontamination.find_leaks(
            instrumented_df, benchmark_df, replace(DEFAULT_SETTINGS, **overrides)
        )
        return rows(leaks_df, "doc_id", "item_id", "overlap"), rows_read.value

    baseline = collect_leaks_and_rows_read()
    assert (
        collect_leaks_and_rows_read(
            block_bytes=sum(len(" ".join(item)) for item in items) // 20
        )
        == baseline
    )
    assert (
        len(baseline[0]) >= 0.75 * len(items)
        and collect_leaks_and_rows_read(min_cosine=2)[0] == []
    )


def test_flags_13_gram_overlap_at_any_item_offset(spark):
    rng = random.Random(0)
    item = generate_random_words(rng, 70)
    ngrams = [item[start : start + 13] for start in range(len(item) - 12)]
    truncated = [words[1:] for words in ngrams]
    interrupted = [[*words[:6], "added", *words[6:]] for words in ngrams]
    texts = [
        generate_random_words(rng, i % 37) + words
        for i, words in enumerate(ngrams + truncated + interrupted)
    ]
    benchmark_df = make_corpus_df(
        spark, [" ".join(item)], "item_id", answer=["forty two"]
    )
    results = by_id(
        decontamination.flag_contaminated(
            make_corpus_df(spark, map(" ".join, texts)), benchmark_df
        )
    )
    assert [row["doc_id"] for row in results if row["contaminated"]] == list(
        range(len(ngrams))
    )
    assert all(
        0 < row["overlap"] < DEFAULT_SETTINGS.min_overlap
        for row in results[: len(ngrams)]
    )


def test_longest_common_substring_excludes_padding_and_oov_terms():
    query_terms = np.array([[1, 2, 3, OOV_TERM, OOV_TERM]] * 3)
    passage_terms = np.array(
        [[1, 2, 3, OOV_TERM, OOV_TERM], [1, OOV_TERM, 2, 3, OOV_TERM], [OOV_TERM] * 5]
    )
    assert longest_common_substring_lengths(query_terms, passage_terms).tolist() == [
        3,
        2,
        0,
    ]


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    rng = random.Random(0)
    question = generate_random_words(rng, 20)
    paraphrase = " ".join(
        word if i % 2 else "something" for i, word in enumerate(question)
    )
    texts = [
        f"{paraphrase}? It is forty-two.",
        f"{paraphrase}? It is forty-one.",
        "Forty-two.",
        " ".join(question).upper(),
    ]
    benchmark_df = make_corpus_df(
        spark,
        [" ".join(question), "too very short"],
        "item_id",
        answer=["forty two", None],
    )
    clean_texts = [
        " ".join(generate_random_words(rng, 50)) + " too short" for _ in range(50)
    ]
    flagged_df = decontamination.flag_contaminated(
        make_corpus_df(spark, texts + clean_texts), benchmark_df
    )
    assert (
        column(flagged_df, "contaminated") == [True, False, False, True] + [False] * 50
    )


def test_latent_space_is_fitted_on_all_corpus_passages(scattered):
    rng = random.Random(0)
    words = generate_random_words(rng, 20)
    items, texts = (
        [rng.choices(words, k=12) for _ in range(count)] for count in (30, 2000)
    )
    benchmark_df = make_corpus_df(
        scattered, map(" ".join, items), "item_id", answer=[""] * len(items)
    )
    space = decontamination.fit_latent_space(
        make_corpus_df(scattered, map(" ".join, texts)), benchmark_df
    )
    terms = space.vocabulary.terms(tokenize_for_search(pa.array(words)).hashes())
    idf = space.idf[terms]
    vectors = space.term_vectors[terms]

    def compute_gram_matrix(passages):
        tfidf = (
            np.array([[passage.count(word) for word in words] for passage in passages])
            * idf
        )
        return tfidf.T @ (tfidf / (tfidf**2).sum(axis=1, keepdims=True))

    combined_gram = compute_gram_matrix(items) + compute_gram_matrix(
        texts
    ) * decontamination.CORPUS_WEIGHT * len(items) / len(texts)
    expected = np.outer(idf, idf) * np.linalg.inv(combined_gram + np.eye(len(words)))
    assert vectors @ vectors.T == pytest.approx(expected, abs=1e-4)
