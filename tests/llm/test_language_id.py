"""Test language identification on held-out documents and on mixtures with known proportions."""

import math
import zlib
from itertools import combinations

import numpy as np
import pytest

from cohortlens.llm import language_id, queries
from cohortlens.llm.corpus import read_corpus_table
from tests.llm.support import by_id, column, make_corpus_df


@pytest.fixture(scope="module")
def profiles(spark, sample_dir):
    return language_id.fit_language_profiles(
        read_corpus_table(spark, str(sample_dir)).filter("doc_id < 700")
    )


@pytest.fixture(scope="module")
def unseen_words(sample_documents):
    """Map each language to the first 200 words of a document held out from profile training."""
    eligible_docs = (
        row
        for row in sample_documents[700:]
        if len(row["text"].split()) > 400 and "|" not in row["text"]
    )
    return {row["lang"]: row["text"].split()[:200] for row in eligible_docs}


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_documents):
    predictions = by_id(queries.language_predictions(spark, str(sample_dir)))
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in range(len(predictions))
    ]
    is_correct = [
        row["lang_pred"] == document["lang"]
        for row, document in zip(predictions, sample_documents)
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_estimates_languages_and_proportions_of_mixed_texts(
    spark, profiles, unseen_words
):
    mixtures = [
        {"en": 1.0},
        {"fr": 0.7, "de": 0.3},
        {"es": 0.9, "en": 0.1},
        {"de": 0.45, "es": 0.35, "fr": 0.2},
    ]
    texts = [
        " ".join(
            w for lang, s in mix.items() for w in unseen_words[lang][: int(200 * s)]
        )
        for mix in mixtures
    ]
    for mixture, row in zip(
        mixtures,
        by_id(language_id.identify_languages(make_corpus_df(spark, texts), profiles)),
    ):
        assert dict(row["lang_shares"]) == pytest.approx(mixture, abs=0.04)
        assert row["lang_pred"] == next(iter(mixture))
        assert row["lang_score"] == pytest.approx(max(mixture.values()), abs=0.04)
    high_penalty_df = language_id.identify_languages(
        make_corpus_df(spark, texts), profiles, penalty=1000
    )
    assert [len(shares) for shares in column(high_penalty_df, "lang_shares")] == [1] * 4


def reference_likelihoods(word, profiles):
    padded = f" {word} ".encode()
    ngrams = [
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    ]
    buckets = [
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> (32 - language_id.BUCKET_BITS)
        for ngram in ngrams
    ]
    log_probs = [
        *profiles.log_probabilities[:, buckets].sum(axis=1),
        -len(ngrams) * math.log(language_id.NUM_BUCKETS),
    ]
    return [
        max(math.exp((log_prob - max(log_probs)) / 4), language_id.LOANWORD_LIKELIHOOD)
        for log_prob in log_probs
    ]


def reference_mixture(words, profiles):
    """Fit every language subset with EM, iterating well past convergence, and return the best subset's shares."""
    languages = [*profiles.languages, "und"]
    likelihoods = np.array([reference_likelihoods(word, profiles) for word in words])
    fits = []
    for subset in (
        list(combo)
        for size in range(len(languages))
        for combo in combinations(range(len(languages)), size + 1)
    ):
        shares = np.ones(len(subset)) / len(subset)
        for _ in range(300):
            marginals = likelihoods[:, subset] @ shares
            shares = shares * (likelihoods[:, subset] / marginals[:, None]).mean(axis=0)
        penalty = (
            len(subset) * language_id.EXTRA_LANGUAGE_PENALTY * math.log(len(words) + 1)
        )
        fits.append(
            (
                np.log(marginals).sum() - penalty,
                {languages[n]: share for n, share in zip(subset, shares)},
            )
        )
    return max(fits, key=lambda fit: fit[0])[1]


def test_language_selection_matches_exhaustive_subset_search(
    spark, profiles, unseen_words
):
    word_lists = [
        [word.lower() for word in unseen_words[lang] if word.isalpha()]
        for lang in profiles.languages
    ]
    word_counts = [
        (60, 0, 0, 0, 0),
        (40, 20, 0, 0, 0),
        (80, 0, 1, 0, 0),
        (0, 9, 30, 15, 0),
        (10,) * 5,
        (0, 0, 3, 0, 9),
    ]
    texts = [
        [
            word
            for words, n in zip([*word_lists, ["язык"] * 10], counts)
            for word in words[:n]
        ]
        for counts in word_counts
    ]
    actual_shares = column(
        language_id.identify_languages(
            make_corpus_df(spark, map(" ".join, texts)), profiles
        ),
        "lang_shares",
    )
    for words, shares in zip(texts, actual_shares):
        assert dict(shares) == pytest.approx(
            reference_mixture(words, profiles), abs=0.005
        )


def test_rejects_texts_without_letters_or_in_unseen_script(
    spark, profiles, unseen_words
):
    texts = [
        None,
        "",
        "12 ... 34 €",
        "Это совсем другой язык",
        " ".join(unseen_words["de"]),
    ]
    predictions = by_id(
        language_id.identify_languages(make_corpus_df(spark, texts), profiles)
    )
    assert [
        (row["lang_pred"], row["lang_score"], row["lang_shares"])
        for row in predictions[:3]
    ] == [("und", 0, [])] * 3
    assert predictions[3]["lang_pred"] in profiles.languages and predictions[3][
        "lang_shares"
    ] == [("und", 1)]
    assert (
        column(
            language_id.filter_by_language(make_corpus_df(spark, texts), profiles),
            "text",
        )
        == texts[4:]
    )


def test_ties_break_alphabetically_and_empty_profiles_predict_undetermined(spark):
    docs_df = make_corpus_df(spark, ["same words"] * 3, lang=["zz", "aa", None])
    tied_row, *_ = by_id(
        language_id.identify_languages(
            docs_df, language_id.fit_language_profiles(docs_df)
        )
    )
    assert (tied_row["lang_pred"], tied_row["lang_score"]) == ("aa", 0.5)
    empty_profiles = language_id.fit_language_profiles(docs_df.filter("lang IS NULL"))
    assert (
        column(language_id.identify_languages(docs_df, empty_profiles), "lang_pred")
        == ["und"] * 3
    )


def test_filter_keeps_texts_with_letters_when_corpus_is_unlabeled(spark):
    docs_df = make_corpus_df(
        spark,
        ["some words", "другие слова", "12 34", "", None],
        lang=["und"] + [None] * 4,
    )
    filtered_df = language_id.filter_by_language(
        docs_df, language_id.fit_language_profiles(docs_df)
    )
    assert column(filtered_df, "text") == ["some words", "другие слова"]


def test_rejects_more_than_max_languages(spark):
    languages = [f"l{n}" for n in range(language_id.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="At most"):
        language_id.fit_language_profiles(
            make_corpus_df(spark, languages, lang=languages)
        )
