"""Tests for the string kernel against a reference, and for the toxicity classifier on held-out and obfuscated texts."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import queries, toxicity
from cohortlens.llm.string_kernel import (
    DECAY,
    LENGTH,
    MAX_GAPS,
    build_kernel_expansion,
    compute_kernel_matrix,
)
from cohortlens.llm.toxicity import train_toxicity_model, score_toxicity
from cohortlens.llm.words import split_on_whitespace
from tests.llm.support import by_id, column, make_corpus_df
from tests.support import read_records

# Vocabulary for generating synthetic test sentences.
INSULTS = ["idiot", "stupid", "moron", "worthless"]
NON_TOXIC_WORDS = """
    you are such a the this that really quite person friend neighbour teacher idea studio morning worthwhile student
    kind clever honest helpful patient weather garden letter window station market river yellow simple modern
""".split()


def reference_features(word):
    padded, features, sum_squared_weights = f" {word.replace(' ', '')} ", Counter(), 0
    for positions in combinations(range(len(padded)), LENGTH):
        if (gaps := positions[-1] - positions[0] + 1 - LENGTH) <= MAX_GAPS:
            features["".join(padded[position] for position in positions)] += DECAY**gaps
            sum_squared_weights += DECAY ** (2 * gaps)
    return {
        subsequence: value / sum_squared_weights**0.5
        for subsequence, value in features.items()
    }


def test_kernel_matches_reference():
    words = [
        "idiot",
        "idixot",
        "idiom",
        "banana",
        "bandana",
        "éléphant",
        "日本語です",
        "ab",
        "a",
        "",
    ]
    words += ["idi ot", "b a  n d"]
    features = [reference_features(word) for word in words]
    expected = np.array(
        [
            [sum(left[u] * right.get(u, 0) for u in left) for right in features]
            for left in features
        ]
    )
    assert compute_kernel_matrix(pa.array(words), pa.array(words)) == pytest.approx(
        expected
    )
    weights = np.arange(len(words)) - 3.0
    assert build_kernel_expansion(pa.array(words), weights).at(
        pa.array(words)
    ) == pytest.approx(expected @ weights, abs=1e-5)
    assert build_kernel_expansion(pa.array(words), weights).at(pa.array(["a"])) == [0]


def trained_on(spark, non_toxic_words):
    rng = random.Random(0)

    def make_sentence(*extra_words):
        words = [*rng.choices(non_toxic_words, k=6), *extra_words]
        return " ".join(rng.sample(words, len(words))) + "."

    texts = [make_sentence(rng.choice(INSULTS)) for _ in range(100)] + [
        make_sentence() for _ in range(300)
    ]
    training_df = make_corpus_df(spark, texts, toxic=[1] * 100 + [0] * 300)
    return train_toxicity_model(training_df, training_df)


@pytest.fixture(scope="module")
def model(spark):
    return trained_on(spark, NON_TOXIC_WORDS)


def test_detects_obfuscated_insults_after_training_on_plain_text(spark, model):
    obfuscated = [
        "IDIOT",
        "i d i o t",
        "i.d.i.o.t",
        "idiiot",
        "stuupid",
        "st*upid",
        "mo-ron",
        "morxon",
        "worth1less",
    ]
    texts = [
        f"You are such {word} really."
        for word in [*obfuscated, "idea", "student", "morning", "worthwhile"]
    ]
    scores = column(score_toxicity(make_corpus_df(spark, texts), model), "toxicity")
    assert [text for text, score in zip(texts, scores) if score >= 0.5] == texts[
        : len(obfuscated)
    ]


def test_detects_insults_across_whitespace_but_not_across_documents(spark, model):
    split_insults = [
        "idi ot",
        "stu pid",
        "mo ron",
        "i  d  i  o  t",
        "wor\nth\tless",
        "stu upid",
    ]
    split_insults += ["m - o - r - o - n", "id. iot"]
    toxic = [f"You are such {word} really." for word in split_insults] + [
        "kind " * 22 + "i d i o t"
    ]
    non_toxic = [
        "such a stu dent",
        "mo r ning",
        "w e a t h e r",
        "the mo",
        "ron friend",
        "a " * 50_000,
        "- -",
    ]
    scores = column(
        score_toxicity(make_corpus_df(spark, toxic + non_toxic).coalesce(1), model),
        "toxicity",
    )
    assert [
        text for text, score in zip(toxic + non_toxic, scores) if score >= 0.5
    ] == toxic


def test_adjacent_known_words_that_spell_an_insult_are_not_flagged(spark):
    extended_vocab_model = trained_on(spark, [*NON_TOXIC_WORDS, "worth", "less"])
    docs_df = make_corpus_df(
        spark, ["The garden is worth less.", "The garden is wort hless."]
    )
    assert [
        score >= 0.5
        for score in column(score_toxicity(docs_df, extended_vocab_model), "toxicity")
    ] == [False, True]


def test_word_spans_match_brute_force_enumeration():
    rng, known_words = random.Random(2), ["the", "of"]
    texts = [
        rng.choices([*known_words, "a", "xy", "longish"], k=rng.randrange(12))
        for _ in range(50)
    ]
    doc_words = [(doc_id, word) for doc_id, text in enumerate(texts) for word in text]
    expected = [
        list(range(start, end + 1))
        for start, end in combinations(range(len(doc_words)), 2)
        if doc_words[start][0] == doc_words[end][0]
        and sum(len(word) for _, word in doc_words[start : end + 1]) <= 9
        and not any(
            doc_words[i][1] in known_words and doc_words[i + 1][1] in known_words
            for i in range(start, end)
        )
    ]
    words = split_on_whitespace(pa.array(map(" ".join, texts)))
    span_batches = toxicity.WordBoundaryRules(pa.array(known_words), 9).stretches(
        words, words.offsets
    )
    assert sorted(span for batch in span_batches for span in batch.tolist()) == sorted(
        expected
    )


def test_landmark_svm_predictions_match_exact_kernel_svm():
    rng = random.Random(1)
    sentences = [
        rng.choices(NON_TOXIC_WORDS, k=6) + rng.choices(INSULTS, k=n % 3 == 0)
        for n in range(400)
    ]
    labels = np.array([1 if n % 3 == 0 else -1 for n in range(400)])
    words = NON_TOXIC_WORDS + INSULTS
    features = [reference_features(word) for word in words]
    word_counts = np.array(
        [[sentence.count(word) for word in words] for sentence in sentences]
    )
    word_kernel = [
        [sum(left[u] * right.get(u, 0) for u in left) for right in features]
        for left in features
    ]
    kernel = word_counts @ word_kernel @ word_counts.T + 1

    # Solve the squared-hinge SVM dual (C = 4) by coordinate descent on the first 300 sentences.
    weights = np.zeros(300)
    for i in [*range(300)] * 300:
        residual = (
            1 - labels[i] * kernel[i, :300] @ (weights * labels[:300]) - weights[i] / 8
        )
        weights[i] = max(weights[i] + residual / (kernel[i, i] + 1 / 8), 0)
    training_table = pa.table(
        {"text": list(map(" ".join, sentences[:300])), "toxic": labels[:300] > 0}
    )
    classifier = toxicity._fit_sentence_classifier(
        training_table, INSULTS, look_alikes=12
    )
    exact_scores = kernel[300:, :300] @ (weights * labels[:300])
    approx_scores = (
        word_counts[300:] @ classifier.evidence.at(pa.array(words)) + classifier.bias
    )
    assert (np.sign(approx_scores) == np.sign(exact_scores)).all() and np.corrcoef(
        approx_scores, exact_scores
    )[0, 1] > 0.99


def test_single_class_training_gives_constant_score(spark):
    docs_df = make_corpus_df(
        spark,
        ["a kind word", "another one", "unlabelled", None],
        toxic=[0, 0, None, None],
    )
    assert column(
        score_toxicity(docs_df, train_toxicity_model(docs_df, docs_df)), "toxicity"
    ) == pytest.approx([1 / 7] * 3 + [0])


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    scored_rows = by_id(queries.toxicity_scores(spark, str(data_dir)))
    assert [row["held_out"] for row in scored_rows] == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in range(len(scored_rows))
    ]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored_rows
    )
    labelled_rows = (
        (scored_rows[label["doc_id"]], label["toxic"])
        for label in read_records(data_dir, "labels")
    )
    confusion_matrix = Counter(
        (toxic, row["predicted"]) for row, toxic in labelled_rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
