"""Test the backoff automaton against a recursive reference implementation of its probabilities."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortlens.llm import definitions, language_model, queries
from cohortlens.llm.automaton import GROWTH, STRENGTH
from cohortlens.llm.language_model import score_texts
from tests.llm.support import assert_columns_match_sql, by_id, column, make_corpus_df

START, END = "<start> ", "<end> "


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.ngrams = Counter()
        self.histories = Counter()
        for history, word in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.ngrams[history[start:], word] += 1
                self.histories[history[start:]] += 1
        self.words = {word for _, word in self.ngrams}

    def events(self, text):
        tokens = (START, *text.split(), END)
        return [
            (tokens[max(i + 1 - self.order, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, word):
        if not history:
            return (self.ngrams[(), word] + 1) / (
                self.histories[()] + len(self.words) + 1
            )
        backoff_prob = self.probability(history[1:], word)
        history_count = self.histories[history]
        prior = STRENGTH * history_count**GROWTH
        return (
            (self.ngrams[history, word] + prior * backoff_prob)
            / (history_count + prior)
            if history_count
            else backoff_prob
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def generate_random_texts():
    rng = random.Random(0)
    words = [f"w{n}" for n in range(40)]
    lengths = [0, 0, 1, 1, 2, 700, *(rng.randint(0, 30) for _ in range(60))]
    return [
        " ".join(rng.choices(words, [1 / n**2 for n in range(1, 41)], k=length))
        for length in lengths
    ]


def test_probabilities_sum_to_one_for_every_history():
    model = ReferenceModel(generate_random_texts(), 3)
    for history in [*model.histories, ("new", "w0"), ("w0", "new")]:
        assert sum(
            model.probability(history, word) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (3, 10**6), (4, 200)])
def test_automaton_scores_match_recursive_reference(spark, order, block_bytes):
    texts = generate_random_texts()
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], order
    )
    scored_df = score_texts(
        make_corpus_df(spark, texts),
        col("doc_id") % 3 > 0,
        order=order,
        block_bytes=block_bytes,
    )
    assert column(scored_df, "log10_probability") == pytest.approx(
        [model.score(text) for text in texts], abs=1e-9
    )


def test_multi_hop_routing_does_not_change_scores(spark):
    texts = generate_random_texts()
    assert (
        len(
            language_model.range_widths(
                int(spark.conf.get("spark.sql.shuffle.partitions")), 2
            )
        )
        == 3
    )
    scored_df = score_texts(
        make_corpus_df(spark, texts), lit(True), order=2, block_bytes=300, fan_out=2
    )
    assert column(scored_df, "log10_probability") == pytest.approx(
        list(map(ReferenceModel(texts, 2).score, texts)), abs=1e-9
    )


@pytest.mark.parametrize("shards", [134, 13_400, 134_000, 25_000_000])
def test_request_rows_per_block_are_bounded_by_fan_out(shards):
    keys = np.sort(
        np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    )
    widths = language_model.range_widths(shards, language_model.FAN_OUT)
    assert (
        len(
            language_model._build_requests(
                pa.scalar(0), keys, keys % 3, shards, widths[0]
            )
        )
        <= language_model.FAN_OUT
    )
    assert all(
        width <= next_width * language_model.FAN_OUT
        for width, next_width in zip(widths, widths[1:])
    )


def test_scores_are_zero_without_training_data(spark):
    scored_rows = by_id(
        score_texts(make_corpus_df(spark, ["a b", None]), lit(None).cast("boolean"))
    )
    assert [
        (row["n_tokens"], row["n_known"], row["log10_probability"])
        for row in scored_rows
    ] == [(3, 0, 0), (1, 0, 0)]


def test_unigram_scores_match_sql_and_trigrams_outperform_unigrams(
    spark, corpus_dir, sample_dir
):
    scored_df = queries.language_model_scores(spark, str(corpus_dir))
    assert_columns_match_sql(scored_df, definitions.UNIGRAM_SCORES_SQL, corpus_dir)
    if corpus_dir == sample_dir:
        assert (
            scored_df.filter("held_out")
            .agg(F.sum("score") > F.sum("base_score"))
            .first()[0]
        )
