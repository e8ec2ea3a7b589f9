"""Tests for quality rules against the reference SQL and handcrafted texts."""

from cohortlens.llm import definitions, queries
from cohortlens.llm.quality import DEFAULT_THRESHOLDS, Threshold, apply_quality_rules
from tests.llm.support import assert_columns_match_sql, column, make_corpus_df
from tests.support import read_records

PROSE = (
    "The committee met in the old library to discuss a plan for the new bridge, "
    "and most of its members agreed that work should begin before winter."
)
WORDS = PROSE.split()

# Each text deliberately violates the rule it is keyed by.
FAILING_TEXT_BY_RULE = {
    "n_words": " ".join(WORDS[:19]),
    "mean_word_length": " ".join(f"the {word * 6}" for word in WORDS),
    "symbol_ratio": " | ".join(WORDS),
    "exclamation_ratio": "! ".join(WORDS) + " of the day",
    "capital_ratio": PROSE.upper(),
    "letterless_word_ratio": PROSE + "".join(f" {1990 + n}" for n in range(20)),
    "stop_word_ratio": " ".join(f"item{n}" for n in range(30)),
    "repeat_word_ratio": f"{PROSE} {PROSE}",
    "dup_line_ratio": PROSE + "\nRead more" * 3,
    "bullet_line_ratio": "- " + PROSE.replace(", ", "\n- "),
    "ellipsis_line_ratio": PROSE.replace(", ", "... \n"),
}


def test_verdicts_match_reference_sql(spark, corpus_dir):
    assert_columns_match_sql(
        queries.quality_verdicts(spark, str(corpus_dir)),
        definitions.QUALITY_VERDICTS_SQL,
        corpus_dir,
    )


def test_each_rule_flags_its_violation(spark):
    prose_failures, *failures_per_text = column(
        apply_quality_rules(
            make_corpus_df(spark, [PROSE, *FAILING_TEXT_BY_RULE.values()])
        ),
        "failed_rules",
    )
    assert prose_failures == [] and list(FAILING_TEXT_BY_RULE) == [
        rule.measure for rule in DEFAULT_THRESHOLDS
    ]
    assert [
        rule
        for rule, failed_rules in zip(FAILING_TEXT_BY_RULE, failures_per_text)
        if rule not in failed_rules
    ] == []


def test_custom_threshold_bounds_are_inclusive(spark):
    docs_df = make_corpus_df(spark, ["a", "a b", "a b c", "a b c d"])
    assert column(
        apply_quality_rules(docs_df, [Threshold("n_words", 2, 3)]), "kept"
    ) == [False, True, True, False]
    assert all(column(apply_quality_rules(docs_df, []), "kept"))


def test_verdicts_agree_with_labels(spark, sample_dir):
    kept_flags = column(queries.quality_verdicts(spark, str(sample_dir)), "kept")
    for quality in (0, 1):
        verdicts = [
            kept_flags[row["doc_id"]]
            for row in read_records(sample_dir, "labels")
            if row["quality"] == quality
        ]
        assert verdicts.count(bool(quality)) >= 0.93 * len(verdicts)
