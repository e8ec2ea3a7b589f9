"""License detection using ordered signature rules and a keyword prefilter, in a single projection of built-in functions.

Rules are embedded in the query plan as a literal rather than as expressions, so the plan does not grow with the
number of rules. Each document is only matched against the rules whose keywords it contains.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
    zip_with,
)

from cohortlens.llm.columns import let, record, sanitized_text, expand_struct
from cohortlens.llm.license_rules import GRANT, DEFAULT_RULES, LicenseRule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TABLE_SCHEMA = "array<struct<number: int, label: string, keywords: array<string>, pattern: string, priority: int>>"


def scan_licenses(
    docs_df: DataFrame, rules: Sequence[LicenseRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``n_words``, all ``detections``, the sorted unsuppressed ``licenses``, and ``license_score`` to ``docs_df``.

    Each detection has zero-based ``first_word`` and ``last_word`` offsets, the index of its ``rule`` in ``rules``, a
    ``label`` and a ``priority``. It is ``suppressed`` if it overlaps a higher-priority detection or is contained in
    one of equal priority; for identical spans, the earlier rule takes precedence. The score scales with the highest
    priority among unsuppressed, labeled detections, from 0.25 for a mention to 1 for a match on the license text.

    Null or empty text yields no words, no detections and a score of 0. Long texts are not truncated. Duplicate rows
    get identical results, and empty input returns an empty DataFrame. Other columns are preserved unless their names
    collide with an output column.
    """

    def scan_words(words: Column) -> Column:
        def summarize(detections: Column) -> Column:
            active_detections = F.filter(
                detections,
                lambda detection: ~detection["suppressed"]
                & detection["label"].isNotNull(),
            )
            max_priority = coalesce(array_max(active_detections["priority"]), lit(0))
            return record(
                n_words=size(words).cast("long"),
                detections=detections,
                licenses=sort_array(array_distinct(active_detections["label"])),
                license_score=least(max_priority / GRANT, lit(1.0)),
            )

        return let(let(_find_detections(words, rules), _resolve_overlaps), summarize)

    return expand_struct(
        docs_df,
        let(
            regexp_extract_all(lower(sanitized_text()), lit(_WORD_PATTERN), 0),
            scan_words,
        ),
    )


def _filter_rules_by_keyword(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rules that have at least one keyword in ``words``."""
    rule_records = [
        rule._asdict()
        | {
            "number": rule_index,
            "keywords": rule.keywords.split(),
            "pattern": f" ({rule.pattern})(?= )",
        }
        for rule_index, rule in enumerate(rules)
    ]
    rule_table = from_json(lit(json.dumps(rule_records)), _RULE_TABLE_SCHEMA)
    keywords = sorted(
        {keyword for rule_record in rule_records for keyword in rule_record["keywords"]}
    )

    def select_candidate_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rule_table, lambda rule: arrays_overlap(rule["keywords"], matched_keywords)
        )
        return when(size(matched_keywords) > 0, candidate_rules).otherwise(array())

    return let(
        array_distinct(F.filter(words, lambda word: word.isin(keywords))),
        select_candidate_rules,
    )


def _find_detections(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all rule matches, sorted by starting word offset."""

    def find_matches(normalized_text: Column) -> Column:
        matching_rules = F.filter(
            _filter_rules_by_keyword(words, rules),
            lambda rule: regexp_like(normalized_text, rule["pattern"]),
        )
        return flatten(
            transform(
                matching_rules, lambda rule: _find_rule_matches(normalized_text, rule)
            )
        )

    return sort_array(
        let(concat(lit(" "), concat_ws(" ", words), lit(" ")), find_matches)
    )


def _find_rule_matches(normalized_text: Column, rule: Column) -> Column:
    """Return a detection per match. Bracketing the matches and re-splitting the text gives word offsets in linear time."""

    def build_detection(first_word: Column, last_word: Column) -> Column:
        rule_fields = {
            "rule": rule["number"],
            "label": rule["label"],
            "priority": rule["priority"],
        }
        return record(first_word=first_word, last_word=last_word, **rule_fields)

    def extract_detections(words: Column) -> Column:
        start_offsets = array_compact(
            transform(words, lambda word, index: when(word.startswith("<"), index))
        )
        end_offsets = array_compact(
            transform(words, lambda word, index: when(word.endswith(">"), index))
        )
        return zip_with(start_offsets, end_offsets, build_detection)

    return let(
        split(
            trim(regexp_replace(normalized_text, rule["pattern"], lit(" <$1>"))), " "
        ),
        extract_detections,
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Flag each detection that is suppressed by another.

    Each rule starts at most one match per word, so overlapping detections are at most ``window_radius`` positions
    apart in the sorted array.
    """
    max_span_length = array_max(
        transform(
            detections,
            lambda detection: detection["last_word"] - detection["first_word"] + 1,
        )
    )

    def flag_suppressed(window_radius: Column) -> Column:
        def add_suppressed_flag(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                detections,
                greatest(index + 1 - window_radius, lit(1)),
                2 * window_radius + 1,
            )
            return detection.withField(
                "suppressed",
                exists(neighbors, lambda other: _suppresses(other, detection)),
            )

        return transform(detections, add_suppressed_flag)

    return let(
        max_span_length * size(array_distinct(detections["rule"])), flag_suppressed
    )


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["first_word"] <= detection["last_word"]) & (
        detection["first_word"] <= other["last_word"]
    )
    contains = (other["first_word"] <= detection["first_word"]) & (
        detection["last_word"] <= other["last_word"]
    )
    same_span = (other["first_word"] == detection["first_word"]) & (
        other["last_word"] == detection["last_word"]
    )
    wins_tiebreak = contains & (~same_span | (other["rule"] < detection["rule"]))
    has_higher_priority = other["priority"] > detection["priority"]
    return (overlaps & has_higher_priority) | (
        (other["priority"] == detection["priority"]) & wins_tiebreak
    )
