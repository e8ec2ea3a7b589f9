"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

Words are the runs between ASCII white space, and lines are split at line feeds. The measures follow Rae et al.,
"Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021), appendix A.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortlens.llm.columns import let, record, sanitized_text, expand_struct


@dataclass(frozen=True)
class Threshold:
    """A document passes if its ``measure``, a count or one of ``RATIOS``, lies between the bounds or on one."""

    measure: str
    low: float = -inf
    high: float = inf


# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

DEFAULT_THRESHOLDS = (
    Threshold("n_words", low=20),
    Threshold("mean_word_length", low=3, high=10),
    Threshold("symbol_ratio", high=0.1),
    Threshold("exclamation_ratio", high=0.2),
    Threshold("capital_ratio", high=0.4),
    Threshold("letterless_word_ratio", high=0.3),
    Threshold("stop_word_ratio", low=0.03),
    Threshold("repeat_word_ratio", high=0.3),
    Threshold("dup_line_ratio", high=0.3),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    *"a an and are as at be by for from have in is it not of on or that the this to was with".split(),
    *"au dans de des du en est et il la le les ne par pas pour que qui sur un une".split(),
    *"als auf das dem den der die ein eine für im ist mit nicht sich und von zu".split(),
    *"al con del el es las lo los no para por se su una y".split(),
)

REPEAT_WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """``docs`` with their counts, the ``failed_rules`` in table order, and whether they are ``kept``.

    The counts are those that ``RATIOS`` names. Only lines with a word count, and ``n_dup_lines`` are those that
    equal an earlier one. ``n_repeat_words`` are the words in any 8-word window that the text holds more than once.

    A null or empty text has all counts 0, and a ratio over nothing is 0, so it fails every positive lower bound.
    Rows are judged one by one in O(n log n) of their length: repeated rows get the same verdict, an empty table
    stays empty, and other columns pass through unless a result has their name.
    """

    def judged(counts: Column) -> Column:
        broken = (
            when(
                ~_compute_measure(counts, rule.measure).between(rule.low, rule.high),
                rule.measure,
            )
            for rule in thresholds
        )
        failed = array_compact(array(*broken).cast("array<string>"))
        return let(
            failed,
            lambda names: counts.withField("failed_rules", names).withField(
                "kept", size(names) == 0
            ),
        )

    def counted(text: Column) -> Column:
        return let(
            regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            lambda words: _compute_counts(text, words, stop_words),
        )

    return expand_struct(docs, let(let(sanitized_text(), counted), judged))


def _compute_measure(counts: Column, name: str) -> Column:
    if name not in RATIOS:
        return counts[name]
    part, whole = RATIOS[name]
    return counts[part] / greatest(counts[whole], lit(1))


def _compute_counts(text: Column, words: Column, stop_words: Sequence[str]) -> Column:
    def with_lines(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_stop_words": size(
                F.filter(words, lambda word: _is_stop_word(word, stop_words))
            ),
            "n_repeat_words": when(
                _may_have_repeats(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return record(**{name: count.cast("long") for name, count in counts.items()})

    return let(
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)), with_lines
    )


def _is_stop_word(word: Column, stop_words: Sequence[str]) -> Column:
    # Looking up three spellings is cheaper than lower-casing every word.
    return word.isin(
        sorted(
            {
                form
                for stop in stop_words
                for form in (stop, stop.capitalize(), stop.upper())
            }
        )
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        rtrim(line, lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _may_have_repeats(words: Column) -> Column:
    """Whether two windows have the same hash. Most texts have none, and so skip sorting their windows."""

    def doubled(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda left: zip_with(
                left, F.slice(left, width + 1, size(left)), _pair_hash
            ),
        )

    hashes, width = words, 1
    while 2 * width <= REPEAT_WINDOW_WORDS:
        hashes, width = doubled(hashes, width), 2 * width
    return size(array_distinct(hashes)) < size(words)


def _pair_hash(left: Column, right: Column) -> Column:
    return xxhash64(left, right)


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows brings equal ones together; each then covers the words up to the next repeated one."""

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["words"].isin(
                get(windows, place - 1)["words"], get(windows, place + 1)["words"]
            )

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, at: least(
                get(starts, at + 1) - start, lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(new_words, lit(0), lambda total, more: total + more)

    windows = transform(
        F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW_WORDS + 1, lit(0))),
        lambda _, start: record(
            words=concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW_WORDS)),
            start=start,
        ),
    )
    return let(let(sort_array(windows), repeated_starts), covered)
