"""Secret scans by two character Markov models, one of random strings and one of ordinary identifiers.

Every long run of key-like characters is scored by the log-likelihood ratio of the two models. Three fixed patterns
add what needs no model, such as an ordinary word assigned to ``password``.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    sha2,
    substr,
    substring,
    translate,
    unhex,
    upper,
    xxhash64,
)

from cohortlens.llm.columns import record
from cohortlens.llm.corpus import sample_texts
from cohortlens.llm.words import to_byte_buffer, apply_text_udf

# Each fixed kind's pattern, and the least length of its last group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# For masking: what leads up to a secret of each fixed kind, and its characters. A hexadecimal one mixes both sorts.
MASKING_PATTERNS = {
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?=[A-Za-z0-9+/_.=-]{12})""": "[A-Za-z0-9+/_.=-]",
    r"(?=AKIA[A-Z0-9]{14})": "[A-Z0-9]",
    r"(?=[0-9a-f]{16})(?<![0-9a-f])(?=[0-9]++[a-f]|[a-f]++[0-9])": "[0-9a-f]",
}

# The pattern and the least length of the strings that the models score.
RANDOM = "random"
CANDIDATE = (r"([A-Za-z0-9+/_-]{16,})", 16)

# The characters that the models know. A space stands before the start of a string.
ALPHABET = " " + string.ascii_letters + string.digits + "+/_-"

# The weights of the estimates given two characters, one and none, and of the even distribution.
INTERPOLATION_WEIGHTS = (0.35, 0.4, 0.2, 0.05)

# Words that identifiers are often made of, whatever language the corpus is in.
CODE_WORDS = """
    abstract access account action adapter add address admin allow api application array async auth backup base batch
    block body buffer build button cache callback change check child class click client close code column command
    common component config connection content context control copy count create current custom data date debug
    default delete detail device display document download element empty enable engine entry error event exception
    execute export factory field file filter find first folder format frame function get global group handler hash
    header height helper host http image import index info input instance interface item java job json key label layout
    length level library limit link list listener load local lock log main manager map max message method model module
    name network next node notify number object option order output package page parser path policy pool primary
    process product profile project property provider proxy public query queue read record remove render report
    request resource response result retry row run schema search security select server service session set settings
    size source start state status storage stream string style support sync system table task template test text thread
    timeout type update url user util valid value version view widget width window work wrapper write xml zone
""".split()

_ASCII_TO_ALPHABET_INDEX = np.array(
    [max(ALPHABET.find(chr(byte)), 0) for byte in range(128)]
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log_ratio": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class RandomnessModel:
    """For each two characters and the next, the log of how much likelier it is in a random string."""

    log_ratios: np.ndarray

    def log_ratio(self, value: str) -> float:
        """The evidence, in nats, that ``value`` is random. Characters outside the alphabet start a new string."""
        return float(self.log_ratios_of([value])[0])

    def log_ratios_of(self, values: Sequence[str]) -> np.ndarray:
        """The ``log_ratio`` of many strings, in one pass."""
        codes = _ASCII_TO_ALPHABET_INDEX[
            np.frombuffer(
                "".join(f"  {value}" for value in values).encode("ascii", "replace"),
                np.uint8,
            )
        ]
        evidence = self.log_ratios[codes[:-2], codes[1:-1], codes[2:]] * (codes[2:] > 0)
        owner = np.repeat(np.arange(len(values)), [len(value) + 2 for value in values])
        return np.bincount(owner[2:], evidence, len(values))


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models on strings (``text``) labelled ``is_random``. Rows with a null in either are left out.

    Only counts of character triples reach the application, and the alphabet bounds their number. Without samples of
    both kinds no string has any evidence for it.
    """
    known = concat(lit("  "), regexp_replace("text", f"[^{re.escape(ALPHABET)}]", " "))
    triples = explode(regexp_extract_all(known, lit("(?=(..[^ ]))"), 1)).alias("triple")
    labelled = samples.filter(col("is_random").isNotNull()).select(
        col("is_random").cast("int"), triples
    )
    found = labelled.groupBy("is_random", "triple").count().toArrow()
    counts = np.zeros((2, *[len(ALPHABET)] * 3))
    characters = _ASCII_TO_ALPHABET_INDEX[
        to_byte_buffer(found["triple"].combine_chunks())[0]
    ].reshape(-1, 3)
    counts[(found["is_random"].to_numpy(), *characters.T)] = found["count"].to_numpy()
    ordinary, random = counts
    log_ratios = np.log(
        _smooth_trigram_counts(random) / _smooth_trigram_counts(ordinary)
    ) * (ordinary.any() and random.any())
    return RandomnessModel(log_ratios.astype(np.float32))


def generate_training_samples(
    docs: DataFrame, max_documents: int = 500, size: int = 4000
) -> DataFrame:
    """Training strings for a corpus that has none: ``size`` random ones and up to twice as many others per style.

    Random strings are digests written in the alphabets that keys use. Ordinary ones are identifiers, paths, numbers
    and placeholders, built from ``CODE_WORDS`` and from the words of about ``max_documents`` of ``docs``.
    """
    numbers = docs.sparkSession.range(size)
    picks = (
        lit(CODE_WORDS)[pmod(F.hash("id", lit(place)), len(CODE_WORDS))]
        for place in range(3)
    )
    three_words = regexp_extract_all(
        lower("text"), lit(r"(?<!\S)[a-z]{2,40} [a-z]{2,40} [a-z]{2,40}"), 0
    )
    of_corpus = sample_texts(docs, max_documents).select(
        explode(three_words).alias("words")
    )
    phrases = (
        of_corpus.orderBy(xxhash64("words"))
        .limit(size)
        .union(numbers.select(concat_ws(" ", *picks)))
    )

    def labelled(rows: DataFrame, styles: list[Column], is_random: bool) -> DataFrame:
        return rows.select(
            inline(
                array(
                    *(record(text=style, is_random=lit(is_random)) for style in styles)
                )
            )
        )

    ordinary = labelled(phrases, _build_identifier_variants(col("words")), False)
    return ordinary.union(
        labelled(
            numbers, _build_key_variants(sha2(col("id").cast("string"), 512)), True
        )
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 8.0
) -> DataFrame:
    """``docs`` with their ``secrets``: the ``kind``, ``start``, ``end`` and ``log_ratio`` of each span.

    Positions count code points, the end is exclusive, and a span covers its pattern's whole match. Spans of one kind
    do not overlap. They are ordered by start, and on a tie as in ``PATTERNS``, with the model's ``random`` ones last.
    The model reports what has at least ``min_log_ratio`` nats of evidence; a fixed pattern's match always counts.

    A null or empty text has no secrets, and long texts are scanned whole. Repeated rows get equal results, an empty
    table stays empty, and other columns pass through, except for an earlier ``secrets``.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for kind, (pattern, least) in (SECRET_PATTERNS | {RANDOM: CANDIDATE}).items():
            matches = list(_iter_matches(texts, pattern))
            values = [match[match.lastindex] for _, match in matches]
            for (row, match), value, log_ratio in zip(
                matches, values, model.log_ratios_of(values)
            ):
                if len(value) >= least and (
                    kind != RANDOM or log_ratio >= min_log_ratio
                ):
                    spans[row].append((kind, *match.span(), log_ratio))
        return pa.array(
            [sorted(found, key=lambda span: span[1]) for found in spans], _SPANS_TYPE
        )

    returns = "array<struct<kind: string, start: long, end: long, log_ratio: double>>"
    return docs.withColumn("secrets", apply_text_udf(scan, returns))


def mask_secrets(text: Column) -> Column:
    """``text`` with stars over the secrets that need no model, in built-in functions. Lengths and nulls stay."""
    for lead, characters in MASKING_PATTERNS.items():
        # After a secret's first character, each match continues where the last one ended.
        text = regexp_replace(text, rf"(\G(?!\A)|{lead}){characters}", "$1*")
    return text


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Every match, with its row. Arrow's matcher gives no positions, but is far quicker at skipping the other texts."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _smooth_trigram_counts(triples: np.ndarray) -> np.ndarray:
    """P(third | first, second). Each order leans on the one below it, the more so the rarer its context is."""
    estimates = [np.full(len(ALPHABET), 1 / len(ALPHABET))]
    for counts in (triples.sum(axis=(0, 1)), triples.sum(axis=0), triples):
        estimates.append(
            (counts + 10 * estimates[-1]) / (counts.sum(axis=-1, keepdims=True) + 10)
        )
    return sum(
        weight * estimate
        for weight, estimate in zip(INTERPOLATION_WEIGHTS, reversed(estimates))
    )


def _build_identifier_variants(words: Column) -> list[Column]:
    def joined(spaced: Column, separator: str) -> Column:
        return replace(spaced, lit(" "), lit(separator))

    capitalised = joined(initcap(words), "")
    number = pmod(xxhash64(words), lit(10**16)).cast("string")
    return [
        *(joined(words, separator) for separator in ("", "_", "-", "/")),
        *(joined(upper(words), separator) for separator in ("", "_")),
        capitalised,
        concat(left(words, lit(1)), substr(capitalised, lit(2)), left(number, lit(2))),
        concat_ws(
            "-",
            left(number, lit(4)),
            right(number, lit(2)),
            joined(initcap(words), "_"),
        ),
        repeat(right(words, lit(1)), 12),
        number,
    ]


def _build_key_variants(digest: Column) -> list[Column]:
    base64 = regexp_replace(F.base64(unhex(digest)), r"[\s=]", "")
    hexadecimal = left(digest, lit(40))
    return [
        hexadecimal,
        upper(right(digest, lit(20))),
        regexp_replace(
            right(digest, lit(32)), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        ),
        left(base64, lit(40)),
        translate(substring(base64, 41, 40), "+/", "-_"),
        regexp_replace(base64, "[^A-Z0-9]", ""),
        regexp_replace(base64, "[^a-z0-9]", ""),
    ]
