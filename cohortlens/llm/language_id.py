"""Language identification with a mixture model.

Each word of a document is assumed to come from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation (EM) estimates the document's language proportions, and a language is selected only if it
improves the log-likelihood by more than a penalty (following Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents", 2014). An extra background component, uniform over all n-grams,
accounts for text in languages that were not seen in training.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortlens.llm.columns import sanitized_text, expand_struct
from cohortlens.llm.words import (
    TokenizedTexts,
    to_byte_buffer,
    lengths_to_offsets,
    apply_text_udf,
    split_normalized_words,
    to_struct_array,
    iter_text_blocks,
    add_boundary_markers,
)

UNDETERMINED = "und"

# The model is a (languages, buckets) matrix, so these two limits cap what is collected and sent to executors (64 MB).
MAX_LANGUAGES = 256
BUCKET_BITS = 16
NUM_BUCKETS = 2**BUCKET_BITS

NGRAM_BYTES = 4
SMOOTHING_WEIGHT = 0.01
EM_ITERATIONS = 12
EXTRA_LANGUAGE_PENALTY = 2.0

# Floor on a word's likelihood in any language, relative to its most likely one, since names occur in all languages.
LOANWORD_LIKELIHOOD = 1e-3

_RESULT_SCHEMA = (
    "struct<lang_pred: string, lang_score: double, lang_shares: map<string, double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """The log-probability of each n-gram bucket in each of the ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_profiles(
    examples: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit an n-gram profile per ``lang`` from ``text``, ignoring rows without letters or with a null or ``und`` label.

    Counts are pre-aggregated per partition, so only partial counts are shuffled, even when languages are skewed. The
    model takes 256 KB per language. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled = examples.filter(col("lang") != UNDETERMINED).select(
        "lang", sanitized_text().alias("text")
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"At most {max_languages} languages can be learned at once.")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), NUM_BUCKETS))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["count"].to_numpy()
    smoothed = (1 - SMOOTHING_WEIGHT) * counts / counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING_WEIGHT / NUM_BUCKETS
    return LanguageProfiles(
        tuple(languages.to_pylist()), np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: float = EXTRA_LANGUAGE_PENALTY,
    em_steps: int = EM_ITERATIONS,
) -> DataFrame:
    """Add the main language ``lang_pred``, a ``lang_score`` from 0 to 1, and the ``lang_shares`` map to ``docs``.

    Shares are proportions of words and sum to 1, with text in unknown languages under ``und``. Each additional language
    must improve the log-likelihood by ``penalty * ln(words + 1)``. The score is the main language's share multiplied by
    its posterior probability against the languages that were not selected. Ties are broken alphabetically.
    Each mixture is fitted with ``em_steps`` EM iterations. Closely related languages may need more.

    A text that is null or has no letters gets ``und``, a score of 0 and no shares, as does every text if ``profiles``
    is empty. Long texts are not truncated. Duplicate rows get identical results, empty input gives an empty result,
    and other columns pass through unless they have the same name as an output column.
    """
    return expand_struct(
        docs,
        apply_text_udf(
            lambda texts: _identify_batch(texts, profiles, penalty, em_steps),
            _RESULT_SCHEMA,
        ),
    )


def filter_by_language(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that are mainly in one known language.

    If ``profiles`` is empty, languages cannot be identified, so only texts without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    prediction = apply_text_udf(
        lambda texts: _identify_batch(texts, profiles), _RESULT_SCHEMA
    )
    return docs.filter(prediction["lang_score"] >= min_score)


def _extract_words_with_letters(texts: pa.Array) -> TokenizedTexts:
    words = split_normalized_words(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.ids]
    return TokenizedTexts(
        words.vocabulary,
        words.ids[has_letter],
        lengths_to_offsets(has_letter)[words.offsets],
    )


def _iter_ngram_buckets(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word ids and hash buckets of all n-grams for each n, padding words with a space on both sides."""
    data, offsets = to_byte_buffer(add_boundary_markers(vocabulary))
    word_ids = np.repeat(np.arange(len(vocabulary)), np.diff(offsets))
    packed = np.zeros(len(data) + 1, np.uint32)
    for end_offset in range(NGRAM_BYTES):
        packed = packed[:-1] << 8 | data[end_offset:]
        within_word = word_ids[: len(packed)] == word_ids[end_offset:]
        yield word_ids[end_offset:][within_word], (
            packed[within_word] * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
        ).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(NUM_BUCKETS))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in iter_text_blocks(texts):
                words = _extract_words_with_letters(texts[block])
                word_counts = np.bincount(
                    words.ids, minlength=len(words.vocabulary)
                ).astype(float)
                for word_ids, buckets in _iter_ngram_buckets(words.vocabulary):
                    totals[language.as_py()] += np.bincount(
                        buckets, word_counts[word_ids], NUM_BUCKETS
                    )
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )


def _compute_word_likelihoods(
    vocabulary: pa.Array, profiles: LanguageProfiles
) -> np.ndarray:
    """Return (components, words) likelihoods, relative to each word's maximum. The background component is last."""
    logliks = np.zeros((len(profiles.languages) + 1, len(vocabulary)), np.float32)
    for word_ids, buckets in _iter_ngram_buckets(vocabulary):
        for language_logliks, profile in zip(logliks, profiles.log_probabilities):
            language_logliks += np.bincount(word_ids, profile[buckets], len(vocabulary))
        logliks[-1] -= np.bincount(word_ids, minlength=len(vocabulary)) * np.log(
            NUM_BUCKETS
        )
    # N-grams of different lengths cover the same bytes, so average their log-likelihoods to avoid overcounting.
    return np.exp(
        np.maximum(
            (logliks - logliks.max(axis=0)) / NGRAM_BYTES,
            np.float32(np.log(LOANWORD_LIKELIHOOD)),
        )
    )


def _fit_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, allowed: np.ndarray, em_steps: int
) -> tuple:
    """Run EM over the ``allowed`` components and return the (components, texts) shares and each text's log-likelihood."""
    starts = lengths_to_offsets(lengths)[:-1]
    shares = allowed / allowed.sum(axis=0)
    for _ in range(em_steps):
        joint = np.repeat(
            (shares.clip(1e-9) * allowed).astype(np.float32), lengths, axis=1
        )
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        joint /= marginal
        shares = np.add.reduceat(joint, starts, axis=1) / lengths
    return shares / shares.sum(axis=0), np.add.reduceat(
        np.log(marginal), starts, dtype=float
    )


def _select_languages(
    likelihoods: np.ndarray,
    lengths: np.ndarray,
    monolingual_logliks: np.ndarray,
    penalty: float,
    em_steps: int,
) -> np.ndarray:
    """Return each text's shares after greedy forward selection of components.

    Starts from the best single component and tries the others in descending order of their share in the full mixture.
    """
    components = np.arange(len(monolingual_logliks))[:, None]
    full_shares, full_loglik = _fit_mixtures(
        likelihoods, lengths, np.ones(monolingual_logliks.shape, bool), em_steps
    )
    shares = (components == monolingual_logliks.argmax(axis=0)).astype(float)
    best_loglik = monolingual_logliks.max(axis=0)
    min_gain = penalty * np.log1p(lengths)
    for candidate in np.argsort(-full_shares, axis=0, kind="stable"):
        added = (components == candidate) & (shares == 0)
        can_improve = added.any(axis=0) & (full_loglik - best_loglik > min_gain)
        if can_improve.any():
            allowed = (added | (shares > 0))[:, can_improve]
            new_shares, new_loglik = _fit_mixtures(
                likelihoods[:, np.repeat(can_improve, lengths)],
                lengths[can_improve],
                allowed,
                em_steps,
            )
            improved = new_loglik - best_loglik[can_improve] > min_gain[can_improve]
            text_idx = np.flatnonzero(can_improve)[improved]
            shares[:, text_idx], best_loglik[text_idx] = (
                new_shares[:, improved],
                new_loglik[improved],
            )
    return shares


def _identify_batch(
    texts: pa.Array,
    profiles: LanguageProfiles,
    penalty: float = EXTRA_LANGUAGE_PENALTY,
    em_steps: int = EM_ITERATIONS,
) -> pa.Array:
    # Inference stores one value per word and language, so use smaller blocks for more languages to bound memory.
    blocks = iter_text_blocks(texts, 2**24 // (len(profiles.languages) + 1))
    return pa.concat_arrays(
        [_identify_block(texts[block], profiles, penalty, em_steps) for block in blocks]
    )


def _identify_block(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float, em_steps: int
) -> pa.Array:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    words = _extract_words_with_letters(texts)
    has_words = words.lengths > 0
    main_idx = np.full(len(texts), len(labels) - 1)
    scores = np.zeros(len(texts))
    shares = np.zeros((len(labels), len(texts)))
    if profiles.languages and has_words.any():
        likelihoods = _compute_word_likelihoods(words.vocabulary, profiles).take(
            words.ids, axis=1
        )
        monolingual_logliks = np.add.reduceat(
            np.log(likelihoods), words.offsets[:-1][has_words], axis=1, dtype=float
        )
        shares[:, has_words] = _select_languages(
            likelihoods,
            words.lengths[has_words],
            monolingual_logliks,
            penalty,
            em_steps,
        )
        main_idx[has_words], scores[has_words] = _select_main_language(
            shares[:-1, has_words], monolingual_logliks[:-1]
        )
    text_idx, language_idx = np.nonzero(shares.T)
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))).astype(
        np.int32
    )
    shares_by_language = pa.MapArray.from_arrays(
        offsets, labels.take(language_idx), pa.array(shares[language_idx, text_idx])
    )
    return to_struct_array(
        lang_pred=labels.take(main_idx),
        lang_score=scores,
        lang_shares=shares_by_language,
    )


def _select_main_language(
    shares: np.ndarray, monolingual_logliks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_idx = np.arange(shares.shape[1])
    main_idx = np.where(
        shares.any(axis=0), shares.argmax(axis=0), monolingual_logliks.argmax(axis=0)
    )
    unselected_odds = (
        np.exp(
            np.minimum(monolingual_logliks - monolingual_logliks[main_idx, text_idx], 0)
        )
        * (shares == 0)
    ).sum(axis=0)
    return main_idx, shares[main_idx, text_idx] / (1 + unselected_odds)
