"""Split documents and benchmark items into overlapping passages, encoded as rows of term ids.

Benchmark words have term ids 1, 2, ...; out-of-vocabulary words and padding map to ``OOV_TERM``.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    lengths_to_offsets,
    split_normalized_words,
    concat_ranges,
)

OOV_TERM = 0

# A passage starts every STRIDE words and spans two strides. Checks also use MARGIN strides of context on each side.
STRIDE, MARGIN = 16, 2
PASSAGE_WORDS = 2 * STRIDE

# Items of up to this many words are also stored as exact hashes: with one word missing, a match would be
# indistinguishable from chance.
WHOLE_ITEM_WORDS = 4

# Terms are keyed by this many bits of the word hash, which bounds the vocabulary size for any benchmark.
SLOT_BITS = 22

# Scripts written without spaces. Each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\pM*"


@dataclass(frozen=True)
class Vocabulary:
    """The benchmark vocabulary, stored as the sorted hash ``slots`` of its words."""

    slots: np.ndarray

    @property
    def size(self) -> int:
        """The number of terms, including ``OOV_TERM``."""
        return len(self.slots) + 1

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to term ids."""
        indices = np.searchsorted(self.slots, slots := hashes_to_slots(hashes))
        return np.where(
            self.slots.take(indices, mode="clip") == slots, indices + 1, OOV_TERM
        ).astype(np.int32)


@dataclass(frozen=True)
class BenchmarkItems:
    """Tokenized benchmark items and their ``passages``.

    ``first_words`` holds the hashes of each item's leading words, and ``owner`` holds each passage's item index.
    """

    ids: pa.Array
    lengths: np.ndarray
    first_words: np.ndarray
    answers: list[np.ndarray]
    passages: np.ndarray
    owner: np.ndarray
    is_question: np.ndarray


@dataclass(frozen=True)
class Passages:
    """Texts stored as rows of ``strides``, separated by padding rows. Passage ``p`` starts at row ``row[p]``.

    ``hashes`` has the same layout, with each word's full hash instead of its term id.
    """

    strides: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    def terms(self, passage_slice: slice = slice(None)) -> np.ndarray:
        """Return the term ids of the passages in ``passage_slice`` (all passages by default)."""
        return np.hstack(
            [
                self.strides[self.row[passage_slice]],
                self.strides[self.row[passage_slice] + 1],
            ]
        )

    def vectors(self, term_vectors: np.ndarray, passage_slice: slice) -> np.ndarray:
        """Sum the term vectors of each passage in a contiguous slice, computing each shared stride only once."""
        rows = self.row[passage_slice]
        stride_sums = np.zeros(
            (rows[-1] - rows[0] + 2, term_vectors.shape[1]), term_vectors.dtype
        )
        for terms in self.strides[rows[0] : rows[-1] + 2].T:
            stride_sums += term_vectors.take(terms % len(term_vectors), axis=0)
        return stride_sums[rows - rows[0]] + stride_sums[rows - rows[0] + 1]

    def surroundings(
        self, passage_indices: np.ndarray, as_hashes: bool = False
    ) -> np.ndarray:
        """Return the term ids or hashes of the given passages, with ``MARGIN`` strides of context on each side."""
        rows = self.row[passage_indices, None] + np.arange(-MARGIN, MARGIN + 2)
        return (self.hashes if as_hashes else self.strides)[rows].reshape(
            len(passage_indices), rows.shape[1] * STRIDE
        )

    def holds(self, phrase: np.ndarray, passage_idx: int, within: int) -> bool:
        """Check whether ``phrase`` occurs contiguously in the same text, up to about ``within`` words from a passage."""
        start, end = np.searchsorted(self.text, self.text[passage_idx] + np.arange(2))
        context_strides = within // STRIDE + MARGIN
        context = self.strides[
            self.row[
                max(start, passage_idx - context_strides) : min(
                    end, passage_idx + context_strides + 2
                )
            ]
        ].ravel()
        if not 0 < len(phrase) <= len(context):
            return False
        return bool(
            (np.lib.stride_tricks.sliding_window_view(context, len(phrase)) == phrase)
            .all(axis=1)
            .any()
        )


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index from ``width``-word phrases to the item passages that contain them.

    ``keys`` holds the sorted phrase hashes, and ``passages`` is the number of item passages. The posting list for
    phrase ``k`` is ``holders[offsets[k]:offsets[k + 1]]``.
    """

    width: int
    passages: int
    keys: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray

    def shared_with(self, terms: np.ndarray) -> np.ndarray:
        """Return a mask, per row of ``terms``, of the item passages with a phrase starting in the row's first stride."""
        rows, keys = _compute_phrase_keys(
            terms[:, : STRIDE + self.width - 1], self.width
        )
        key_indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[key_indices] == keys)
        is_shared = np.zeros((len(terms), self.passages), bool)
        # A phrase may occur in every item. Batch the hits so they never expand to more pairs than the result has cells.
        for hit_batch in (
            hits[start : start + len(terms)]
            for start in range(0, len(hits), len(terms))
        ):
            starts = self.offsets[key_indices[hit_batch]]
            counts = self.offsets[key_indices[hit_batch] + 1] - starts
            is_shared[
                np.repeat(rows[hit_batch], counts),
                self.holders[concat_ranges(starts, counts)],
            ] = True
        return is_shared


def tokenize_for_search(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts with ``split_normalized_words``, splitting scripts written without spaces into characters."""
    words = split_normalized_words(texts)
    if not pc.any(
        pc.match_substring_regex(
            words.vocabulary.filter(_is_non_ascii(words)), _UNSPACED_SCRIPT_PATTERN
        )
    ).as_py():
        return words
    return split_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to the top ``SLOT_BITS`` bits, as stored in a ``Vocabulary``."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def split_into_passages(texts: pa.Array, vocabulary: Vocabulary) -> Passages:
    """Split full ``texts`` into passages encoded with a benchmark's ``vocabulary``."""
    words = tokenize_for_search(texts)
    stride_counts = -(-words.lengths // STRIDE)
    word_hashes = np.insert(words.hashes(), 0, OOV_TERM)
    first_rows = MARGIN + lengths_to_offsets(stride_counts + MARGIN + 1)
    word_ids = np.zeros((first_rows[-1], STRIDE), np.intp)
    word_ids.flat[concat_ranges(first_rows[:-1] * STRIDE, words.lengths)] = (
        words.ids + 1
    )
    strides = np.insert(vocabulary.terms(word_hashes[1:]), 0, OOV_TERM)[word_ids]
    text_indices = np.repeat(np.arange(len(texts)), stride_counts)
    return Passages(
        strides,
        word_hashes[word_ids],
        concat_ranges(first_rows[:-1], stride_counts),
        text_indices,
        STRIDE * concat_ranges(0, stride_counts),
    )


def split_benchmark_items(
    items: pa.RecordBatch, vocabulary: Vocabulary
) -> BenchmarkItems:
    """Split items whose ``text`` ends with their ``answer`` into passages, aligning the last one to the item's end."""
    words, answers = (tokenize_for_search(items[name]) for name in ("text", "answer"))
    last_starts = (words.lengths - PASSAGE_WORDS).clip(0)
    passage_counts = np.where(words.lengths > 0, 1 - (-last_starts // STRIDE), 0)
    item_indices = np.repeat(np.arange(len(items)), passage_counts)
    positions = np.minimum(
        STRIDE * concat_ranges(0, passage_counts), last_starts[item_indices]
    )[:, None] + np.arange(PASSAGE_WORDS)

    def gather_padded(
        values: np.ndarray, item_idx: np.ndarray, within: np.ndarray
    ) -> np.ndarray:
        in_bounds = within < words.lengths[item_idx, None]
        return np.insert(values, 0, OOV_TERM)[
            (words.offsets[item_idx, None] + within + 1) * in_bounds
        ]

    hashes = words.hashes()[words.ids]
    answer_terms = vocabulary.terms(answers.hashes())[answers.ids]
    return BenchmarkItems(
        ids=items["item_id"],
        lengths=words.lengths,
        first_words=gather_padded(
            hashes, np.arange(len(items)), np.arange(WHOLE_ITEM_WORDS)
        ),
        answers=[answer_terms[start:end] for start, end in pairwise(answers.offsets)],
        passages=gather_padded(vocabulary.terms(hashes), item_indices, positions),
        owner=item_indices,
        is_question=positions < (words.lengths - answers.lengths)[item_indices, None],
    )


def build_phrase_index(
    passages: np.ndarray, width: int, start_mask: np.ndarray | bool = True
) -> PhraseIndex:
    """Index the ``width``-word phrases in item ``passages`` that start at positions selected by ``start_mask``."""
    postings, keys = _compute_phrase_keys(passages, width, start_mask)
    keys, postings = np.unique(
        np.column_stack([keys, postings.astype(np.uint64)]), axis=0
    ).T
    keys, counts = np.unique(keys, return_counts=True)
    return PhraseIndex(
        width,
        len(passages),
        keys,
        lengths_to_offsets(counts),
        postings.astype(np.int32),
    )


def common_subsequence_weights(
    query_terms: np.ndarray, weights: np.ndarray, candidate_terms: np.ndarray
) -> np.ndarray:
    """Return, per row, the maximum total weight of a common subsequence of ``query_terms`` and ``candidate_terms``."""
    best_scores = np.zeros(
        (len(candidate_terms), candidate_terms.shape[1] + 1), np.float32
    )
    for term, weight in zip(query_terms.T, weights.T):
        extended_scores = best_scores[:, :-1] + weight[:, None] * (
            candidate_terms == term[:, None]
        )
        best_scores[:, 1:] = np.maximum.accumulate(
            np.maximum(best_scores[:, 1:], extended_scores), axis=1
        )
    return best_scores[:, -1]


def longest_common_substring_lengths(
    query_terms: np.ndarray, candidate_terms: np.ndarray
) -> np.ndarray:
    """Return, per row, the length of the longest contiguous run of terms in both inputs. ``OOV_TERM`` never matches."""
    run_lengths = np.zeros(
        (len(candidate_terms), candidate_terms.shape[1] + 1), np.int16
    )
    max_lengths = np.zeros(len(candidate_terms), np.int16)
    for term in query_terms.T[:, :, None]:
        run_lengths[:, 1:] = (run_lengths[:, :-1] + 1) * (
            (candidate_terms == term) & (term != OOV_TERM)
        )
        max_lengths = np.maximum(max_lengths, run_lengths.max(axis=1))
    return max_lengths


def _compute_phrase_keys(
    terms: np.ndarray, width: int, start_mask: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each ``width``-term n-gram selected by ``start_mask`` that has no ``OOV_TERM``."""
    num_starts = terms.shape[1] - width + 1
    keys = np.zeros((len(terms), num_starts), np.uint64)
    is_valid = np.ones((len(terms), num_starts), bool) & start_mask
    for shifted in (terms[:, shift : shift + num_starts] for shift in range(width)):
        keys = keys * HASH_MULTIPLIER + shifted.astype(np.uint64)
        is_valid &= shifted != OOV_TERM
    return np.flatnonzero(is_valid) // num_starts, keys[is_valid]


def _is_non_ascii(words: TokenizedTexts) -> pa.Array:
    return pc.invert(pc.string_is_ascii(words.vocabulary))
