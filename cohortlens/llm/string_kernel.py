"""The gap-weighted subsequence kernel (Lodhi et al., "Text Classification using String Kernels", 2002).

Each word is padded with boundary markers and has one feature per four-character subsequence, weighted by ``DECAY`` to
the power of the number of skipped characters. Inserting a character therefore down-weights a word's features without
removing them. Feature vectors are L2-normalised, treating a word's subsequences as distinct, and hashed into
``NUM_SLOTS`` slots.

A string may also contain several words. Subsequences then span its spaces, which count as gaps with no penalty
(Cancedda, Gaussier, Goutte and Renders, "Word-Sequence Kernels", 2003, use a separate decay factor per symbol).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.words import to_byte_buffer, concat_ranges, add_boundary_markers

LENGTH, MAX_GAPS, DECAY = 4, 2, 0.7
SLOT_BITS = 22
NUM_SLOTS = 2**SLOT_BITS

# One odd multiplier per position in a subsequence.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)


@dataclass(frozen=True)
class KernelExpansion:
    """A weighted sum of kernels against a set of landmarks, stored as one weight per hashed feature."""

    slots: np.ndarray
    weights: np.ndarray

    def at(self, words: pa.Array) -> np.ndarray:
        """Evaluate the expansion for each of ``words``. The cost does not depend on the number of landmarks."""
        dense_weights = np.zeros(NUM_SLOTS, np.float32)
        scores = np.zeros(len(words))
        dense_weights[self.slots] = self.weights
        for word_ids, slots, values in _iter_subsequences(words):
            scores += values * np.bincount(
                word_ids, sum(map(dense_weights.take, slots)), len(words)
            )
        return scores


def build_kernel_expansion(
    landmarks: pa.Array, coefficients: np.ndarray
) -> KernelExpansion:
    """Build the expansion that maps a word to the sum of ``coefficient * kernel(word, landmark)``."""
    landmark_ids, slots, values = _extract_features(landmarks)
    unique_slots, inverse = np.unique(slots, return_inverse=True)
    return KernelExpansion(
        unique_slots,
        np.bincount(inverse, values * coefficients[landmark_ids]).astype(np.float32),
    )


def compute_kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel matrix, with one row per word and one column per landmark."""
    word_ids, slots, values = _extract_features(words)
    landmark_ids, landmark_slots, landmark_values = _extract_features(landmarks)
    slot_counts = np.bincount(landmark_slots, minlength=NUM_SLOTS)
    left = np.repeat(np.arange(len(slots)), slot_counts[slots])
    right = np.argsort(landmark_slots)[
        concat_ranges(
            np.cumsum(slot_counts)[slots] - slot_counts[slots], slot_counts[slots]
        )
    ]
    flat_indices = word_ids[left] * len(landmarks) + landmark_ids[right]
    products = values[left] * landmark_values[right]
    return np.bincount(flat_indices, products, len(words) * len(landmarks)).reshape(
        len(words), len(landmarks)
    )


def _extract_features(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the word index, hash slot and feature value of every subsequence as parallel arrays."""
    chunks = [
        (ids, slots, values[ids])
        for ids, slot_arrays, values in _iter_subsequences(words)
        for slots in slot_arrays
    ]
    return tuple(map(np.concatenate, zip(*chunks)))


def _iter_subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """For each gap count, yield the word index per start, the hash slots per skip pattern and the value per word."""
    padded = add_boundary_markers(pc.replace_substring(words, " ", ""))
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_hashes = code_points * _HASH_MULTIPLIERS[:, None]
    char_hashes = (char_hashes ^ char_hashes >> 15) * _HASH_MULTIPLIERS[0]
    word_ids = np.repeat(np.arange(len(words)), lengths)
    pattern_counts = {
        gaps: comb(LENGTH - 2 + gaps, gaps) for gaps in range(MAX_GAPS + 1)
    }
    squared_norms = sum(
        count * DECAY ** (2 * gaps) * (lengths - LENGTH - gaps + 1).clip(0)
        for gaps, count in pattern_counts.items()
    )
    for gaps in pattern_counts:
        last = LENGTH - 1 + gaps
        starts = np.flatnonzero(word_ids[:-last] == word_ids[last:])
        endpoint_hashes = char_hashes[0, :-last] + char_hashes[-1, last:]
        skip_patterns = combinations(range(1, last), LENGTH - 2)
        hashes = (
            sum(
                (char_hashes[n, pos : pos - last] for n, pos in enumerate(pattern, 1)),
                endpoint_hashes,
            )
            for pattern in skip_patterns
        )
        slots = [
            pattern_hashes.take(starts) >> (32 - SLOT_BITS) for pattern_hashes in hashes
        ]
        yield word_ids[starts], slots, DECAY**gaps / np.sqrt(squared_norms.clip(1))
