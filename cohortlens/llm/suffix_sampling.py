"""Minimizer sampling of a text's suffixes, so that identical windows always select the same suffix.

A k-mer is the first k bytes of a suffix. Every window of the text is anchored at its minimizer, the k-mer with the
lowest hash, which depends only on the window's content (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent
windows usually share a minimizer. K-mers that are frequent in the corpus rank last, so that a common line does not
anchor all the distinct windows around it (Jain et al., "Weighted minimizer sampling improves long read mapping", 2020).
"""

from collections.abc import Iterator

import numpy as np

# Windows are processed in batches of this size so that the arrays fit in the CPU cache.
WINDOWS_PER_BATCH = 2**16

# Frequent k-mers are looked up by this many leading bits of their hash. False positives do not affect results.
_LOOKUP_TABLE_BITS = 22

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_POSITION_BITS = 31


def kmer_length(window_size: int) -> int:
    """Return the k-mer length in bytes: a power of two, at most 32 and at most half the window size."""
    return min(32, 1 << max(window_size.bit_length() - 2, 0))


def hash_kmers(data: np.ndarray, k: int) -> np.ndarray:
    """Compute a 32-bit hash of the ``k`` bytes at each position of ``data``, doubling the hashed width each step."""
    hashes = data.astype(np.uint32)
    for width in (1 << step for step in range(k.bit_length() - 1)):
        left = hashes[:-width] * _HASH_MULTIPLIER
        hashes = (left ^ (left >> 15)) + hashes[width:]
    return hashes * _HASH_MULTIPLIER


def build_frequent_kmer_table(hashes: np.ndarray) -> np.ndarray:
    """Build a boolean lookup table from the ``hashes`` of frequent k-mers."""
    table = np.zeros(2**_LOOKUP_TABLE_BITS, bool)
    table[hashes >> (32 - _LOOKUP_TABLE_BITS)] = True
    return table


def iter_minimizer_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int, frequent_kmers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of (text index, start, minimizer, end) rows; all windows in ``data[start:end]`` share the minimizer.

    ``offsets`` delimits the texts. Each window that lies within a single text belongs to exactly one row.
    """
    boundaries = np.unique(np.concatenate([offsets, offsets - window_size + 1]))
    for base in range(0, len(data) - window_size + 1, WINDOWS_PER_BATCH):
        minimizers = _find_minimizers(
            data[base : base + WINDOWS_PER_BATCH + window_size - 1],
            window_size,
            frequent_kmers,
        )
        batch_boundaries = (
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            - base
        )
        splits = np.union1d(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
            np.append(batch_boundaries, [0, len(minimizers)]),
        )
        starts = base + splits[:-1]
        ends = base + splits[1:] - 1 + window_size
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        yield np.column_stack([text_ids, starts, base + minimizers[splits[:-1]], ends])[
            ends <= offsets[text_ids + 1]
        ]


def _find_minimizers(
    data: np.ndarray, window_size: int, frequent_kmers: np.ndarray
) -> np.ndarray:
    """Return the minimizer position for each window of ``data``. Ties go to the leftmost k-mer."""
    k = kmer_length(window_size)
    hashes = hash_kmers(data, k)
    ranks = hashes.astype(np.uint64) << _POSITION_BITS
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    ranks[frequent_kmers.take(hashes >> (32 - _LOOKUP_TABLE_BITS))] |= np.uint64(
        1 << 63
    )
    covered, kmers_per_window = 1, window_size - k + 1
    while covered < kmers_per_window:
        step = min(covered, kmers_per_window - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered = covered + step
    return (ranks & np.uint64(2**_POSITION_BITS - 1)).view(np.int64)
