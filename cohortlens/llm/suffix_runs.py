"""Sorting, front coding and merging of suffix runs with longest common prefix (LCP) arrays.

A run is serialised without the prefix that each key shares with its predecessor. The same LCP values let a loser tree
merge runs without comparing known prefixes again (Ng and Kakehi, "Merging String Sequences by Longest Common
Prefixes", 2008; Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020).
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import zstandard

from cohortlens.llm.words import lengths_to_offsets

# Sentinel LCP values: an exhausted run loses every comparison, and an empty tree node accepts any candidate.
_EXHAUSTED, _FREE = -1, sys.maxsize

_NUMBERS_PER_SUFFIX = 6


@dataclass(frozen=True)
class Run:
    """Sorted ``keys`` and their LCP array ``shared``: the leading bytes each key has in common with its predecessor.

    ``before`` holds the text that precedes each suffix, and ``origins`` holds three integers that give its location.
    """

    keys: list[bytes]
    shared: np.ndarray
    before: list[bytes]
    origins: np.ndarray

    def take(self, places: Sequence[int], lcps: Sequence[int]) -> "Run":
        """Return a run of the suffixes at the indices ``places``, with ``lcps`` as its LCP array."""
        keys, before = (
            [values[index] for index in places] for values in (self.keys, self.before)
        )
        return Run(keys, np.array(lcps, np.int64), before, self.origins[places])

    def between(self, start: int, end: int) -> "Run":
        """Return the slice of this run from ``start`` (inclusive) to ``end`` (exclusive)."""
        lcps = np.concatenate([[0], self.shared[start + 1 : end]])
        return Run(
            self.keys[start:end], lcps, self.before[start:end], self.origins[start:end]
        )


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings. The first ``known`` bytes are assumed equal and are skipped."""
    end = min(len(one), len(other))
    if known == end or one[known] != other[known]:
        return known
    diff_bits = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def argsort_with_lcp(keys: list[bytes]) -> tuple[list[int], list[int]]:
    """Return the indices that sort ``keys`` in ascending order, and the LCP array of the sorted keys."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    sorted_keys = [keys[index] for index in order]
    return order, list(map(common_prefix, [b"", *sorted_keys], sorted_keys))


def build_sorted_run(
    keys: list[bytes], before: list[bytes], origins: np.ndarray
) -> Run:
    """Build a sorted run from unsorted suffixes."""
    return Run(keys, np.zeros(len(keys), np.int64), before, origins).take(
        *argsort_with_lcp(keys)
    )


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge non-empty ``runs`` into one sorted run using an LCP-aware loser tree.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. A candidate moving up the
    tree carries its LCP with the most recently emitted key, which is that same winner. The key with the longer LCP
    therefore wins without reading any bytes. Keys are compared only when their LCPs tie, starting from that offset.
    """
    keys, before = (
        list(chain.from_iterable(getattr(run, name) for run in runs))
        for name in ("keys", "before")
    )
    next_lcps = [lcp for run in runs for lcp in (*run.shared[1:].tolist(), _EXHAUSTED)]
    run_sizes = [len(run.keys) for run in runs]
    leaf_parents = np.repeat(
        (len(runs) + np.arange(len(runs))) // 2, run_sizes
    ).tolist()
    losers = [0] * len(runs)
    loser_lcps = [_FREE] * len(runs)

    def sift_up(node: int, candidate: int, known: int) -> tuple[int, int]:
        while node:
            stored_lcp = loser_lcps[node]
            if stored_lcp > known:
                candidate, losers[node] = losers[node], candidate
                known, loser_lcps[node] = stored_lcp, known
            elif stored_lcp == known and _EXHAUSTED < known < _FREE:
                candidate_key = keys[candidate]
                stored_key = keys[losers[node]]
                loser_lcps[node] = lcp = common_prefix(candidate_key, stored_key, known)
                if stored_key[lcp : lcp + 1] < candidate_key[lcp : lcp + 1]:
                    candidate, losers[node] = losers[node], candidate
            node >>= 1
        return candidate, known

    for head in lengths_to_offsets(run_sizes)[:-1].tolist():
        winner, winner_lcp = sift_up(leaf_parents[head], head, 0)
    order, lcps = [], []
    while winner_lcp != _EXHAUSTED:
        order.append(winner)
        lcps.append(winner_lcp)
        winner, winner_lcp = sift_up(
            leaf_parents[winner], winner + 1, next_lcps[winner]
        )
    origins = np.concatenate([run.origins for run in runs])
    return Run(keys, np.zeros(len(keys), np.int64), before, origins).take(order, lcps)


def string_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the length of each byte string."""
    return np.fromiter(map(len, strings), np.int64, len(strings))


def front_encode(run: Run) -> tuple[bytes, bytes]:
    """Serialise a run as two compressed buffers: integer metadata, and text with shared key prefixes removed."""
    tails = [key[lcp:] for key, lcp in zip(run.keys, run.shared.tolist())]
    metadata = np.column_stack(
        [run.shared, string_lengths(tails), string_lengths(run.before), run.origins]
    )
    # Split into byte planes so that the high bytes of small integers form long runs of zeros.
    byte_planes = np.ascontiguousarray(metadata, "<i8").view(np.uint8).T.tobytes()
    return zstandard.compress(byte_planes, 1), zstandard.compress(
        b"".join([*tails, *run.before]), 1
    )


def front_decode(numbers: bytes, letters: bytes) -> Run:
    """Deserialise a run from the metadata (``numbers``) and text (``letters``) buffers of ``front_encode``."""
    byte_planes = np.frombuffer(zstandard.decompress(numbers), np.uint8).reshape(
        8 * _NUMBERS_PER_SUFFIX, -1
    )
    metadata = np.ascontiguousarray(byte_planes.T).view("<i8")
    text = zstandard.decompress(letters)
    segments = [
        text[start:end]
        for start, end in pairwise(
            lengths_to_offsets(metadata[:, 1:3].T.ravel()).tolist()
        )
    ]
    key = b""
    keys = [
        key := key[:lcp] + tail for lcp, tail in zip(metadata[:, 0].tolist(), segments)
    ]
    return Run(keys, metadata[:, 0], segments[len(metadata) :], metadata[:, 3:])
