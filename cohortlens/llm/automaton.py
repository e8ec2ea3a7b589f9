"""Build and evaluate the subset of a backoff n-gram automaton that is reachable from one block of texts.

States are the histories seen in training. Each observed n-gram is an arc from its history, and each state has a failure
arc to its history without the first word (Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing
Statistical Language Models", 2003). Token 0 is the boundary token: it ends one text and is the history of the next.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from cohortlens.llm.words import HASH_MULTIPLIER

BOUNDARY = ROOT = 0

# A history seen c times gives its backoff history a pseudo-count of STRENGTH * c ** GROWTH. By Heaps' law this
# tracks the number of distinct words that follow it, which is the weight used by Witten-Bell smoothing.
STRENGTH, GROWTH = 6.0, 0.7

LANE_TOKENS = 128


def iter_ngram_keys(
    tokens: np.ndarray, hashes: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and 64-bit keys of the n-grams in a token stream, for n = 1 to ``order``."""
    ends = np.arange(len(tokens))
    keys = hashes[tokens]
    for length in range(1, order + 1):
        yield ends, keys
        can_extend = (ends < len(tokens) - 1) & (
            (tokens[ends] != BOUNDARY) | (length == 1)
        )
        ends = ends[can_extend] + 1
        keys = keys[can_extend] * HASH_MULTIPLIER + hashes[tokens[ends]]


@dataclass(frozen=True)
class NgramAutomaton:
    """Backoff automaton with arcs keyed by ``state * labels + label``.

    The root has an arc for every label, so backoff always terminates there.
    """

    order: int
    labels: int
    arcs: pd.Index
    arc_target: np.ndarray
    arc_log10: np.ndarray
    failure_target: np.ndarray
    failure_log10: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state and return the next states and the log10 weights of the arcs taken."""
        states, log_probs = states.astype(np.int64), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc = self.arcs.get_indexer(states[pending] * self.labels + labels[pending])
            matched = pending[arc >= 0]
            pending = pending[arc < 0]
            arc = arc[arc >= 0]
            log_probs[matched] += self.arc_log10[arc]
            states[matched] = self.arc_target[arc]
            log_probs[pending] += self.failure_log10[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return states, log_probs

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, scored from left to right.

        The stream is split into lanes that are processed in lockstep. A state depends only on the last ``order - 1``
        tokens, so a lane that starts at the root that many tokens early reaches the previous lane's final state.
        """
        context_size = self.order - 1
        padded = np.pad(
            tokens, (context_size, -len(tokens) % LANE_TOKENS), constant_values=BOUNDARY
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, context_size + LANE_TOKENS
        )[::LANE_TOKENS]
        states = np.full(len(lanes), ROOT)
        log_probs = np.empty(lanes.shape)
        for pos in range(lanes.shape[1]):
            states, log_probs[:, pos] = self.step(states, lanes[:, pos])
        return log_probs[:, context_size:].ravel()[: len(tokens)]


def build_automaton(
    tokens: np.ndarray,
    hashes: np.ndarray,
    counts: Sequence[np.ndarray],
    unigram_total: int,
) -> NgramAutomaton:
    """Build the automaton for a token stream from the corpus ``counts`` of its distinct n-grams, in key order.

    Unigrams have probability (count + 1) / ``unigram_total``. Higher-order n-grams are interpolated with their suffix,
    and the failure arc takes the remaining probability mass, so each state's probabilities sum to 1.
    """
    arcs = []
    failures = [(np.array([ROOT], np.int32), np.zeros(1))]
    # For the previous order: the id of the n-gram ending at each position, and each one's count, probability and target.
    prev_ids = np.zeros(len(tokens), np.int32)
    prev_count = None
    prev_probability = None
    prev_target = np.array([ROOT], np.int32)
    num_states = 1
    for length, ((ends, keys), count) in enumerate(
        zip(iter_ngram_keys(tokens, hashes, len(counts)), counts), 1
    ):
        ngram_ids = np.unique(keys, return_inverse=True)[1]
        example_end = np.empty(len(count), np.intp)
        example_end[ngram_ids] = ends
        label = tokens[example_end]
        history = prev_ids[example_end - 1]
        suffix = prev_ids[example_end]
        if length == 1:
            probability = (count + 1) / unigram_total
        else:
            prior = _prior_weight(prev_count)[history]
            probability = (count + prior * prev_probability[suffix]) / (
                prev_count[history] + prior
            )
        is_state = (
            (count > 0) & (length < len(counts)) & ((label != BOUNDARY) | (length == 1))
        )
        target = prev_target[suffix]
        prior = _prior_weight(count[is_state])
        failures.append((target[is_state], np.log10(prior / (count[is_state] + prior))))
        target[is_state] = num_states + np.arange(len(prior))
        num_states += len(prior)
        is_arc = (count > 0) | (length == 1)
        source = prev_target[history[is_arc]].astype(np.int64)
        arcs.append(
            (
                source * len(hashes) + label[is_arc],
                target[is_arc],
                np.log10(probability[is_arc]),
            )
        )
        prev_ids[ends], prev_count, prev_probability, prev_target = (
            ngram_ids,
            count,
            probability,
            target,
        )
    keys, *arc_columns = map(np.concatenate, zip(*arcs))
    return NgramAutomaton(
        len(counts),
        len(hashes),
        pd.Index(keys),
        *arc_columns,
        *map(np.concatenate, zip(*failures))
    )


def _prior_weight(count: np.ndarray) -> np.ndarray:
    return STRENGTH * np.maximum(count, 1) ** GROWTH
