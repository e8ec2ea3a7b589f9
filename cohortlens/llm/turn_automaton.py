"""Minimum-cost edits that make a sequence of turns well-formed, reusing results across common suffixes.

A signature has one symbol per turn, encoding its role and fault. Signatures are processed in reverse, so equal suffixes
share a node in an acyclic word graph, built from sorted input with only the current path in memory (Daciuk, Mihov,
Watson and Watson, "Incremental Construction of Minimal Acyclic Finite-State Automata", 2000). For each grammar state, a
node stores the cost-to-go and the optimal remaining edits, as a linked list that shares its tail with the next node's.

The optimal edits before a suffix depend only on the differences between its costs-to-go. Nodes with equal differences
form an equivalence class, and the number of classes is bounded regardless of input size. Transitions are memoized by
class and symbol, so even a suffix that is unique to one conversation needs only a cache lookup.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

# Role initials ("?" for any other role) and fault types. A turn's symbol is the letter at index 4 × role + fault.
ROLES = "sua?"
FAULTS = ("sound", "blank", "duplicate", "truncated")
SYMBOLS = "ABCDEFGHIJKLMNOP"

# A valid conversation is either empty, or an optional system turn followed by user/assistant turn pairs.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)
TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
EXPECTED_ROLE = {
    START: "user",
    AFTER_SYSTEM: "user",
    AFTER_USER: "assistant",
    AFTER_ASSISTANT: "user",
}

DELETE, INSERT, KEEP, REROLE = "DIKR"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a ``truncated`` turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated turn at least 0."
            )


class EditTransition(NamedTuple):
    """A transition for one turn: its ``cost``, its ``edits`` (insertions first) and the resulting ``state``."""

    cost: float
    edits: str
    state: int


class Plan(NamedTuple):
    """A linked list of edits: the remaining ``cost``, the first ``edits``, their resulting ``state`` and the tail."""

    cost: float
    edits: str
    state: int
    rest: "Plan | None"

    def steps(self, state: int) -> Iterator[tuple[str, int]]:
        """Yield each edit with the state in which it is applied, starting from ``state``."""
        plan = self
        while plan:
            for edit in plan.edits:
                yield edit, state
                state = (
                    _state_after_expected_role(state) if edit == INSERT else plan.state
                )
            plan = plan.rest


class SuffixGraph:
    """Suffix graph of signatures that must end in ``goal_state``, or in any accepting state if it is None.

    ``choices`` caches the best transition from each state, keyed by symbol and the next node's equivalence class.
    """

    def __init__(self, costs: EditCosts, goal_state: int | None = None):
        self.costs = costs
        self.nodes = 0
        self._ending = ""
        self.choices: dict[tuple[str, tuple[float, ...]], list[EditTransition]] = {}
        self._path = [[self._last_plan(state, goal_state) for state in STATES]]

    def plans(self, reversed_signature: str) -> list[Plan]:
        """Return the best plan from each state. If signatures arrive in sorted order, no node is computed twice."""
        prefix_length = len(commonprefix([self._ending, reversed_signature]))
        del self._path[prefix_length + 1 :]
        for symbol in reversed_signature[prefix_length:]:
            self._path.append(self._node(symbol, self._path[-1]))
        self.nodes, self._ending = (
            self.nodes + len(reversed_signature) - prefix_length,
            reversed_signature,
        )
        return self._path[-1]

    def _last_plan(self, state: int, goal_state: int | None) -> Plan:
        """Return the terminal plan. With a ``goal_state`` more turns follow, so insertions are left to the next one."""
        if goal_state is not None:
            return Plan(0 if state == goal_state else math.inf, "", state, None)
        return Plan(
            *min(
                transition
                for transition in self._insertions(state)
                if transition.state in ACCEPTING_STATES
            ),
            None
        )

    def _node(self, symbol: str, next_plans: list[Plan]) -> list[Plan]:
        costs_to_go = [plan.cost for plan in next_plans]
        min_cost = min(costs_to_go)
        cache_key = symbol, tuple([cost - min_cost for cost in costs_to_go])
        if cache_key not in self.choices:
            self.choices[cache_key] = [
                self._best_move(state, *cache_key) for state in STATES
            ]
        return [
            Plan(
                cost + costs_to_go[next_state],
                edits,
                next_state,
                next_plans[next_state],
            )
            for cost, edits, next_state in self.choices[cache_key]
        ]

    def _best_move(
        self, state: int, symbol: str, costs_to_go: Sequence[float]
    ) -> EditTransition:
        """Return the cheapest transition, breaking ties lexicographically by edits.

        The candidates' edits are prefix-free, so this tie-break also gives the smallest full audit string.
        """
        role, fault = divmod(SYMBOLS.index(symbol), len(FAULTS))
        penalty = {"sound": 0, "truncated": self.costs.truncated}.get(
            FAULTS[fault], math.inf
        )
        candidates = []
        for insert_cost, insert_edits, current_state in self._insertions(state):
            candidates.append(
                EditTransition(
                    insert_cost + self.costs.delete,
                    insert_edits + DELETE,
                    current_state,
                )
            )
            candidates.append(
                EditTransition(
                    insert_cost + self.costs.rerole + penalty,
                    insert_edits + REROLE,
                    _state_after_expected_role(current_state),
                )
            )
            if (current_state, ROLES[role]) in TRANSITIONS:
                candidates.append(
                    EditTransition(
                        insert_cost + penalty,
                        insert_edits + KEEP,
                        TRANSITIONS[current_state, ROLES[role]],
                    )
                )
        return min(
            candidates,
            key=lambda transition: (
                transition.cost + costs_to_go[transition.state],
                transition.edits,
            ),
        )

    def _insertions(self, state: int) -> Iterator[EditTransition]:
        """Yield transitions for zero, one and two insertions. A third would reach the same state as the first."""
        for count in range(3):
            yield EditTransition(count * self.costs.insert, count * INSERT, state)
            state = _state_after_expected_role(state)


def select_min_cost_options(segments: Sequence[Sequence[dict]]) -> list[int]:
    """Return the option index for each consecutive segment that minimises total cost, breaking ties by audit string.

    An option goes from an ``entry`` to an ``exit`` state at a ``cost``, and each segment's options are sorted by audit
    string. Audit strings for the same segment and entry state are prefix-free, so that order is enough to break ties.
    """
    costs_to_go, best_per_segment = {None: 0}, []
    for options in reversed(segments):
        best_by_entry = {}
        for index, option in enumerate(options):
            candidate = (
                option["cost"] + costs_to_go.get(option["exit"], math.inf),
                index,
            )
            best_by_entry[option["entry"]] = min(
                candidate, best_by_entry.get(option["entry"], candidate)
            )
        costs_to_go = {state: cost for state, (cost, _) in best_by_entry.items()}
        best_per_segment.append(best_by_entry)
    state, selected_indices = START, []
    for options, best_by_entry in zip(segments, reversed(best_per_segment)):
        selected_indices.append(best_by_entry[state][1])
        state = options[selected_indices[-1]]["exit"]
    return selected_indices


def _state_after_expected_role(state: int) -> int:
    return TRANSITIONS[state, EXPECTED_ROLE[state][0]]
