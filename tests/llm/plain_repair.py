"""Reference conversation repair using uniform-cost search over edit scripts, without a state transition table."""

import heapq
import re

WELL_FORMED = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def reference_repair(turns):
    """Repair (turn, role, text) rows and return ((gaps, three fault counts, illegal, cost, audit), repaired turns)."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row))
    messages = [(role, text) for _, role, text in turns]
    faults = []
    for i, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\v\f\r")
        seen = (role, text) in messages[:i]
        faults.append(
            "blank"
            if not stripped
            else (
                "duplicate"
                if seen
                else "truncated" if stripped[-1] not in ".!?" else None
            )
        )
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev[:1] + curr[:1] not in ("su", "ua", "au")
        for (prev, _), (curr, _) in zip(messages, messages[1:])
    )
    cost, audit, repaired = _find_min_cost_repair(messages, faults)
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
    ), repaired


def _find_min_cost_repair(messages, faults):
    heap, visited = [(0, "", 0, [])], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not BEGUN.fullmatch(role_initials) or (position, role_initials) in visited:
            continue
        visited.add((position, role_initials))
        if position == len(messages) and WELL_FORMED.fullmatch(role_initials):
            return cost, audit, repaired
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((2, "D", 1, []))
            if faults[position] in (None, "truncated"):
                penalty = 5 if faults[position] else 0
                edits.append((penalty, "K", 1, [messages[position]]))
                edits += [
                    (1 + penalty, "R", 1, [(role, messages[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, emitted in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + consumed,
                    repaired + emitted,
                ),
            )
