"""Test conversation repair against a reference search over edit scripts. All chat turns here are synthetic."""

import random
from collections import defaultdict

import pytest

from cohortlens.llm.conversations import repair_conversations
from cohortlens.llm.turn_automaton import STATES, SYMBOLS, EditCosts, SuffixGraph
from tests.llm.plain_repair import reference_repair
from tests.support import sort_rows, rows

SCHEMA = "conv_id long, turn long, role string, text string"


def assert_matches_reference_repair(result, records):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn, role or "", text or ""))
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in conversations.items()
    }
    assert rows(result.report) == sort_rows(
        (conv_id, *metrics) for conv_id, (metrics, _) in expected.items()
    )
    assert rows(result.turns, "conv_id", "turn", "role", "text") == sort_rows(
        (conv_id, turn, *message)
        for conv_id, (_, repaired) in expected.items()
        for turn, message in enumerate(repaired)
    )


@pytest.mark.parametrize("segment_turns", [1, 3, 4096])
def test_random_conversations_match_reference_for_any_segment_size(
    scattered, segment_turns
):
    rng = random.Random(segment_turns)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    records = []
    for conv_id in [None, *range(250)]:
        for turn in range(60 if conv_id == 7 else rng.randint(1, 8)):
            valid_texts = [f"Point {turn}.", f"Why {turn}? \n", f"Go {turn}!"]
            text = rng.choice([*valid_texts * 3, "Yes.", "so é", " \t", None])
            turn_number = rng.choice([2 * turn] * 8 + [0, None])
            records.append((conv_id, turn_number, rng.choice(roles), text))
    records += records[:30]
    result = repair_conversations(
        scattered.createDataFrame(records, SCHEMA), segment_turns=segment_turns
    )
    assert_matches_reference_repair(result, records)


def test_edits_record_source_turn_and_use_custom_costs(spark):
    turns = [
        (4, "system", "Be brief."),
        (5, "assistant", "Hello."),
        (9, "user", "Sum?"),
        (10, "user", "4."),
    ]
    records = [(1, *turn) for turn in turns]
    result = repair_conversations(
        spark.createDataFrame(records, SCHEMA), EditCosts(rerole=3, delete=9, insert=2)
    )
    assert rows(result.report) == [(1, 3, 0, 0, 0, 2, 5, "KIKKR")]
    assert rows(result.turns, "turn", "role", "text", "edit", "source_turn") == [
        (0, "system", "Be brief.", "K", 4),
        (1, "user", "", "I", None),
        (2, "assistant", "Hello.", "K", 5),
        (3, "user", "Sum?", "K", 9),
        (4, "assistant", "4.", "R", 10),
    ]


def test_handles_skewed_conversation_sizes(scattered):
    turns_df = scattered.range(30_000).selectExpr(
        "greatest(id DIV 2, 9999) AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0 OR id = 12345, 'user', 'assistant') AS role",
        "concat(id, '.') AS text",
    )
    result = repair_conversations(turns_df, segment_turns=512)
    assert rows(result.report.filter("cost > 0")) == [
        (9999, 0, 0, 0, 0, 2, 1, "K" * 12345 + "R" + "K" * 7654)
    ]
    assert (
        result.turns.filter("conv_id = 9999 AND turn = source_turn").count() == 20_000
    )


def test_handles_long_texts_column_name_collisions_and_empty_input(spark):
    long_text = "word " * 400_000
    records = [
        (1, 0, "user", long_text + "?"),
        (1, 1, "assistant", long_text + "." + " " * 10**6),
        (1, 2, "user", long_text + "?"),
    ]
    turns_df = spark.createDataFrame(records, SCHEMA).selectExpr(
        "*", "1 AS place", "2 AS content", "3 AS audit"
    )
    assert_matches_reference_repair(repair_conversations(turns_df), records)
    assert_matches_reference_repair(repair_conversations(turns_df.limit(0)), [])


def test_each_distinct_suffix_is_solved_once():
    rng = random.Random(0)
    signatures = [
        "".join(rng.choices(SYMBOLS[::3], k=rng.randint(1, 7))) for _ in range(2000)
    ]
    graph = SuffixGraph(EditCosts())
    for reversed_signature in sorted(signature[::-1] for signature in signatures):
        assert graph.plans(reversed_signature) == SuffixGraph(EditCosts()).plans(
            reversed_signature
        )
    assert graph.nodes == len(
        {
            signature[start:]
            for signature in signatures
            for start in range(len(signature))
        }
    )


@pytest.mark.parametrize("goal", [None, *STATES])
def test_equivalent_suffixes_share_edit_choices(goal):
    rng = random.Random(0)
    graph = SuffixGraph(EditCosts(), goal)
    for _ in range(200):
        graph.plans("".join(rng.choices(SYMBOLS, k=200)))
    assert graph.nodes > 39_000 and len(graph.choices) < 2000


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
