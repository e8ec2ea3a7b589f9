"""Minimum-cost repair of the turn structure of conversations.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs. The edits
depend only on a conversation's signature of roles and faults, and a few signatures cover most conversations.

1. A single range sort orders all turns. It also splits long conversations into segments across tasks.
2. The distinct segment signatures are sorted by suffix and solved in a shared-suffix graph (see ``turn_automaton``).
   Adjacent tasks duplicate only the one path at their partition boundary.
3. For multi-segment conversations, the grammar states at segment boundaries are selected from small segment summaries.
4. The selected edits are joined back to the turns.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    reverse,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens.functions.numbers import to_clamped_long, coalesce_zero, to_wide_decimal
from cohortlens.llm import turn_automaton as automaton
from cohortlens.llm.turn_automaton import FAULTS, ROLES, SYMBOLS, EditCosts, SuffixGraph
from cohortlens.llm.words import lengths_to_offsets, iter_text_blocks
from cohortlens.operators.joins import lookup
from cohortlens.sources.scratch import materialize

TURNS_PER_SEGMENT = 4096
DEFAULT_COSTS = EditCosts()

WHITE_SPACE, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"

# Signatures are solved in batches of about this many turns.
TURNS_PER_BATCH = 2**15

# A step is one output turn: its source index in the segment (null if inserted), its edit and its new role (null if kept).
_STEP_TYPE = pa.struct(
    {"source": pa.int32(), "edit": pa.string(), "new_role": pa.string()}
)
_OPTION_TYPE = pa.struct(
    {
        "entry": pa.int32(),
        "exit": pa.int32(),
        "cost": pa.int64(),
        "audit": pa.string(),
        "steps": pa.list_(_STEP_TYPE),
    }
)
_PLANS_SCHEMA = pa.schema(
    {
        "signature": pa.string(),
        "opens": pa.bool_(),
        "closes": pa.bool_(),
        "options": pa.list_(_OPTION_TYPE),
    }
)
_SHAPE_COLUMNS = _PLANS_SCHEMA.names[:-1]


@dataclass(frozen=True)
class RepairResult:
    """A ``report`` with one row per conversation, and the repaired ``turns``.

    ``report`` counts ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns, and ``illegal``
    role transitions. It also has the repair ``cost`` and an ``audit`` string with one letter per edit: Keep, Rerole,
    Delete or Insert. ``turns`` has a renumbered, zero-based ``turn``, ``role``, ``text``, ``edit`` and ``source_turn``.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    segment_turns: int = TURNS_PER_SEGMENT,
) -> RepairResult:
    """Return the minimum-cost repair of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Ties are broken by the smallest audit string. A turn's fault is the first that applies: blank (only ASCII
    whitespace), duplicate (same role and text as an earlier turn in the conversation) or truncated (does not end a
    sentence). Blank and duplicate turns are always deleted. Roles are matched on their first letter, and inserted turns
    have empty text. Results do not depend on ``segment_turns``.

    Turns are ordered by turn number with nulls first, then by role and text. A null role or text is treated as empty,
    rows with a null id form one conversation, and a repeated row is a duplicate. Long texts and conversations are
    processed in full. Empty input gives empty results, and extra columns are ignored.
    """
    sorted_turns = _sort_and_index_turns(turns)
    segments = _segments(sorted_turns, segment_turns)
    shapes = (
        segments.select(*_SHAPE_COLUMNS)
        .distinct()
        .orderBy("closes", reverse("signature"))
    )
    plans = materialize(
        shapes.mapInArrow(
            partial(_solve_segment_shapes, costs), from_arrow_schema(_PLANS_SCHEMA)
        ),
        "repair-plans",
    )
    repairs = materialize(
        _select_best_options(lookup(segments, plans, _SHAPE_COLUMNS, "inner")),
        "repairs",
    )
    return RepairResult(
        _build_repair_report(repairs), _apply_edits(sorted_turns, repairs)
    )


def _sort_and_index_turns(turns: DataFrame) -> DataFrame:
    """Sort the turns and add a monotonically increasing ``place`` index that is consecutive within each partition."""
    non_null_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    normalized = turns.select(
        "conv_id", col("turn").cast("long").alias("turn"), *non_null_cols
    )
    # The last sort key does not affect results. It lets the range partitioner split identical rows across tasks.
    sorted_turns = normalized.orderBy(
        "conv_id", "turn", "role", "text", spark_partition_id()
    )
    content = concat_ws(":", to_json(struct("conv_id", "role")), "text")
    derived_cols = {
        "place": monotonically_increasing_id(),
        "content": unhex(sha2(content, 256)),
        "last_letter": right(rtrim("text", lit(WHITE_SPACE)), lit(1)),
    }
    return materialize(
        sorted_turns.withColumns(derived_cols), "turns", compression="zstd"
    )


def _segments(sorted_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Group consecutive turns into segments, each with its ``start`` index and whether it ``opens`` or ``closes`` its conversation."""
    occurrences = sorted_turns.groupBy("content").agg(
        F.min("place").alias("first_said"), count("*").alias("times")
    )
    duplicates = materialize(
        occurrences.where(col("times") > 1).drop("times"), "repeated-turns"
    )
    fault = (
        when(col("last_letter") == "", FAULTS.index("blank"))
        .when(col("first_said") < col("place"), FAULTS.index("duplicate"))
        .when(~col("last_letter").isin(*SENTENCE_ENDS), FAULTS.index("truncated"))
        .otherwise(FAULTS.index("sound"))
    )
    role = pmod(
        array_position(lit(list(ROLES)), left("role", lit(1))) - 1, lit(len(ROLES))
    ).cast("int")
    symbol = substring(lit(SYMBOLS), role * len(FAULTS) + fault + 1, 1).alias("symbol")
    bucket = call_function("div", col("place"), lit(segment_turns)).alias("run")
    # Wrap the id in a struct to make the join key null-safe.
    grouped = lookup(sorted_turns, duplicates, ["content"]).groupBy(
        struct("conv_id").alias("conversation"), bucket
    )
    segments = grouped.agg(
        F.min("place").alias("start"),
        array_join(
            sort_array(collect_list(struct("place", symbol)))["symbol"], ""
        ).alias("signature"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        size(collect_set("turn")).alias("numbers"),
    )
    segments = materialize(segments.drop("run"), "segments")
    bounds = segments.groupBy("conversation").agg(
        F.min("start").alias("opening"), F.max("start").alias("closing")
    )
    multi_segment = materialize(
        bounds.where(col("opening") < col("closing")), "divided"
    )
    opens, closes = (
        coalesce(bound, "start") == col("start") for bound in ("opening", "closing")
    )
    return lookup(segments, multi_segment, ["conversation"]).withColumns(
        {"opens": opens, "closes": closes}
    )


def _solve_segment_shapes(
    costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shape with its options: the best plan for each feasible entry/exit state pair, sorted by audit."""
    graphs = {goal: SuffixGraph(costs, goal) for goal in (None, *automaton.STATES)}

    def build_options(signature: str, opens: bool, closes: bool) -> list[dict]:
        options = [
            _plan_to_option(plan, entry, goal)
            for goal in ([None] if closes else automaton.STATES)
            for entry, plan in enumerate(graphs[goal].plans(signature[::-1]))
            if plan.cost < math.inf and (entry == automaton.START or not opens)
        ]
        return sorted(options, key=lambda option: option["audit"])

    for batch in batches:
        for block in iter_text_blocks(batch["signature"], TURNS_PER_BATCH):
            shapes = batch[block].to_pylist()
            yield pa.RecordBatch.from_pylist(
                [shape | {"options": build_options(**shape)} for shape in shapes],
                _PLANS_SCHEMA,
            )


def _plan_to_option(plan: automaton.Plan, entry: int, goal: int | None) -> dict:
    audit, steps, source_idx = [], [], 0
    for edit, state in plan.steps(entry):
        audit.append(edit)
        if edit != automaton.DELETE:
            new_role = (
                None if edit == automaton.KEEP else automaton.EXPECTED_ROLE[state]
            )
            steps.append(
                (None if edit == automaton.INSERT else source_idx, edit, new_role)
            )
        source_idx += edit != automaton.INSERT
    return {
        "entry": entry,
        "exit": goal,
        "cost": plan.cost,
        "audit": "".join(audit),
        "steps": steps,
    }


def _select_best_options(segments: DataFrame) -> DataFrame:
    """Return each segment with the fields of its selected option and the number of repaired turns ``before`` it."""

    def select_for_conversation(table: pa.Table) -> pa.Table:
        table = table.sort_by("start")
        summaries = table["outline"].to_pylist()
        choices = automaton.select_min_cost_options(summaries)
        offsets = lengths_to_offsets(
            [summary[choice]["turns"] for summary, choice in zip(summaries, choices)]
        )[:-1]
        return pa.table(
            {
                "start": table["start"],
                "choice": pa.array(choices, pa.int32()),
                "before": offsets,
            }
        )

    def summarize_option(option: Column) -> Column:
        fields = (option[name].alias(name) for name in ("entry", "exit", "cost"))
        return struct(*fields, size(option["steps"]).alias("turns"))

    multi_segment = segments.where(~(col("opens") & col("closes")))
    summaries = multi_segment.select(
        "conversation", "start", transform("options", summarize_option).alias("outline")
    )
    choices = summaries.groupBy("conversation").applyInArrow(
        select_for_conversation, "start long, choice int, before long"
    )
    option = col("options")[coalesce_zero("choice")]
    return lookup(segments, materialize(choices, "choices"), ["start"]).select(
        *(
            "conversation.conv_id",
            "start",
            "signature",
            "first_turn",
            "last_turn",
            "numbers",
        ),
        *(option[name].alias(name) for name in ("cost", "audit", "steps")),
        coalesce_zero("before").alias("before"),
    )


def _build_repair_report(repairs: DataFrame) -> DataFrame:
    summary = struct("start", "signature", "audit", "first_turn", "last_turn")
    conversations = repairs.groupBy("conv_id").agg(
        sort_array(collect_list(summary)).alias("segments"),
        (
            to_wide_decimal(F.max("last_turn"))
            - F.min("first_turn")
            + 1
            - F.sum("numbers")
        ).alias("unused"),
        F.sum("cost").alias("cost"),
    )
    segments = col("segments")
    signature = col("signature")
    double_counted = F.filter(
        segments,
        lambda segment, i: segment["first_turn"] == get(segments, i - 1)["last_turn"],
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(signature, lit(pattern)).cast("long")

    role_symbols = {
        role: SYMBOLS[i * len(FAULTS) :][: len(FAULTS)] for i, role in enumerate(ROLES)
    }
    legal_pattern = "|".join(
        f"[{role_symbols[role]}](?=[{role_symbols[next_role]}])"
        for role, next_role in ("su", "ua", "au")
    )
    return conversations.withColumn(
        "signature", array_join(segments["signature"], "")
    ).select(
        "conv_id",
        coalesce_zero(to_clamped_long(col("unused") + size(double_counted))).alias(
            "gaps"
        ),
        *(
            count_matches(f"[{SYMBOLS[i :: len(FAULTS)]}]").alias(FAULTS[i])
            for i in range(1, len(FAULTS))
        ),
        (length(signature) - 1 - count_matches(legal_pattern)).alias("illegal"),
        "cost",
        array_join(segments["audit"], "").alias("audit"),
    )


def _apply_edits(sorted_turns: DataFrame, repairs: DataFrame) -> DataFrame:
    steps = repairs.select(
        "conv_id", "start", "before", posexplode("steps").alias("number", "step")
    ).select(
        "conv_id",
        (col("before") + col("number")).alias("turn"),
        (col("start") + col("step.source")).alias("place"),
        *("step.edit", "step.new_role"),
    )
    source_turns = sorted_turns.select(
        "place", col("turn").alias("source_turn"), "role", "text"
    )
    inserted = steps.where(col("edit") == automaton.INSERT)
    return (
        steps.join(source_turns, "place")
        .unionByName(inserted, allowMissingColumns=True)
        .withColumns(
            {"role": coalesce("new_role", "role"), "text": coalesce("text", lit(""))}
        )
        .select("conv_id", "turn", "role", "text", "edit", "source_turn")
    )
