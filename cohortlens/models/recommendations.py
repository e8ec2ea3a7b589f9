"""Task recommendations for each account, using item-based collaborative filtering.

The model is EASE, a ridge regression of each task on all others (Steck, "Embarrassingly Shallow Autoencoders for
Sparse Data", 2019). It needs only the co-occurrence counts, so training is one distributed aggregation and
one matrix inversion. Tasks are partitioned into blocks only to bound each unit of work: the full matrix is
inverted, and a task's score sums over an account's solves in all blocks.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DoubleType

from cohortlens.models.tiled_inverse import as_matrix, invert_tiled_matrix
from cohortlens.operators.cooccurrence import (
    InteractionMatrix,
    count_cooccurrences,
    to_multi_hot,
    build_interaction_matrix,
)
from cohortlens.operators.joins import lookup
from cohortlens.operators.ranking import top_n_per_group
from cohortlens.operators.tasks import labelled
from cohortlens.schemas import LONG, STRING, table
from cohortlens.sources.scratch import materialize

log = logging.getLogger(__name__)

RIDGE_PENALTY = 300.0

# Approximate task block and account shard sizes, which bound the size of the matrices held in memory.
TASKS_PER_BLOCK = 1024
ACCOUNTS_PER_SHARD = 5_000
MODEL_COPIES_PER_TASK = 100

# Scoring methods: the model, and a popularity baseline that ranks tasks by solver count.
MODEL, MOST_SOLVED = "model", "most_solved"

_TILE_SCHEMA = table(row=LONG, column=LONG, values=BinaryType())
_CANDIDATE_SCHEMA = table(
    link=STRING, method=STRING, block=LONG, slot=LONG, score=DoubleType()
)


@dataclass(frozen=True)
class HitRates:
    """The number of evaluated accounts, and for how many of them each method recommended the held-out task."""

    accounts: int
    model_hits: int
    most_solved_hits: int

    def rates(self) -> dict[str, float | None]:
        """Return each method's hit rate, which is None if no accounts were evaluated."""
        hits = {
            "model_hit_rate": self.model_hits,
            "most_solved_hit_rate": self.most_solved_hits,
        }
        return {
            name: count / self.accounts if self.accounts else None
            for name, count in hits.items()
        }


def recommend_tasks(
    solved: DataFrame,
    target_accounts: DataFrame,
    count: int = 10,
    tasks_per_block: int = TASKS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``count`` unsolved tasks by ``rank``, for each ``method`` and ``link`` in ``target_accounts``.

    ``solved`` must contain distinct ``link`` and ``task`` pairs. Both inputs are scanned several times.
    """
    spark = solved.sparkSession
    matrix = build_interaction_matrix(solved, tasks_per_block)
    num_shards = max(
        math.ceil(target_accounts.count() / ACCOUNTS_PER_SHARD),
        spark.sparkContext.defaultParallelism,
    )
    block_ids = explode(sequence(lit(0).cast("long"), lit(matrix.blocks - 1))).alias(
        "block"
    )
    baskets = (
        target_accounts.select("link", block_ids)
        .join(matrix.baskets, ["link", "block"], "left")
        .groupBy(
            pmod(xxhash64("link"), lit(num_shards)).alias("shard"),
            col("block").alias("row"),
        )
        .agg(sort_array(collect_list(struct("link", "slots"))).alias("accounts"))
    )
    candidates = (
        lookup(
            baskets,
            _fit_inverse_gram_tiles(matrix),
            ["row"],
            "inner",
            MODEL_COPIES_PER_TASK,
        )
        .repartition("shard", "column")
        .sortWithinPartitions("shard", "column", "row")
        .mapInArrow(
            lambda batches: _top_candidates_per_block(batches, count), _CANDIDATE_SCHEMA
        )
    )
    candidate_tasks = lookup(
        candidates,
        matrix.catalogue.select("block", "slot", "task"),
        ["block", "slot"],
        "inner",
    )
    top_tasks = top_n_per_group(
        candidate_tasks, ["link", "method"], [desc("score"), asc("task")], count
    )
    return top_tasks.select("link", "method", "rank", "task")


def back_test(
    raw_activity: DataFrame,
    count: int = 10,
    min_tasks: int = 10,
    tasks_per_block: int = TASKS_PER_BLOCK,
) -> tuple[DataFrame, HitRates]:
    """Hold out the latest task of each account with at least ``min_tasks`` tasks, and recommend from the rest.

    Returns the model's recommendations, with ``held_out`` flagging the held-out task, and the hit rates.
    """
    recency = struct(
        "fetched_at", "fetch_id", (-col("row_pos")).alias("height"), "label"
    )
    labelled_activity = labelled(raw_activity)
    interactions = materialize(
        labelled_activity.select("link", col("label").alias("task")).distinct(),
        "solved-tasks",
    )
    eligible_accounts = (
        interactions.groupBy("link").count().filter(col("count") >= min_tasks)
    )
    latest_tasks = labelled_activity.groupBy("link").agg(
        F.max(recency)["label"].alias("task")
    )
    # Avoid a semi join: Spark would push it below the aggregate and shuffle the busiest account's rows to one task.
    holdout = materialize(
        latest_tasks.join(eligible_accounts, "link").drop("count"), "held-out"
    )
    training = materialize(
        interactions.join(holdout, ["link", "task"], "left_anti"), "training"
    )

    recommendations = recommend_tasks(training, holdout, count, tasks_per_block)
    is_held_out = (col("task") == col("hidden")).alias("held_out")
    flagged = materialize(
        recommendations.join(holdout.toDF("link", "hidden"), "link").select(
            *recommendations.columns, is_held_out
        ),
        "suggestions",
    )
    hit_counts = [
        count_if(col("held_out") & (col("method") == method))
        for method in (MODEL, MOST_SOLVED)
    ]
    hit_rates = HitRates(holdout.count(), *flagged.agg(*hit_counts).first())
    log.info(
        "Task recommendations on %s accounts: %s", hit_rates.accounts, hit_rates.rates()
    )
    model_recommendations = flagged.filter(col("method") == MODEL)
    return (
        model_recommendations.select(
            "link", "rank", col("task").alias("label"), "held_out"
        ),
        hit_rates,
    )


def _fit_inverse_gram_tiles(matrix: InteractionMatrix) -> DataFrame:
    """Invert the regularized co-occurrence matrix and return its tiles, each with its columns' ``solvers`` counts."""
    width, num_blocks = matrix.width, matrix.blocks

    def build_dense_tile(counts: pa.Table) -> pa.Table:
        tile = np.zeros((width, width))
        np.add.at(
            tile,
            (counts["one"].to_numpy(), counts["other"].to_numpy()),
            counts["both"].to_numpy(),
        )
        if counts["row"][0] == counts["column"][0]:
            tile += np.triu(tile, 1).T + RIDGE_PENALTY * np.eye(width)
        return pa.table(
            [counts["row"][:1], counts["column"][:1], [tile.tobytes()]],
            names=_TILE_SCHEMA.names,
        )

    upper = count_cooccurrences(matrix).toDF("row", "one", "column", "other", "both")
    lower = upper.filter(col("row") != col("column")).toDF(
        "column", "other", "row", "one", "both"
    )
    # Add a zero entry to every tile so that it exists even if its two blocks have no co-occurrences.
    tile_id, zero = col("id"), lit(0)
    zero_entries = upper.sparkSession.range(num_blocks**2).select(
        floor(tile_id / num_blocks), zero, tile_id % num_blocks, zero, zero
    )
    tiles = (
        upper.unionByName(lower)
        .union(zero_entries)
        .groupBy("row", "column")
        .applyInArrow(build_dense_tile, _TILE_SCHEMA)
    )
    sorted_by_slot = sort_array(collect_list(struct("slot", "solvers")))
    solver_counts = matrix.catalogue.groupBy(col("block").alias("column")).agg(
        sorted_by_slot["solvers"].alias("solvers")
    )
    return invert_tiled_matrix(tiles, num_blocks).join(solver_counts, "column")


def _top_candidates_per_block(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top candidates per account shard and task block, streaming each group's consecutive tiles one by one."""
    tiles = (tile for batch in batches for tile in batch.to_struct_array())
    for (_, block), column_tiles in groupby(
        tiles, key=lambda tile: (tile["shard"], tile["column"])
    ):
        product = 0
        for tile in column_tiles:
            inverse = as_matrix(tile["values"])
            accounts = tile["accounts"].values
            interactions = to_multi_hot(accounts.field("slots"), len(inverse))
            product += interactions @ inverse
            if tile["row"] == block:
                solved, diagonal = interactions, np.diag(inverse)
        solver_counts = tile["solvers"].values.to_numpy()
        # Round so that floating-point error, which depends on the tiling, does not affect tie-breaking.
        model_scores = np.round(-product / diagonal, 10)[:, : len(solver_counts)]
        for method, scores in ((MODEL, model_scores), (MOST_SOLVED, solver_counts)):
            unsolved_scores = np.where(
                solved[:, : len(solver_counts)] == 0, scores, -np.inf
            )
            yield _select_top_slots(
                accounts.field("link"), unsolved_scores, count, method, block
            )


def _select_top_slots(
    links: pa.Array, scores: np.ndarray, count: int, method: str, block: pa.Scalar
) -> pa.RecordBatch:
    # Slots are in task order, so a stable sort breaks ties the same way as the final ranking.
    top_slots = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(np.isfinite(np.take_along_axis(scores, top_slots, axis=1)))
    slots = top_slots[rows, ranks]
    constant_columns = [pa.repeat(value, len(rows)) for value in (method, block)]
    return pa.record_batch(
        [links.take(rows), *constant_columns, slots, scores[rows, slots]],
        names=_CANDIDATE_SCHEMA.names,
    )
