"""Iterative graph jobs: connected components and PageRank."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from cohortlens.functions.numbers import coalesce_zero
from cohortlens.operators.joins import salted_join
from cohortlens.sources.scratch import materialize

# PageRank checkpoints its scores at this interval, which bounds both plan depth and recomputation after a failure.
ITERATIONS_PER_CHECKPOINT = 10

# A task contracts at most this many edges at a time, regardless of partition size.
EDGES_PER_PASS = 500_000


def connected_components(
    edges: DataFrame, edges_per_pass: int = EDGES_PER_PASS
) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with the minimum node of its ``component``.

    Large-star and small-star steps alternate until every component is a star rooted at its minimum node, which
    takes O(log² n) iterations even for a long chain (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). Each task also contracts its edges locally, which saves most of those iterations.
    """

    def contract_and_materialize(parent_edges: DataFrame) -> DataFrame:
        return materialize(
            _contract_locally(parent_edges, edges_per_pass).distinct(), "components"
        )

    parent_edges = materialize(edges.toDF("node", "parent"), "edges")
    num_passes = math.ceil(parent_edges.count() / edges_per_pass)
    if num_passes <= 1:
        # A single pass emits every node once and produces only stars, so no shuffle is needed.
        return materialize(
            _contract_locally(parent_edges.coalesce(1), edges_per_pass), "components"
        ).toDF("node", "component")
    parent_edges = contract_and_materialize(parent_edges.coalesce(num_passes))
    while not _is_forest_of_stars(parent_edges):
        parent_edges = contract_and_materialize(
            _small_star(contract_and_materialize(_large_star(parent_edges)))
        )
    return parent_edges.withColumnRenamed("parent", "component")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node in the component of each node 0, 1, ..., given edges from ``src`` to ``dst``."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parents


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` from ``edges`` of ``source``, ``target`` and ``weight``.

    Scores are initialized uniformly and sum to 1. A dangling node (one without outgoing edges) distributes its
    score across all nodes.
    """
    node_count = max(nodes.count(), 1)
    transitions = materialize(
        _build_transition_probabilities(nodes, edges, node_count), "transitions"
    )
    scores = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("even_share").alias("score")
    )
    updated_score = F.sum(
        (1 - damping) * col("even_share") + damping * col("share") * col("score")
    )
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(scores, col("source").eqNullSafe(col("node")))
            .groupBy(col("target").alias("node"))
            .agg(updated_score.alias("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores, "scores")
    return scores.filter(col("node").isNotNull())


def _build_transition_probabilities(
    nodes: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Return the transition probability (``share``) from each ``source`` to each ``target``.

    A virtual null node represents all dangling nodes: it receives their combined score and redistributes it
    uniformly. This makes each iteration a single join, with no total to collect between iterations.
    ``even_share`` is the fraction that a target receives of a uniformly distributed score.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    edge_transitions = edges.join(out_weights, "source").select(
        "source", "target", (col("weight") / col("out_weight")).alias("share")
    )
    uniform_transitions = nodes.select(
        col("node").alias("target"), lit(1 / node_count).alias("share")
    )
    transitions = edge_transitions.unionByName(
        uniform_transitions, allowMissingColumns=True
    )
    dangling_transitions = (
        transitions.join(out_weights.toDF("target", "out_weight"), "target", "left")
        .groupBy("source")
        .agg(
            coalesce_zero(F.sum(when(col("out_weight").isNull(), col("share")))).alias(
                "share"
            )
        )
    )
    uniform_share = when(col("source").isNull(), col("share")).otherwise(0.0)
    return transitions.unionByName(
        dangling_transitions, allowMissingColumns=True
    ).withColumn("even_share", uniform_share)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each parent of a node with that parent's own minimum parent."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return (
        salted_join(edges, min_parents, ["parent"])
        .select("node", col("lowest").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to the minimum of those parents."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    # Local contraction leaves each node at most one parent per pass, so this join is not skewed.
    with_min_parent = edges.join(min_parents, "node")
    return (
        with_min_parent.select(explode(array("node", "parent")), "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent and every parent is a root (its own parent)."""
    assignments = edges.select(
        explode(array("node", "parent")).alias("node"), "parent"
    ).distinct()
    return assignments.groupBy("node").count().filter(col("count") > 1).isEmpty()


def _contract_locally(edges: DataFrame, edges_per_pass: int) -> DataFrame:
    """Within each chunk of edges, map every node, including roots, to the minimum node of its component."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= edges_per_pass:
                yield _edges_to_stars(pa.Table.from_batches(buffer))
                buffer, edge_count = [], 0
        if edge_count:
            yield _edges_to_stars(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_batches, edges.schema)


def _edges_to_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes = pa.chunked_array([*edges[0].chunks, *edges[1].chunks]).unique().sort()
    src, dst = (
        pc.index_in(endpoints, nodes).to_numpy().astype(np.int64)
        for endpoints in edges.columns
    )
    return pa.record_batch(
        [nodes, nodes.take(local_connected_components(src, dst, len(nodes)))],
        schema=edges.schema,
    )
