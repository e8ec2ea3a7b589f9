"""Tests for connected components and PageRank against single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from cohortlens.operators import graph
from cohortlens.queries import tasks
from tests.support import assert_same_rows, read_records, rows


def reference_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return sorted(component_ids.items())


def generate_test_edges():
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1400), 400)
    return [
        *zip(range(300), range(1, 301)),
        *zip(shuffled, shuffled[1:]),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)),
        (4000, 4000),
    ]


@pytest.mark.parametrize("edges_per_pass", [100, graph.EDGES_PER_PASS])
@pytest.mark.parametrize(
    "edges",
    [generate_test_edges(), []],
    ids=["chains, a star and a sparse graph", "no edges"],
)
def test_connected_components_across_partitions(scattered, edges, edges_per_pass):
    edges_df = scattered.createDataFrame(edges, "one long, other long")
    assert rows(
        graph.connected_components(edges_df, edges_per_pass)
    ) == reference_components(edges)


def reference_path_rank(records):
    rows_by_position = {
        (row["fetch_id"], row["row_pos"]): row for row in records if row["label"]
    }
    transitions = {
        (rows_by_position[fetch_id, position + 1]["label"], row["label"], row["link"])
        for (fetch_id, position), row in rows_by_position.items()
        if (fetch_id, position + 1) in rows_by_position
    }
    weights = Counter(
        (source, target) for source, target, _ in transitions if source != target
    )
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    labels = {row["label"] for row in rows_by_position.values()}
    scores = dict.fromkeys(labels, 1 / len(labels))
    for _ in range(20):
        dangling_mass = sum(
            score for label, score in scores.items() if not out_weights[label]
        )
        contributions = defaultdict(float)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            label: (0.15 + 0.85 * dangling_mass) / len(labels)
            + 0.85 * contributions[label]
            for label in labels
        }
    return [(label, scores[label], in_weights[label]) for label in labels]


def test_task_page_rank_matches_reference(spark, data_dir):
    expected = reference_path_rank(read_records(data_dir, "raw_activity"))
    assert_same_rows(tasks.task_path_rank(spark, str(data_dir)), expected)


def test_page_rank_redistributes_dangling_node_scores(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("alone",)], "node string")
    edges = spark.createDataFrame(
        [("a", "b", 5)], "source string, target string, weight long"
    )
    scores = graph.page_rank(nodes, edges, iterations=2, damping=1.0)
    assert_same_rows(scores, [("a", 7 / 27), ("b", 13 / 27), ("alone", 7 / 27)])
