"""Similarity clustering within groups of any size, without materialising all pairs.

Members are compared in tiles of bounded weight, and each tile emits only a spanning forest of its similar pairs. A
group that fits is a single tile. Members of larger groups are first hash-partitioned into the tiles of their two
largest groups, using two different salts. This takes linear time and connects a cluster of duplicates of any size.
Members still outside a group's largest component (its core) are then compared with every other member of that group,
in tiles distributed across executors, so no edge that affects the components is missed. This step is also linear as
long as there are few non-core members. Groups with many of them can be delegated to a caller-supplied fallback.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortlens.llm.words import to_byte_buffer
from cohortlens.operators.graph import connected_components, local_connected_components
from cohortlens.operators.joins import lookup
from cohortlens.sources.scratch import materialize

# If the non-core members fit in this many tiles, comparing them with their whole group is the cheapest exact method.
SMALL_NON_CORE_BLOCK_LIMIT = 4

# Target row count for tasks that only process member metadata and run no comparisons.
ROWS_PER_TASK = 50_000

# The kinds of member in a large group, as (in core, is host) pairs.
_MEMBER_KINDS = list(product((False, True), repeat=2))


@dataclass(frozen=True)
class ComparisonSpec:
    """Specifies how to compare members, using a binary ``payload`` from ``source``, which may have duplicate rows.

    ``similar`` takes the payloads of a tile, as bytes and offsets, and returns a square boolean matrix.
    """

    source: DataFrame
    payload: Column
    similar: Callable[[np.ndarray, np.ndarray], np.ndarray]


def choose_num_partitions(rows: DataFrame) -> int:
    """Return the maximum useful partition count for writing a table derived from ``rows``, at least one per core.

    There are dozens of these intermediate tables, most of them small. Unless Spark coalesces partitions itself, one
    task and one file per shuffle partition cost far more than the comparisons.
    """
    return max(
        math.ceil(rows.count() / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def cluster_within_groups(
    members: DataFrame,
    comparison: ComparisonSpec,
    tile_weight: int,
    fallback_edges_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each ``label`` linked to another by similar members of a group, with the lowest label as ``component``.

    ``members`` has one row per ``group`` and ``member``, with the member's ``label`` and ``weight``, and is scanned
    several times. If it has a ``host`` column, pairs in which neither member is a host may be skipped. Similar members
    of two overlapping groups may also be connected. ``fallback_edges_fn`` receives the members of groups with many
    non-core members, labelled by their current component, and returns edges as pairs of labels.
    """
    members = (
        members if "host" in members.columns else members.withColumn("host", lit(True))
    )
    num_blocks = ceil(F.sum("weight") / tile_weight).alias("blocks")
    # Groups with mostly the same members tend to have the same MinHash. Merging them on it lets them share tiles.
    min_hash = F.min(xxhash64("member")).alias("crowd")
    num_partitions = choose_num_partitions(members)
    large_groups_df = (
        members.groupBy("group").agg(num_blocks, min_hash).filter(col("blocks") > 1)
    )
    large_groups_df = materialize(
        large_groups_df.coalesce(num_partitions), "large-groups"
    )
    sized_df = materialize(lookup(members, large_groups_df, ["group"]), "sized-members")
    salted_tiles = array(
        *(
            xxhash64("group", lit(salt), _assign_block(col("blocks"), salt))
            for salt in (1, 2)
        )
    )
    large_group_tiles = when(
        col("blocks").isNotNull(),
        struct("blocks", "group", salted_tiles.alias("tiles")),
    )
    top_group_tiles = flatten(
        F.slice(sort_array(collect_list(large_group_tiles), asc=False), 1, 2)["tiles"]
    )
    tiles = concat(
        collect_set(when(col("blocks").isNull(), col("group"))), top_group_tiles
    )
    components_df = connected_components(
        _find_tile_edges(sized_df, tiles, comparison, num_partitions)
    )
    labelled_df = (
        None
        if large_groups_df.isEmpty()
        else _find_split_clusters(
            sized_df.filter(col("blocks").isNotNull()), components_df, num_partitions
        )
    )
    if labelled_df is not None:
        layouts_df = materialize(
            _plan_block_layouts(labelled_df, tile_weight).coalesce(num_partitions),
            "layouts",
        )
        use_fallback = lit(fallback_edges_fn is not None) & (
            col("outsiders") > SMALL_NON_CORE_BLOCK_LIMIT * tile_weight
        )
        edges_df = _find_remaining_edges(
            lookup(labelled_df, layouts_df.filter(~use_fallback), ["group"], "inner"),
            comparison,
            num_partitions,
        )
        if not layouts_df.filter(use_fallback).isEmpty():
            edges_df = edges_df.union(
                fallback_edges_fn(
                    lookup(
                        labelled_df,
                        layouts_df.filter(use_fallback),
                        ["group"],
                        "left_semi",
                    )
                )
            )
        components_df = connected_components(components_df.union(edges_df))
    return components_df.withColumnRenamed("node", "label")


def _assign_block(num_blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("group", "member", lit(salt)), num_blocks)


def _find_split_clusters(
    large_group_members: DataFrame, components_df: DataFrame, num_partitions: int
) -> DataFrame | None:
    """Return the members of each MinHash bucket (``crowd``) that spans several components, or None if none does.

    Members are relabelled by component, and buckets with the same majority component are merged.
    """

    def regroup(members: DataFrame, group_key: Column) -> DataFrame:
        grouped = members.groupBy(group_key.alias("group"), "member", "label")
        return grouped.agg(
            *(F.max(name).alias(name) for name in ("weight", "host"))
        ).coalesce(num_partitions)

    labelled_df = lookup(
        regroup(large_group_members, col("crowd")),
        components_df.toDF("label", "lowest"),
        ["label"],
    )
    labelled_df = materialize(
        labelled_df.withColumn("label", coalesce("lowest", "label")), "crowds"
    )
    weights_df = labelled_df.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    majority = when(
        2 * F.max("weight") > F.sum("weight"), max_by(xxhash64("label"), "weight")
    )
    split_df = weights_df.groupBy("group").agg(
        majority.alias("majority"), count("*").alias("labels")
    )
    split_df = materialize(
        split_df.filter(col("labels") > 1).drop("labels").coalesce(num_partitions),
        "split-crowds",
    )
    if split_df.isEmpty():
        return None
    split_members_df = lookup(labelled_df, split_df, ["group"], "inner")
    return materialize(
        regroup(split_members_df, coalesce("majority", "group")), "labelled"
    )


def _plan_block_layouts(labelled_df: DataFrame, tile_weight: int) -> DataFrame:
    """Return each group with non-core weight (``outsiders``), its ``core`` label and its ``blocks`` per member kind."""
    host_weight = F.sum(col("weight") * col("host").cast("int")).alias("hosts")
    weights_df = labelled_df.groupBy("group", "label").agg(
        F.sum("weight").alias("weight"), host_weight
    )
    core = F.max(struct("weight", "label", "hosts"))
    non_core_weight = F.sum("weight") - core["weight"]
    non_core_host_weight = F.sum("hosts") - core["hosts"]
    kind_weights = (
        non_core_weight - non_core_host_weight,
        non_core_host_weight,
        core["weight"] - core["hosts"],
        core["hosts"],
    )
    block_counts = array(*(ceil(weight / tile_weight) for weight in kind_weights))
    layouts_df = weights_df.groupBy("group").agg(
        core["label"], non_core_weight, block_counts
    )
    return layouts_df.toDF("group", "core", "outsiders", "blocks").filter(
        col("outsiders") > 0
    )


def _find_remaining_edges(
    unresolved_df: DataFrame, comparison: ComparisonSpec, num_partitions: int
) -> DataFrame:
    """Compare every pair of blocks in a group, unless both are in its core or neither contains hosts."""
    in_core = col("label") == col("core")
    is_host = col("host")
    block_counts = col("blocks")
    member_kind = 2 * in_core.cast("int") + is_host.cast("int")
    block_id = (
        _assign_block(block_counts[member_kind]) * len(_MEMBER_KINDS) + member_kind
    )

    def get_paired_blocks(kind: int, kind_in_core: bool, kind_is_host: bool) -> Column:
        should_compare = (
            ~(in_core & kind_in_core)
            & (is_host | kind_is_host)
            & (block_counts[kind] > 0)
        )
        block_ids = sequence(
            lit(kind),
            block_counts[kind] * len(_MEMBER_KINDS) - 1,
            lit(len(_MEMBER_KINDS)),
        )
        return when(should_compare, block_ids).otherwise(array())

    # A tile compares all of its members, so pairing a block with any other also covers the pairs within that block.
    paired_ids = array_remove(
        concat(
            *(
                get_paired_blocks(kind, *flags)
                for kind, flags in enumerate(_MEMBER_KINDS)
            )
        ),
        block_id,
    )
    tiles = transform(
        paired_ids,
        lambda other: xxhash64(
            "group", least(block_id, other), greatest(block_id, other)
        ),
    )
    return _find_tile_edges(
        unresolved_df, flatten(collect_set(tiles)), comparison, num_partitions
    )


def _find_tile_edges(
    members: DataFrame, tiles: Column, comparison: ComparisonSpec, num_partitions: int
) -> DataFrame:
    """Return the edges between labels found in each tile. ``tiles`` is an aggregate that lists a member's tile ids."""
    similarity_fn = comparison.similar

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["members"].values
            labels, (data, offsets) = entries.field("label").to_numpy(), to_byte_buffer(
                entries.field("payload")
            )
            roots = labels.copy()
            for start, end in pairwise(batch["members"].offsets.to_numpy()):
                bounds = offsets[start : end + 1]
                pairs = np.nonzero(
                    similarity_fn(data[bounds[0] : bounds[-1]], bounds - bounds[0])
                )
                roots[start:end] = labels[
                    start + local_connected_components(*pairs, end - start)
                ]
            yield pa.record_batch(
                {"label": labels[labels != roots], "root": roots[labels != roots]}
            )

    assignments_df = (
        members.groupBy("member", "label")
        .agg(tiles.alias("tiles"))
        .coalesce(num_partitions)
    )
    joined_df = lookup(
        comparison.source, materialize(assignments_df, "seats"), ["member"], "inner"
    )
    entries_df = joined_df.select(
        struct("label", comparison.payload.alias("payload")).alias("entry"), "tiles"
    )
    by_tile = entries_df.select(explode("tiles").alias("tile"), "entry").groupBy("tile")
    return by_tile.agg(collect_set("entry").alias("members")).mapInArrow(
        build_spanning_forests, "label long, root long"
    )
