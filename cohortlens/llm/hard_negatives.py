"""Exact hard-negative mining, with candidates pruned by the angular triangle inequality.

A useful negative scores nearly as high as a positive, but not so high that it is probably mislabelled (Moreira et al.,
"NV-Retriever: Improving text embedding models with effective hard-negative mining", 2024). Each positive therefore
defines a score window, and its negatives are the top-scoring rows in that window that have a different label.

Every vector is indexed with its norm and its angles to a set of reference directions, which bound its score against any
anchor (see ``angles``). Anchors are partitioned into blocks and rows into shards, and each (block, shard) pair is a
tile of bounded size. A tile first prunes whole groups of rows, then individual rows whose upper bound is below all of
an anchor's windows, and finally those whose score interval overlaps no window. Only the remaining pairs are scored,
using integer arithmetic. A window's lower bound rises once it holds k hits. Rows are hash-partitioned by id, so a
frequent label or vector does not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from cohortlens.functions.numbers import MAX_LONG, to_clamped_long, to_wide_decimal
from cohortlens.llm.angles import (
    Interval,
    Pairs,
    Placed,
    to_padded_matrix,
    fit_principal_axes,
    fit_centroids,
    compute_group_bounds,
    compute_joint_bounds,
    compute_pair_bounds,
    place,
)
from cohortlens.operators.ranking import first_per_key, top_n_per_group
from cohortlens.sources.scratch import materialize

# Batch sizes within a tile: rows that share one group bound, anchors per search step, and pairs per scoring step.
GROUP_ROWS = 512
ANCHORS_PER_STEP = 256
PAIRS_PER_STEP = 2048

# The inner product of two vectors with at most this norm fits in 64 bits.
MAX_NORM = 3e9

_HIT_COLUMNS = ("anchor_id", "window", "vec_id", "score")


@dataclass(frozen=True)
class MiningSettings:
    """Mining parameters and performance settings.

    Each component x is quantised to floor(``scale`` * x). An anchor gets up to ``positives`` positives, and each of
    those up to ``negatives`` negatives that score between ``min_percent`` and ``max_percent`` of the positive's score.

    The remaining settings affect performance only. The ``directions`` and the orthogonal ``axes`` (capped at 7/8 of
    the dimensions) are fitted on ``sample_rows`` vectors. A shard holds about ``shard_values`` components, and a
    block of anchors a quarter of that.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    directions: int = 32
    axes: int = 128
    sample_rows: int = 2048
    shard_values: int = 2**21


DEFAULT_SETTINGS = MiningSettings()


@dataclass(frozen=True)
class AngularIndex:
    """A materialised index of ``size`` ``rows``: id, label, quantised vector (up to ``width`` dimensions), norm and angles."""

    rows: DataFrame
    size: int
    width: int


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = DEFAULT_SETTINGS,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``embeddings`` must have integer ``vec_id`` and ``label`` columns and an ``embedding`` column. Scores are integer
    inner products with the anchor, ranked in descending order with ties broken by the lower id. Positives are the
    top-scoring other rows with the same label, and negatives the top-scoring rows with a different label in a
    positive's score window. Positives without negatives are omitted. ``scored`` counts the pairs that were not pruned.

    A row is dropped if its id, label, vector or any component is null, a component is not finite, or the norm of its
    quantised vector exceeds ``MAX_NORM``. Short and empty vectors are zero-padded. Rows are deduplicated by id, keeping
    the first by label and vector. Empty input gives an empty result, and other columns are used only by ``is_anchor``.
    """
    index = build_index(embeddings, is_anchor, settings)
    anchors = index.rows.filter("is_anchor")
    num_anchors = anchors.count()

    def find_top_k(windows: DataFrame, same_label: bool, places: int) -> DataFrame:
        hits = _search_top_k(
            index,
            windows,
            num_anchors,
            _SearchParams(same_label, places, index.width, scored),
            settings.shard_values,
        )
        return top_n_per_group(
            hits, ["anchor_id", "window"], [desc("score"), asc("vec_id")], places
        )

    unbounded_windows = anchors.withColumns(
        {"low": lit([-MAX_LONG]), "high": lit([MAX_LONG])}
    )
    positives = materialize(
        find_top_k(unbounded_windows, True, settings.positives), "positives"
    )
    low, high = (
        to_wide_decimal(col("score")) * percent / 100
        for percent in (settings.min_percent, settings.max_percent)
    )
    window = struct(
        "rank",
        to_clamped_long(ceil(low)).alias("low"),
        to_clamped_long(floor(high)).alias("high"),
    )
    windows = (
        positives.groupBy("anchor_id")
        .agg(sort_array(collect_list(window)))
        .toDF("vec_id", "all")
    )
    negatives = find_top_k(
        anchors.join(windows.select("vec_id", "all.low", "all.high"), "vec_id"),
        False,
        settings.negatives,
    )
    negatives = negatives.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    positives = positives.withColumnsRenamed(
        {"vec_id": "positive_id", "score": "positive_score"}
    )
    triplets = negatives.join(
        positives.withColumn("window", col("rank") - 1).drop("rank"),
        ["anchor_id", "window"],
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def build_index(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> AngularIndex:
    """Quantise and deduplicate the valid embeddings, and materialise them with their norms and angles."""
    values = col("embedding").cast("array<double>")
    squared_norm = aggregate(values, lit(0.0), lambda acc, value: acc + value * value)
    # The norm check also rejects vectors with a null, NaN or infinite component.
    is_valid = (
        (sqrt(squared_norm) * settings.scale <= MAX_NORM)
        & col("vec_id").isNotNull()
        & col("label").isNotNull()
    )
    vectors = embeddings.filter(is_valid).select(
        *(col(name).cast("long").alias(name) for name in ("vec_id", "label")),
        transform(values, lambda value: floor(value * settings.scale)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    size, width = vectors.agg(
        count("*"), greatest(F.max(F.size("vector")), lit(1))
    ).first()
    sampled_df = vectors.filter(
        pmod(xxhash64("vec_id"), lit(max(size, 1))) < settings.sample_rows
    )
    sample = to_padded_matrix(
        sampled_df.select("vector")
        .limit(settings.sample_rows)
        .toArrow()["vector"]
        .combine_chunks(),
        width,
    )
    directions = fit_centroids(sample, settings.directions)
    axes = fit_principal_axes(sample, min(settings.axes, 7 * width // 8))

    def add_norms_and_angles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = max(settings.shard_values // width, 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            coords = place(to_padded_matrix(chunk["vector"], width), directions, axes)
            chunk = chunk.append_column("norm", pa.array(coords.norms)).append_column(
                "angles", _to_list_array(coords.angles)
            )
            yield chunk.append_column("bearings", _to_list_array(coords.bearings))

    input_schema = "vec_id long, label long, vector array<long>, is_anchor boolean"
    schema = f"{input_schema}, norm double, angles array<float>, bearings array<float>"
    indexed_df = first_per_key(vectors, ["vec_id"], ["label", "vector"]).mapInArrow(
        add_norms_and_angles, schema
    )
    return AngularIndex(materialize(indexed_df, "angles"), size, width)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )


@dataclass(frozen=True)
class _SearchParams:
    same_label: bool
    places: int
    width: int
    scored: Accumulator | None


@dataclass(frozen=True)
class _Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    placed: Placed

    @staticmethod
    def of(table: pa.Table, width: int, dtype: type) -> "_Rows":
        ids, labels, norms = (
            table[name].to_numpy() for name in ("vec_id", "label", "norm")
        )
        angles, bearings = (
            table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            for name in ("angles", "bearings")
        )
        vectors = to_padded_matrix(table["vector"].combine_chunks(), width).astype(
            dtype
        )
        return _Rows(ids, labels, vectors, Placed.of(norms, angles, bearings))

    def groups(self) -> list[np.ndarray]:
        """Return row indices, grouped by nearest reference direction and by similar angle to that direction."""
        order = np.lexsort([self.placed.angles.min(axis=1), self.placed.nearest])
        clusters = np.split(
            order, np.flatnonzero(np.diff(self.placed.nearest[order])) + 1
        )
        return [
            group
            for cluster in clusters
            for group in np.array_split(cluster, math.ceil(len(cluster) / GROUP_ROWS))
        ]


class _ScoreWindows:
    """The score windows of a batch of anchors, with the running top-k ``hits`` of each as (window, id, score) rows."""

    def __init__(self, anchors: pa.Table, places: int):
        low, high = (anchors[name].combine_chunks() for name in ("low", "high"))
        self.per_anchor = int(low.value_lengths().to_numpy().max())
        self.places = places
        self.low = to_padded_matrix(low, self.per_anchor, MAX_LONG)
        self.high = to_padded_matrix(high, self.per_anchor, -MAX_LONG)
        self.low[self.low > self.high] = MAX_LONG
        self.hits = np.empty((0, 3), np.int64)

    def overlap(self, anchor_idx: np.ndarray, bounds: Interval) -> np.ndarray:
        """Return a mask of the intervals in ``bounds`` that overlap any window of the corresponding anchor."""
        lower, upper = bounds
        windows = zip(self.low.T.astype(float), self.high.T.astype(float))
        return np.logical_or.reduce(
            [
                (upper >= low[anchor_idx]) & (lower <= high[anchor_idx])
                for low, high in windows
            ]
        )

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored pairs into the top-k hits, and raise the lower bound of each full window to its k-th score."""
        candidate_idx = np.flatnonzero(scores >= self.low.min(axis=1)[anchor_idx])
        anchor_idx = anchor_idx[candidate_idx]
        ids = ids[candidate_idx]
        scores = scores[candidate_idx]
        pair_idx, window_idx = np.nonzero(
            (scores[:, None] >= self.low[anchor_idx])
            & (scores[:, None] <= self.high[anchor_idx])
        )
        new_hits = np.column_stack(
            [
                anchor_idx[pair_idx] * self.per_anchor + window_idx,
                ids[pair_idx],
                scores[pair_idx],
            ]
        )
        needs_rerank = (
            np.bincount(new_hits[:, 0], minlength=self.low.size)[self.hits[:, 0]] > 0
        )
        hits = np.vstack([self.hits[needs_rerank], new_hits])
        hits = hits[np.lexsort([hits[:, 1], -hits[:, 2], hits[:, 0]])]
        rank = np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0]) + 1
        self.hits, kth_hits = (
            np.vstack([self.hits[~needs_rerank], hits[rank <= self.places]]),
            hits[rank == self.places],
        )
        self.low.flat[kth_hits[:, 0]] = kth_hits[:, 2]


def _search_top_k(
    index: AngularIndex,
    anchors: DataFrame,
    num_anchors: int,
    params: _SearchParams,
    shard_values: int,
) -> DataFrame:
    """Return each shard's top-k rows per score window (``low`` to ``high``) for up to ``num_anchors`` ``anchors``."""
    num_shards = max(math.ceil(index.size * index.width / shard_values), 1)
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(4 * num_anchors * index.width / shard_values),
        min(math.ceil(parallelism / num_shards), num_anchors),
        1,
    )

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partitioned_df = df.withColumn(
            partition_col,
            pmod(xxhash64("vec_id", lit(partition_col)), lit(num_partitions)).cast(
                "int"
            ),
        )
        replica_ids = sequence(lit(0), lit(num_replicas - 1))
        return partitioned_df.withColumn(replica_col, explode(replica_ids)).groupBy(
            "shard", "block"
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [
            np.empty((0, len(_HIT_COLUMNS)), np.int64),
            *(_search_tile(block, shard, params) if block and shard else ()),
        ]
        return pa.table(dict(zip(_HIT_COLUMNS, np.vstack(hits).T)))

    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references in the cogroup.
    rows = index.rows.select(*(col(name).alias(name) for name in index.rows.columns))
    tiles = group_by_tile(anchors, "block", num_blocks, "shard", num_shards).cogroup(
        group_by_tile(rows, "shard", num_shards, "block", num_blocks)
    )
    return tiles.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, params: _SearchParams
) -> Iterator[np.ndarray]:
    max_score = block["norm"].to_numpy().max(initial=1) * shard["norm"].to_numpy().max(
        initial=1
    )
    dtype = np.int32 if max_score < 2**30 else np.int64
    rows = _Rows.of(shard, params.width, dtype)
    groups = [(group, rows.placed[group]) for group in rows.groups()]
    for chunk in (
        block.slice(start, ANCHORS_PER_STEP)
        for start in range(0, len(block), ANCHORS_PER_STEP)
    ):
        anchors = _Rows.of(chunk, params.width, dtype)
        windows = _ScoreWindows(chunk, params.places)
        # Search rows that share the anchor's nearest direction first, since they tighten its windows the most.
        for same_cluster in (True, False):
            for group, group_coords in groups:
                active_idx = np.flatnonzero(
                    (anchors.placed.nearest == group_coords.nearest[0]) == same_cluster
                )
                active_idx = active_idx[
                    windows.overlap(
                        active_idx,
                        compute_group_bounds(anchors.placed[active_idx], group_coords),
                    )
                ]
                if len(active_idx):
                    anchor_idx, row_idx = _find_candidate_pairs(
                        anchors,
                        active_idx,
                        rows.labels[group],
                        group_coords,
                        windows,
                        params.same_label,
                    )
                    _score_pairs(
                        anchors, rows, (anchor_idx, group[row_idx]), windows, params
                    )
        anchor_idx, window_idx = np.divmod(windows.hits[:, 0], windows.per_anchor)
        yield np.column_stack(
            [anchors.ids[anchor_idx], window_idx, windows.hits[:, 1:]]
        )


def _find_candidate_pairs(
    anchors: _Rows,
    active_idx: np.ndarray,
    labels: np.ndarray,
    group_coords: Placed,
    windows: _ScoreWindows,
    same_label: bool,
) -> Pairs:
    """Return the index pairs of active anchors and group rows that pass both the label filter and the score bounds."""
    (anchor_idx, row_idx), (lower, upper) = compute_joint_bounds(
        anchors.placed[active_idx], group_coords, windows.low[active_idx].min(axis=1)
    )
    eligible = np.flatnonzero(
        (anchors.labels[active_idx][anchor_idx] == labels[row_idx]) == same_label
    )
    anchor_idx = active_idx[anchor_idx[eligible]]
    row_idx = row_idx[eligible]
    pair_lower, pair_upper = compute_pair_bounds(
        anchors.placed, group_coords, (anchor_idx, row_idx)
    )
    overlaps = windows.overlap(
        anchor_idx,
        (
            np.maximum(lower[eligible], pair_lower),
            np.minimum(upper[eligible], pair_upper),
        ),
    )
    return anchor_idx[overlaps], row_idx[overlaps]


def _score_pairs(
    anchors: _Rows,
    rows: _Rows,
    pairs: Pairs,
    windows: _ScoreWindows,
    params: _SearchParams,
) -> None:
    anchor_idx, row_idx = pairs
    not_self = anchors.ids[anchor_idx] != rows.ids[row_idx]
    anchor_idx, row_idx, scores = (
        anchor_idx[not_self],
        row_idx[not_self],
        np.empty(not_self.sum(), np.int64),
    )
    for chunk in (
        slice(start, start + PAIRS_PER_STEP)
        for start in range(0, len(row_idx), PAIRS_PER_STEP)
    ):
        scores[chunk] = np.einsum(
            "ij,ij->i",
            anchors.vectors.take(anchor_idx[chunk], 0),
            rows.vectors.take(row_idx[chunk], 0),
        )
    windows.offer(anchor_idx, rows.ids[row_idx], scores)
    if params.scored is not None:
        params.scored.add(len(scores))
