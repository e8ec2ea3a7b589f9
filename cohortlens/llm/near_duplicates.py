"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. A signature keeps 16 bits of each MinHash value (Li and König, "b-Bit Minwise Hashing", 2010), and the Hamming
   distance between two signatures is the number of differing symbols. Signatures are split into chunks. By the
   pigeonhole principle, two signatures within the radius have a chunk with at most ``chunk_errors`` mismatches, so
   hashing each chunk with every combination of that many symbols omitted gives them a common join key (Norouzi, Punjani
   and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Signatures that share a key and are within
   the radius are connected into candidate clusters.
   Dense clusters of near-duplicates are first linked to a few leaders, and keys confined to one of them are skipped.
3. Within each cluster, candidate pairs are verified against the full shingle sets.
4. Pages that share a template form a large cluster with few true matches. An exact prefix filter on their rarest
   shingles splits it before comparison (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
   Detection", 2008).
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from cohortlens.functions.names import exact_column, unique_column_name
from cohortlens.llm.columns import expand_struct
from cohortlens.llm.tiles import (
    ComparisonSpec,
    cluster_within_groups,
    choose_num_partitions,
)
from cohortlens.llm.words import (
    HASH_MULTIPLIER,
    to_byte_buffer,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    split_on_whitespace,
    to_struct_array,
)
from cohortlens.operators.graph import connected_components
from cohortlens.operators.joins import lookup
from cohortlens.sources.scratch import materialize

SYMBOL_DTYPE = np.dtype("<u2")

# When comparing full shingle sets, a document uses one tile slot per this many shingles.
SHINGLES_PER_SLOT = 1000

# Target number of keys aggregated per task. Nearly all are distinct, so many more would make the hash table spill.
KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and index layout for near-duplicate detection.

    With the defaults, signatures have 160 symbols and the radius is 63. A pair with similarity 0.75 differs in 40
    symbols on average and falls outside the radius with probability 1 in 60,000; at 0.8, 1 in a billion. A lower
    ``min_percent`` requires shorter chunks or more ``chunk_errors``. ``tile_seats`` (slots per tile) only controls how
    the work is partitioned.
    """

    shingle_words: int = 5
    min_percent: int = 75
    chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1
    tile_seats: int = 300

    @property
    def symbols(self) -> int:
        """The signature length in symbols."""
        return self.chunks * self.chunk_symbols

    @property
    def keys(self) -> int:
        """The number of join keys per signature."""
        return self.chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1


DEFAULT_SETTINGS = NearDuplicateSettings()


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than one shingle counts as a single shingle. Documents are linked if their shingle sets have a Jaccard similarity of
    at least ``min_percent``. The lowest id in each connected component is its ``component_id`` and is marked ``kept``.

    Null texts and texts without words never match. Long texts are not truncated. Rows with the same id are treated as
    one document with the links of all its texts, and each gets an output row. Rows with a null id never match and are
    kept, with a null component. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    # doc_id may not be unique, so use a surrogate key while comparing texts.
    texts = texts.withColumn("member", xxhash64("doc_id", "text"))
    signatures = materialize(
        add_minhash_signatures(texts, settings).drop("text"), "signatures"
    )
    eligible = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    tasks = choose_num_partitions(signatures)
    duplicate_sets = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_sets = materialize(
        duplicate_sets.filter(col("copies") > 1).drop("copies").coalesce(tasks),
        "repeated-sets",
    )
    exact_duplicates = lookup(eligible, duplicate_sets, ["fingerprint"], "inner")
    representatives = (
        exact_duplicates.filter(col("doc_id") == col("original"))
        .drop("original")
        .dropDuplicates(["fingerprint"])
    )
    deduplicated = lookup(
        eligible, duplicate_sets, ["fingerprint"], "left_anti"
    ).unionByName(representatives.coalesce(tasks))
    # Materialize because most later steps read this, and dense clusters add further reads.
    deduplicated = materialize(deduplicated.drop("fingerprint"), "originals")

    cluster_assignments = cluster_by_hamming_distance(deduplicated, settings).toDF(
        "member", "group"
    )
    clusters = lookup(
        deduplicated.drop("signature"), cluster_assignments, ["member"], "inner"
    )
    weight = ceil(col("n_shingles") / SHINGLES_PER_SLOT).alias("weight")
    members = materialize(
        clusters.select("group", "member", col("doc_id").alias("label"), weight),
        "clusters",
    )
    shingle_sets = apply_text_udf(partial(_shingle_sets_as_binary, settings), "binary")
    jaccard_comparison = ComparisonSpec(
        texts, shingle_sets, partial(_similar_sets, settings)
    )

    def link_with_prefix_filter(sparse_members: DataFrame) -> DataFrame:
        return cluster_within_groups(
            _build_prefix_filter_groups(texts, sparse_members, settings, tasks),
            jaccard_comparison,
            settings.tile_seats,
        )

    verified_edges = cluster_within_groups(
        members, jaccard_comparison, settings.tile_seats, link_with_prefix_filter
    )

    edges = verified_edges.union(exact_duplicates.select("doc_id", "original"))
    components = connected_components(edges).toDF("doc_id", "component_id")
    component_id = coalesce("component_id", "doc_id")
    return lookup(
        signatures.select("doc_id", "n_shingles"), components, ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep one unmodified row of ``docs`` per ``find_near_duplicates`` component, plus all rows with a null id.

    If the kept id has multiple rows, the row with the lowest hash is retained.
    """
    results = find_near_duplicates(docs, settings).filter(col("doc_id").isNotNull())
    kept_col = unique_column_name("_kept", docs)
    row_col = unique_column_name("_row", docs)
    duplicate_ids = (
        results.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    duplicate_ids = materialize(
        duplicate_ids.select("doc_id", col("kept").alias(kept_col)), "verdicts"
    )
    unique_docs = lookup(docs, duplicate_ids, ["doc_id"], "left_anti").select(
        *map(exact_column, docs.columns)
    )
    if duplicate_ids.filter(kept_col).isEmpty():
        return unique_docs
    duplicate_rows = lookup(
        docs.select("doc_id", struct("*").alias(row_col)),
        duplicate_ids.filter(kept_col),
        ["doc_id"],
        "left_semi",
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        min_by(row_col, xxhash64(to_json(row_col))).alias(row_col)
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))


def add_minhash_signatures(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and its MinHash ``signature`` to ``docs``."""
    return_type = "struct<n_shingles: long, fingerprint: binary, signature: binary>"
    return expand_struct(
        docs, apply_text_udf(partial(_compute_signatures, settings), return_type)
    )


def cluster_by_hamming_distance(
    df: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the connected components of distinct ``member`` pairs whose ``signature`` values are within the radius.

    Large groups of signatures that share a key but are not close become one cluster without pairwise comparison.
    """
    signatures = df.select("member", "signature")
    keys = _build_chunk_keys(signatures, settings)
    tasks = choose_num_partitions(signatures)
    repartitioned = signatures.repartition(
        max(math.ceil(signatures.count() * settings.keys / KEYS_PER_TASK), tasks),
        "member",
    )
    groups = _distinct_groups(
        _build_chunk_keys(repartitioned, settings), F.count("*") > 1, tasks, "member"
    )
    large_groups = groups.filter(col("size") > settings.tile_seats)
    dense_clusters = (
        None
        if large_groups.isEmpty()
        else _cluster_around_leaders(signatures, large_groups, settings, tasks)
    )
    members = (
        _filter_members_by_group(keys, groups)
        if dense_clusters is None
        else _find_unresolved_members(
            groups, signatures, dense_clusters, settings, tasks
        )
    )
    hamming_comparison = ComparisonSpec(
        signatures, col("signature"), partial(_within_radius, settings)
    )

    def link_to_min_label(sparse_members: DataFrame) -> DataFrame:
        min_labels = (
            sparse_members.groupBy("group")
            .agg(F.min("label").alias("lowest"))
            .coalesce(tasks)
        )
        return lookup(
            sparse_members, materialize(min_labels, "loose-groups"), ["group"], "inner"
        ).select("label", "lowest")

    weighted_members = members.withColumns({"label": col("member"), "weight": lit(1)})
    clusters = cluster_within_groups(
        weighted_members, hamming_comparison, settings.tile_seats, link_to_min_label
    )
    return (
        clusters
        if dense_clusters is None
        else connected_components(clusters.union(dense_clusters)).toDF(
            *clusters.columns
        )
    )


def _cluster_around_leaders(
    signatures: DataFrame,
    large_groups: DataFrame,
    settings: NearDuplicateSettings,
    tasks: int,
) -> DataFrame:
    """Assign a dense cluster id (``crowd``) to each ``member`` found within the radius of a large group's leader.

    Most members match a leader through that leader's largest group. Only the rest are joined against all large groups.
    """

    @arrow_udf("boolean")
    def is_within_radius(
        left_signatures: pa.Array, right_signatures: pa.Array
    ) -> pa.Array:
        left, right = (
            to_byte_buffer(side)[0].view(SYMBOL_DTYPE).reshape(-1, settings.symbols)
            for side in (left_signatures, right_signatures)
        )
        return pa.array((left != right).sum(axis=1) <= settings.radius)

    def match_to_leaders(candidates: DataFrame, groups: DataFrame) -> DataFrame:
        candidate_leaders = lookup(
            _build_chunk_keys(candidates, settings),
            groups.select("group", "leader"),
            ["group"],
            "inner",
        )
        candidate_leaders = candidate_leaders.groupBy("member").agg(
            collect_set("leader").alias("leaders")
        )
        candidate_leaders = materialize(
            candidate_leaders.coalesce(tasks), "leaders-met"
        )
        pairs = lookup(signatures, candidate_leaders, ["member"], "inner").withColumn(
            "leader", explode("leaders")
        )
        matches = lookup(pairs, leaders, ["leader"], "inner").filter(
            is_within_radius("signature", "leading")
        )
        return matches.select("member", "leader")

    largest_groups = large_groups.groupBy("leader").agg(
        F.max(struct("size", "group"))["group"].alias("group")
    )
    largest_groups = materialize(largest_groups.coalesce(tasks), "largest-groups")
    leaders = lookup(
        signatures.toDF("leader", "leading"),
        largest_groups.select("leader"),
        ["leader"],
        "left_semi",
    )
    leaders = materialize(leaders, "leaders")
    initial_clusters = connected_components(
        match_to_leaders(signatures, largest_groups)
    ).toDF("member", "leader")
    unmatched = lookup(
        signatures, initial_clusters.select("member"), ["member"], "left_anti"
    )
    return connected_components(
        initial_clusters.union(match_to_leaders(unmatched, large_groups))
    ).toDF("member", "crowd")


def _find_unresolved_members(
    groups: DataFrame,
    signatures: DataFrame,
    dense_clusters: DataFrame,
    settings: NearDuplicateSettings,
    tasks: int,
) -> DataFrame:
    """Return the members of ``groups`` not contained in a single dense cluster. Only these groups can add edges.

    Large groups with the same majority cluster are merged, so that cluster's members are listed only once.
    """
    keys = _build_chunk_keys(
        lookup(signatures, dense_clusters, ["member"]), settings, "crowd"
    )
    size = col("size")
    count = col("count")
    majority = col("majority")
    cluster_counts = (
        keys.filter(col("crowd").isNotNull())
        .groupBy("group", "crowd")
        .count()
        .filter(count > 1)
    )
    majority_groups = lookup(
        cluster_counts, groups.select("group", "size"), ["group"], "inner"
    ).filter(2 * count > size)
    majority_groups = materialize(
        majority_groups.drop("size").coalesce(tasks), "led-groups"
    )
    mixed_groups = lookup(groups, majority_groups, ["group"]).filter(
        ~size.eqNullSafe(count)
    )
    majority_cluster = when(size > settings.tile_seats, col("crowd"))
    mixed_groups = materialize(
        mixed_groups.select("group", majority_cluster.alias("majority")), "mixed-groups"
    )
    non_majority_members = lookup(keys, mixed_groups, ["group"], "inner").filter(
        majority.isNull() | ~majority.eqNullSafe(col("crowd"))
    )
    majority_members = lookup(
        dense_clusters,
        mixed_groups.select(majority.alias("crowd")).dropna(),
        ["crowd"],
        "left_semi",
    )
    members = non_majority_members.select(
        coalesce(majority, "group").alias("group"), "member"
    )
    return materialize(
        members.union(majority_members.select("crowd", "member"))
        .distinct()
        .coalesce(tasks),
        "members",
    )


def _distinct_groups(
    members: DataFrame, useful: Column, tasks: int, *identity: str
) -> DataFrame:
    """Return the groups that satisfy the ``useful`` predicate, with their ``size`` and lowest member as ``leader``.

    Near-duplicates share dozens of groups, so groups with identical membership are deduplicated.
    """
    groups = members.groupBy("group").agg(
        F.count("*"), bit_xor(xxhash64(*identity)), F.min("member"), useful
    )
    groups = groups.toDF("group", "size", "who", "leader", "useful").filter("useful")
    groups = (
        groups.groupBy("size", "who", "leader")
        .agg(F.min("group").alias("group"))
        .drop("who")
    )
    return materialize(groups.coalesce(tasks), "groups")


def _filter_members_by_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    return materialize(
        lookup(members, groups.select("group"), ["group"], "inner"), "members"
    )


def _build_prefix_filter_groups(
    texts: DataFrame,
    sparse_members: DataFrame,
    settings: NearDuplicateSettings,
    tasks: int,
) -> DataFrame:
    """Group ``sparse_members`` by their rarest shingles, so every matching pair shares a group with one as ``host``.

    Under a global shingle order, the first shingle that two matching sets share falls within a prefix of each, bounded
    by how many of its shingles the other set may lack. The larger set uses the probing prefix (``guest``), and the
    smaller set uses the shorter indexing prefix (``host``).
    """
    unique_members = sparse_members.groupBy("member").agg(
        *(F.max(name).alias(name) for name in ("label", "weight"))
    )
    member_texts = lookup(
        texts,
        materialize(unique_members.coalesce(tasks), "loose-members"),
        ["member"],
        "inner",
    )
    shingles_col = apply_text_udf(
        partial(_shingle_sets_as_lists, settings), "array<long>"
    ).alias("shingles")
    shingle_sets = materialize(
        member_texts.select(*unique_members.columns, shingles_col).dropDuplicates(
            ["member"]
        ),
        "loose-sets",
    )
    postings = shingle_sets.select(
        *unique_members.columns,
        F.size("shingles").alias("size"),
        explode("shingles").alias("group"),
    )
    shingle_partitions = choose_num_partitions(postings)
    doc_frequencies = (
        postings.groupBy("group")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    shared_postings = lookup(
        postings,
        materialize(doc_frequencies.coalesce(shingle_partitions), "shared-shingles"),
        ["group"],
        "inner",
    )
    # Shingles unique to one set come first in the global order, so ranking from the other end lets us omit them.
    frequency_window = Window.partitionBy("member").orderBy(desc("holders"), "group")
    suffix_length, size = (
        count.cast("long")
        for count in (row_number().over(frequency_window), col("size"))
    )
    percent = settings.min_percent
    prefix_flags = {
        "guest": 100 * suffix_length >= percent * size,
        "host": (100 + percent) * suffix_length >= 2 * percent * size,
    }
    prefixes = (
        shared_postings.withColumns(prefix_flags)
        .filter("guest")
        .select("group", *unique_members.columns, "host")
    )
    has_candidate_pair = bool_or("host") & (F.min("label") < F.max("label"))
    prefixes = materialize(prefixes.coalesce(shingle_partitions), "prefixes")
    return _filter_members_by_group(
        prefixes,
        _distinct_groups(
            prefixes, has_candidate_pair, shingle_partitions, "member", "host"
        ),
    )


def _build_chunk_keys(
    signatures: DataFrame, settings: NearDuplicateSettings, *extra_columns: str
) -> DataFrame:
    """Emit one ``group`` join key per chunk for each combination of ``chunk_errors`` omitted symbols."""
    chunk_size = settings.chunk_symbols
    symbol_bytes = SYMBOL_DTYPE.itemsize
    symbols = [
        substring(
            "signature",
            (col("chunk") * chunk_size + position) * symbol_bytes + 1,
            symbol_bytes,
        )
        for position in range(chunk_size)
    ]
    symbol_subsets = enumerate(
        combinations(symbols, chunk_size - settings.chunk_errors)
    )
    keys = array(
        *(
            xxhash64("chunk", lit(subset_idx), *subset)
            for subset_idx, subset in symbol_subsets
        )
    )
    chunks = signatures.withColumn(
        "chunk", explode(sequence(lit(0), lit(settings.chunks - 1)))
    )
    return chunks.select(explode(keys).alias("group"), "member", *extra_columns)


def _compute_shingle_sets(
    settings: NearDuplicateSettings, texts: pa.Array
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    width = settings.shingle_words
    # Zero-pad each text so the single shingle of a short text needs no special case.
    hashes = np.insert(
        words.hashes()[words.ids], np.repeat(words.offsets[1:], width), 0
    )
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1] + width * np.arange(len(texts)), counts)
    shingles = np.zeros(len(starts), "<u8")
    for position in range(width):
        shingles = shingles * HASH_MULTIPLIER + hashes[starts + position]
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    )
    return [
        np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
        for values in sorted_shingles
    ]


def _shingle_sets_as_binary(
    settings: NearDuplicateSettings, texts: pa.Array
) -> pa.Array:
    return pa.array(
        [shingles.tobytes() for shingles in _compute_shingle_sets(settings, texts)],
        pa.binary(),
    )


def _shingle_sets_as_lists(
    settings: NearDuplicateSettings, texts: pa.Array
) -> pa.Array:
    return pa.array(
        [
            shingles.view(np.int64)
            for shingles in _compute_shingle_sets(settings, texts)
        ],
        pa.list_(pa.int64()),
    )


def _compute_signatures(settings: NearDuplicateSettings, texts: pa.Array) -> pa.Array:
    shingle_sets = _compute_shingle_sets(settings, texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = np.zeros((len(shingle_sets), settings.symbols), np.uint32)
    permuted = np.empty_like(values)
    for symbol in range(settings.symbols):
        np.multiply(
            values, np.uint32(xxhash.xxh32_intdigest(b"", symbol) | 1), out=permuted
        )
        min_hashes[sizes > 0, symbol] = np.minimum.reduceat(permuted, starts)
    return to_struct_array(
        n_shingles=sizes,
        fingerprint=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        signature=[
            symbols.tobytes()
            for symbols in (min_hashes ^ min_hashes >> 16).astype(SYMBOL_DTYPE)
        ],
    )


def _within_radius(
    settings: NearDuplicateSettings, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    by_symbol = np.ascontiguousarray(
        data.view(SYMBOL_DTYPE).reshape(len(offsets) - 1, -1).T
    )
    blocks = np.array_split(by_symbol, 1 + by_symbol.size * len(offsets) // 2**22)
    distances = sum(
        (block[:, :, None] != block[:, None, :]).sum(axis=0, dtype=np.uint16)
        for block in blocks
    )
    return distances <= settings.radius


def _similar_sets(
    settings: NearDuplicateSettings, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets in a tile that meet the Jaccard threshold.

    Intersection sizes are computed blockwise, as the product of the tile's incidence matrix with its transpose.
    """
    sizes = np.diff(offsets) // 8
    _, shingle_ids, doc_frequencies = np.unique(
        data.view("<u8"), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[shingle_ids] > 1
    row_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    col_idx = (np.cumsum(doc_frequencies > 1) - 1)[shingle_ids[is_shared]]
    num_columns = np.count_nonzero(doc_frequencies > 1)
    block_width = max(2**22 // len(sizes), 1)
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, num_columns, block_width):
        in_block = (col_idx >= start) & (col_idx < start + block_width)
        block = np.zeros(
            (len(sizes), min(block_width, num_columns - start)), np.float32
        )
        block[row_idx[in_block], col_idx[in_block] - start] = 1
        intersections += block @ block.T
    return (intersections > 0) & (
        100 * intersections
        >= settings.min_percent * (sizes[:, None] + sizes - intersections)
    )
