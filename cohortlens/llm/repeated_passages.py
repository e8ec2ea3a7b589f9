"""Exact substring deduplication using a distributed merge sort of suffixes.

Removes every byte covered by a ``min_bytes`` window that also occurs elsewhere (Lee et al., "Deduplicating Training
Data Makes Language Models Better", 2022). Matches compare bytes; hashes are only used to sample and partition suffixes.

1. Each task extracts the suffixes that anchor its windows (see ``suffix_sampling``), truncated to those windows. Sort
   keys are prefixed with the hash bucket of the core (the anchor k-mer), so key ranges are balanced without splitters.
2. The task sorts the suffixes into runs, resolves those with identical context locally, and forwards one copy of each.
   This limits skew: even a passage found in a third of the corpus is shuffled only once per run.
3. Runs are range-partitioned, front-coded, shuffled and merged with loser trees (see ``suffix_runs``). Large corpora
   use several levels of progressively narrower ranges, so no run is split into more than ``fan_out`` chunks.
4. Each merged bucket is a slice of the sparse suffix array with its longest common prefix (LCP) values. A window is
   a duplicate if another suffix matches its anchor suffix far enough both forwards and backwards.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens.functions.names import exact_column, unique_column_name
from cohortlens.llm.columns import let, record, expand_struct
from cohortlens.llm.suffix_runs import (
    Run,
    front_encode,
    front_decode,
    string_lengths,
    merge_runs,
    build_sorted_run,
    argsort_with_lcp,
)
from cohortlens.llm.suffix_sampling import (
    iter_minimizer_spans,
    hash_kmers,
    kmer_length,
    build_frequent_kmer_table,
)
from cohortlens.llm.words import BLOCK_BYTES, to_byte_buffer, to_struct_array
from cohortlens.operators.joins import lookup
from cohortlens.sources.scratch import materialize

BUCKET_DIGITS = 4

# Minimum sample count for a core k-mer to be considered frequent, and the cap on how many of the top ones are kept.
FREQUENT_IN_SAMPLE, MAX_FREQUENT_CORES = 8, 2**19

_SPAN_FIELDS = ("doc_id", "text_key", "start", "end")

# Shuffle record: either a front-coded run for the range starting at ``bucket``, or spans that are already resolved.
_RUN_CHUNK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "numbers": pa.binary(),
        "letters": pa.binary(),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


@dataclass(frozen=True)
class SortLayout:
    """Tuning parameters for the distributed sort. They do not affect results.

    Initial runs hold about ``run_suffixes`` suffixes, and a final bucket covers at most about ``bucket_bytes`` of
    text. Frequent core k-mers are counted on a sample of one in ``sample_step`` rows.
    """

    run_suffixes: int = 100_000
    bucket_bytes: int = 8 * 2**20
    fan_out: int = 256
    sample_step: int = 256

    def range_widths(self, text_bytes: int) -> list[int]:
        """Return the buckets per range at each level, from all of them before the first shuffle to 1 after the last."""
        widths = [max(math.ceil(text_bytes / self.bucket_bytes), self.fan_out)]
        n_levels = next(
            count for count in range(1, 64) if self.fan_out**count >= widths[0]
        )
        branching_factor = next(
            count
            for count in range(2, self.fan_out + 1)
            if count**n_levels >= widths[0]
        )
        return widths + [branching_factor**level for level in reversed(range(n_levels))]


DEFAULT_LAYOUT = SortLayout()


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, layout: SortLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Remove all occurrences of any ``min_bytes`` substring that appears more than once, within or across documents.

    ``removed`` lists the maximal removed spans as half-open [``start``, ``end``) byte offsets into the UTF-8 text, and
    ``kept_bytes`` holds exactly the remaining bytes. The output ``text`` also drops partial characters at span edges.
    Occurrences may overlap, never cross document boundaries, and are detected on the original input only.

    Null and empty texts are returned as is, with no spans or kept bytes. Long texts are not truncated. Every row counts
    as an occurrence, so IDs may be duplicated or null, and duplicate rows are all emptied. Empty input yields empty
    output. Other columns pass through, but existing ``removed`` and ``kept_bytes`` columns are overwritten.
    """
    if min_bytes < 1 or layout.fan_out < 2:
        raise ValueError("min_bytes must be at least 1, and fan_out at least 2.")
    key_col = unique_column_name("_owner", docs)
    spans_col = unique_column_name("_spans", docs)
    spans_df = materialize(
        _merge_overlapping_spans(_find_repeated_spans(docs, min_bytes, layout)).toDF(
            key_col, spans_col
        ),
        "repeats",
    )
    joined_df = lookup(docs.withColumn(key_col, _owner()), spans_df, [key_col]).select(
        *map(exact_column, docs.columns), spans_col
    )
    return expand_struct(
        joined_df, _remove_spans(col("text"), coalesce(spans_col, array()))
    ).drop(spans_col)


def _owner() -> Column:
    """Build the document join key. The text hash distinguishes rows with duplicate or null IDs."""
    return record(
        doc_id=coalesce(col("doc_id").cast("long"), lit(0)), text_key=xxhash64("text")
    )


def _find_repeated_spans(docs: DataFrame, window: int, layout: SortLayout) -> DataFrame:
    """Return possibly overlapping spans that together cover all repeated windows."""
    texts_df = docs.select(
        _owner().alias("owner"), col("text").cast("binary").alias("text")
    )
    texts_df = texts_df.where(length("text") >= window).select("owner.*", "text")
    buckets, *widths = layout.range_widths(
        texts_df.agg(F.sum(length("text"))).first()[0] or 0
    )
    frequent = _find_frequent_cores(texts_df, kmer_length(window), layout.sample_step)
    build_runs = partial(
        _build_initial_runs, window, frequent, buckets, widths[0], layout.run_suffixes
    )
    schema = from_arrow_schema(_RUN_CHUNK_SCHEMA)
    chunks_df = texts_df.mapInArrow(build_runs, schema)
    for width, next_width in pairwise([*widths, None]):
        # Salt each range into ``width`` groups, so that each merge handles about one bucket's worth of data.
        grouped = chunks_df.withColumn(
            "share", pmod(xxhash64("numbers"), lit(width))
        ).groupBy("bucket", "share")
        chunks_df = grouped.applyInArrow(_make_merge_step(window, next_width), schema)
    return chunks_df.select(inline("spans"))


def _find_frequent_cores(
    texts_df: DataFrame, kmer_len: int, sample_step: int
) -> np.ndarray:
    def count_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, _ in (to_byte_buffer(batch["text"]) for batch in batches):
            for start in range(0, len(data) - kmer_len + 1, BLOCK_BYTES):
                hashes = hash_kmers(
                    data[start : start + BLOCK_BYTES + kmer_len - 1], kmer_len
                ).astype(np.int64)
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["hash", "uses"]
                )

    sample_df = texts_df.where(
        pmod(xxhash64("doc_id", "text_key"), lit(sample_step)) == 0
    ).select("text")
    counts_df = (
        sample_df.mapInArrow(count_kmers, "hash long, uses long")
        .groupBy("hash")
        .agg(F.sum("uses").alias("uses"))
    )
    frequent_df = counts_df.where(col("uses") >= FREQUENT_IN_SAMPLE).orderBy(
        desc("uses"), "hash"
    )
    return (
        frequent_df.limit(MAX_FREQUENT_CORES)
        .toArrow()["hash"]
        .to_numpy()
        .astype(np.uint32)
    )


def _build_initial_runs(
    window: int,
    frequent: np.ndarray,
    buckets: int,
    width: int,
    run_suffixes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frequent_table = build_frequent_kmer_table(frequent)
    kmer_len = kmer_length(window)
    keys, left_contexts, origins = [], [], []
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        doc_keys = np.column_stack([batch["doc_id"], batch["text_key"]])
        for spans in filter(
            len, iter_minimizer_spans(data, offsets, window, frequent_table)
        ):
            doc_indices = spans[:, 0]
            block_start = spans[0, 1]
            block = data[block_start : spans[-1, 3]].tobytes()
            for start, anchor, end in (spans[:, 1:] - block_start).tolist():
                bucket = zlib.crc32(block[anchor : anchor + kmer_len]) % buckets
                keys.append(bucket.to_bytes(BUCKET_DIGITS) + block[anchor:end])
                left_contexts.append(block[start:anchor])
            origins.append(
                np.column_stack(
                    [doc_keys[doc_indices], spans[:, 2] - offsets[doc_indices]]
                )
            )
            if len(keys) >= run_suffixes:
                yield _partition_run(
                    build_sorted_run(keys, left_contexts, np.concatenate(origins)),
                    width,
                )
                keys, left_contexts, origins = [], [], []
    if keys:
        yield _partition_run(
            build_sorted_run(keys, left_contexts, np.concatenate(origins)), width
        )


def _make_merge_step(window: int, next_width: int | None):
    """Return a function that merges a group's runs and splits the result into ranges of ``next_width`` buckets.

    At the last level, where ``next_width`` is None, the function emits the repeated spans instead.
    """

    def merge(chunks: pa.Table) -> pa.Table:
        resolved = (
            chunks.select(_RUN_CHUNK_SCHEMA.names)
            .filter(chunks["spans"].is_valid())
            .cast(_RUN_CHUNK_SCHEMA)
        )
        encoded_runs = zip(
            *(chunks[name].drop_null().to_pylist() for name in ("numbers", "letters"))
        )
        if not (runs := [front_decode(*encoded) for encoded in encoded_runs]):
            return resolved
        merged = merge_runs(runs)
        result = (
            _partition_run(merged, next_width)
            if next_width
            else _build_span_chunk(merged, *_find_repeated_windows(merged, window))
        )
        return pa.concat_tables([resolved, pa.Table.from_batches([result])])

    return merge


def _partition_run(run: Run, width: int) -> pa.RecordBatch:
    """Emit spans for a run's exact duplicates, then split the deduplicated run into ranges of ``width`` buckets."""
    suffix_lengths = string_lengths(run.keys) - BUCKET_DIGITS
    equals_previous = run.shared == suffix_lengths + BUCKET_DIGITS
    tied = np.flatnonzero(equals_previous | np.roll(equals_previous, -1))
    seen = {}
    first_indices = np.array(
        [seen.setdefault((run.keys[i], run.before[i]), i) for i in tied.tolist()], int
    )
    duplicates = tied[first_indices != tied]
    repeated = np.union1d(duplicates, first_indices[first_indices != tied])
    resolved = _build_span_chunk(
        run, repeated, string_lengths(run.before)[repeated], suffix_lengths[repeated]
    )

    # A duplicate has the same key as its predecessor, so dropping it leaves all other LCP values unchanged.
    unique_indices = np.delete(np.arange(len(run.keys)), duplicates)
    run = run.take(unique_indices.tolist(), run.shared[unique_indices])
    buckets = np.frombuffer(
        b"".join([key[:BUCKET_DIGITS] for key in run.keys]), ">u4"
    ).astype(np.int64)
    ranges, starts = np.unique(buckets // width * width, return_index=True)
    headers, payloads = zip(
        *(
            front_encode(run.between(*bounds))
            for bounds in pairwise([*starts.tolist(), len(buckets)])
        )
    )
    chunks = {
        "bucket": ranges,
        "numbers": headers,
        "letters": payloads,
        "spans": [None] * len(ranges),
    }
    return pa.concat_batches([resolved, pa.record_batch(chunks, _RUN_CHUNK_SCHEMA)])


def _find_repeated_windows(
    run: Run, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of suffixes that anchor repeated windows, and how far those windows extend left and right.

    Suffixes with a common prefix are adjacent in the run, and those with a common left context are adjacent when sorted
    by reversed context. A window is thus identified by its two equivalence classes, and is repeated if that pair is.
    """
    kmer_len = kmer_length(window)
    same_kmer = run.shared >= BUCKET_DIGITS + kmer_len
    indices = np.flatnonzero(same_kmer | np.roll(same_kmer, -1))
    right_lcp = np.where(same_kmer, run.shared - BUCKET_DIGITS, 0)[indices]
    group_ids = (
        group_id.to_bytes(BUCKET_DIGITS)
        for group_id in np.cumsum(~same_kmer[indices]).tolist()
    )
    order, left_lcp = argsort_with_lcp(
        [
            group_id + run.before[i][::-1]
            for group_id, i in zip(group_ids, indices.tolist())
        ]
    )
    left_lcp, rank = np.array(left_lcp, np.int64) - BUCKET_DIGITS, np.argsort(order)
    # A suffix's longest match is always with one of its two neighbours in sort order.
    max_right, max_left = (
        np.maximum(lcp, np.roll(lcp, -1)) for lcp in (right_lcp, left_lcp)
    )
    max_left = max_left[rank]

    left_extent, right_extent = np.zeros((2, len(indices)), np.int64)
    for offset in range(window - kmer_len + 1 if len(indices) else 0):
        candidates = np.flatnonzero(
            (max_left >= offset) & (max_right >= window - offset)
        )
        window_ids = (
            np.cumsum(right_lcp < window - offset)[candidates] << 32
            | np.cumsum(left_lcp < offset)[rank[candidates]]
        )
        _, inverse, counts = np.unique(
            window_ids, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[inverse] > 1]
        # All windows of a suffix overlap in its core k-mer, so the two outermost ones define their union.
        left_extent[repeated], right_extent[repeated] = offset, np.maximum(
            right_extent[repeated], window - offset
        )
    return (
        indices[right_extent > 0],
        left_extent[right_extent > 0],
        right_extent[right_extent > 0],
    )


def _build_span_chunk(
    run: Run, indices: np.ndarray, left_extent: np.ndarray, right_extent: np.ndarray
) -> pa.RecordBatch:
    """Build a chunk of the merged spans around the given suffixes. Its negative bucket cannot collide with a run's."""
    if not len(indices):
        return pa.RecordBatch.from_pylist([], _RUN_CHUNK_SCHEMA)
    doc_id, text_key, anchor = run.origins[indices].T
    spans = np.column_stack(
        [doc_id, text_key, anchor - left_extent, anchor + right_extent]
    )
    spans = spans[np.lexsort(spans.T[::-1])]
    # Offset each document past the previous one so that a single running maximum works across all documents.
    doc_offsets = (
        np.cumsum((spans[:, :2] != np.roll(spans[:, :2], 1, axis=0)).any(axis=1)) << 32
    )
    max_end = np.maximum.accumulate(spans[:, 3] + doc_offsets)
    is_new_span = np.append(True, (spans[:, 2] + doc_offsets)[1:] > max_end[:-1])
    merged = np.column_stack(
        [spans[is_new_span, :3], (max_end - doc_offsets)[np.roll(is_new_span, -1)]]
    )
    span_list = pa.ListArray.from_arrays(
        [0, len(merged)], to_struct_array(**dict(zip(_SPAN_FIELDS, merged.T)))
    )
    chunk = {
        "bucket": [-1 - zlib.crc32(merged.tobytes())],
        "numbers": [None],
        "letters": [None],
        "spans": span_list,
    }
    return pa.record_batch(chunk, _RUN_CHUNK_SCHEMA)


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's spans. With starts and ends sorted separately, a start past the previous end is a gap."""
    grouped_df = spans_df.groupBy("doc_id", "text_key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    bounds_df = grouped_df.withColumns(
        {name: sort_array(col("spans")[name]) for name in ("start", "end")}
    )
    starts, ends = col("start"), col("end")
    merged_starts = F.filter(
        starts, lambda start, index: (index == 0) | (start > get(ends, index - 1))
    )
    merged_ends = F.filter(
        ends,
        lambda end, index: (index == size(ends) - 1) | (get(starts, index + 1) > end),
    )
    merged_spans = zip_with(
        merged_starts, merged_ends, lambda start, end: record(start=start, end=end)
    )
    return bounds_df.select(struct("doc_id", "text_key"), merged_spans)


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_kept_segments(data: Column) -> Column:
        starts = array_prepend(spans["end"].cast("array<int>"), 0)
        ends = array_append(spans["start"].cast("array<int>"), length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    def build_result(segments: Column) -> Column:
        valid_segments = transform(
            segments,
            lambda segment: btrim(
                make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}")
            ),
        )
        return record(
            text=when(size(spans) > 0, array_join(valid_segments, "")).otherwise(text),
            kept_bytes=array_join(segments, "").cast("binary"),
            removed=spans,
        )

    return let(
        let(coalesce(text, lit("")).cast("binary"), extract_kept_segments), build_result
    )
