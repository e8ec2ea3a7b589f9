"""Sequence packing by power-of-two decomposition.

Each document is split into pieces of the maximum sequence length, followed by one piece per set bit of the remaining
length. Each piece is its own sequence, and batches are drawn from buckets of equal-length sequences. As a result, no
padding is needed and no sequence crosses a document boundary (Pouransari et al., "Dataset Decomposition: Faster LLM
Training with Variable Sequence Length Curriculum", 2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    spark_partition_id,
    xxhash64,
)

from cohortlens.llm.columns import sanitized_text
from cohortlens.llm.tokenizer import ByteLevelBpe
from cohortlens.llm.words import from_bytes, lengths_to_offsets, iter_text_blocks
from cohortlens.operators.joins import lookup
from cohortlens.sources.scratch import materialize

# Each distinct word is encoded once per block, so larger blocks are faster.
BLOCK_BYTES = 6 * 2**20

_PIECES_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, place long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    max_length: int = 1024,
    batch_tokens: int = 2**19,
    end_id: int = 0,
    seed: int | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    Each row holds ``length`` token ``ids`` from offset ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens
    in total. ``ids`` contains little-endian unsigned 32-bit integers, and every document ends with ``end_id``.
    ``sequence_id`` is zero-based and assigned bucket by bucket, longest first. Sequences with the same ``batch_id`` have
    equal length and total ``batch_tokens`` tokens, except in the last batch of a bucket. By default, texts are encoded
    without a shuffle and each bucket preserves input order. With a ``seed``, they are first sorted into a pseudo-random
    order that is independent of the input partitioning, at the cost of shuffling all texts.

    A null or empty text yields one sequence containing only ``end_id``. Long texts are not truncated. Every row is
    packed, including duplicates and rows with a null id. Empty input yields no sequences, and other columns are ignored.
    """
    if (
        max_length.bit_count() != 1
        or batch_tokens < max_length
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it."
        )

    def decompose_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder(end_id)
        bucket_sizes = dict.fromkeys(
            (max_length >> shift for shift in range(max_length.bit_length())), 0
        )
        for batch in batches:
            for block in iter_text_blocks(batch["text"], BLOCK_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][block], *encode(batch["text"][block]), bucket_sizes
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    if seed is not None:
        # The last sort key does not affect the result. It lets the sort spread identical rows across partitions.
        texts = texts.orderBy(
            xxhash64(lit(seed), "doc_id", "text"), "doc_id", spark_partition_id()
        )
    pieces = texts.mapInArrow(decompose_partition, _PIECES_SCHEMA).withColumn(
        "slice", spark_partition_id()
    )
    return _assign_sequence_numbers(
        materialize(pieces, "pieces", compression="zstd"), batch_tokens
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    bucket_sizes: dict[int, int],
) -> pa.RecordBatch:
    """Split documents into power-of-two pieces, each with its partition-local index in its bucket (``place``)."""
    bucket_lengths = np.array(list(bucket_sizes))
    piece_counts = doc_tokens[:, None] // bucket_lengths
    piece_counts[:, 1:] %= 2
    doc_idx = np.repeat(np.arange(len(doc_tokens)), piece_counts.sum(axis=1))
    lengths = np.repeat(np.tile(bucket_lengths, len(doc_tokens)), piece_counts.ravel())
    positions = np.empty_like(lengths)
    for bucket_length, previous_size in bucket_sizes.items():
        in_bucket = lengths == bucket_length
        bucket_sizes[bucket_length] += int(in_bucket.sum())
        positions[in_bucket] = np.arange(previous_size, bucket_sizes[bucket_length])
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "doc_tokens": doc_tokens[doc_idx],
            "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_idx],
            "length": lengths,
            "place": positions,
            "ids": from_bytes(
                token_ids, token_ids.itemsize * offsets, pa.large_binary()
            ).cast(pa.binary()),
        }
    )


def _assign_sequence_numbers(pieces: DataFrame, batch_tokens: int) -> DataFrame:
    """Convert partition-local indices to global sequence and batch ids, using one count per bucket and partition."""
    sequences_per_batch = (batch_tokens / col("length")).cast("long")
    size = col("size")
    partition_offset = col("before")
    partition_counts = pieces.groupBy("length", "slice").agg(count("*").alias("size"))
    # There is one bucket per power of two, so this unpartitioned window has only a few rows.
    longest_first = Window.orderBy(desc("length"))
    bucket_counts = partition_counts.groupBy("length").agg(F.sum(size).alias("size"))
    bucket_offsets = bucket_counts.select(
        "length",
        (F.sum(size).over(longest_first) - size).alias("first_sequence"),
        (
            F.sum(ceil(size / sequences_per_batch)).over(longest_first)
            - ceil(size / sequences_per_batch)
        ).alias("first_batch"),
    )
    preceding_count = (
        F.sum(size).over(Window.partitionBy("length").orderBy("slice")) - size
    )
    offsets = partition_counts.select(
        "length", "slice", preceding_count.alias("before")
    ).join(bucket_offsets, "length")
    return lookup(
        pieces, materialize(offsets, "shifts"), ["length", "slice"], "inner"
    ).select(
        (col("first_sequence") + partition_offset + col("place")).alias("sequence_id"),
        (
            col("first_batch")
            + floor((partition_offset + col("place")) / sequences_per_batch)
        ).alias("batch_id"),
        *("doc_id", "start", "length", "doc_tokens", "ids"),
    )
