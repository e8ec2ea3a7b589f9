"""Text scoring with an n-gram backoff automaton trained on the corpus itself.

The model keeps every n-gram of every training text, so it is as large as the corpus and always stays distributed:

1. Texts are tokenised once, into blocks of a few megabytes.
2. For each n, every block sends its distinct n-grams, with their counts in its training texts, to the shards that own
   their keys. Each shard sums the counts and responds to each block with the totals.
3. From the responses, each block builds the states and arcs reachable from its texts, and traverses them to score.

Each n-gram is shuffled once per block and keys are evenly distributed across shards, so frequent words do not cause
skew. N-grams are identified by 64-bit hashes and shuffled as compressed arrays. When there are more shards than
``fan_out``, a block sends one request per shard range to a relay, which aggregates its requests and forwards them in
narrower ranges. As a result, no block or relay sends more than ``fan_out`` rows, regardless of corpus size.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cohortlens.llm.automaton import BOUNDARY, build_automaton, iter_ngram_keys
from cohortlens.llm.columns import sanitized_text
from cohortlens.llm.words import (
    lengths_to_offsets,
    split_on_whitespace,
    iter_text_blocks,
)
from cohortlens.session import default_settings
from cohortlens.sources.scratch import materialize

BLOCK_BYTES = 4 * 2**20
KEYS_PER_SHARD = 1_000_000
FAN_OUT = 512

_REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "shard long, block long, counts binary, occurrences long, distinct long"
)

_SCORES_SCHEMA = StructType(
    [
        StructField("n_tokens", LongType()),
        StructField("n_known", LongType()),
        StructField("train_tokens", LongType()),
        StructField("unigram_log10", DoubleType()),
        StructField("log10_probability", DoubleType()),
        StructField("perplexity", DoubleType()),
    ]
)

# Once the totals for one n-gram length are materialised, delete the much larger request shuffle files from executors.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Lower than any word hash, so that the boundary token is the first entry of a block's sorted vocabulary.
_BOUNDARY_HASH = 1


def score_texts(
    docs: DataFrame,
    training: Column,
    keep: Sequence[str] = ("doc_id",),
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score every row of ``docs`` with an n-gram model trained on the rows where ``training`` is true.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. The result has the ``keep``
    columns, ``n_tokens``, ``n_known`` (tokens seen in training), the model's ``log10_probability`` and ``perplexity``,
    ``unigram_log10`` from the add-one smoothed unigram model, and the number of ``train_tokens``. It does not depend
    on partitioning, ``block_bytes`` or ``fan_out``.

    A null or empty text consists of just the end token, and long texts are not truncated. A null ``training`` value is
    treated as false, and without training texts every score is 0. Duplicate rows each count in training and get
    identical scores; ids may be duplicated or null. Empty input gives an empty result. Other columns are dropped, as
    are ``keep`` columns with the same name as an output column.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("The order must be at least 1, and fan_out at least 2.")
    spark = docs.sparkSession
    keep = [name for name in keep if name.lower() not in _SCORES_SCHEMA.names]
    is_training = coalesce(training, lit(False))
    # A struct needs at least one field, so store the training flag together with the passthrough columns.
    row_struct = struct(
        is_training.alias("training"),
        *(col(name).alias(f"kept{n}") for n, name in enumerate(keep)),
    )
    texts = docs.select(row_struct.alias("row"), sanitized_text().alias("text"))
    block_schema = StructType().add("rows", ArrayType(texts.schema["row"].dataType))
    block_schema = (
        block_schema.add("size", "long").add("tokens", "binary").add("hashes", "binary")
    )
    blocks = texts.mapInArrow(partial(_tokenize, block_bytes), block_schema)
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )

    num_tokens = blocks.agg(F.sum("size")).first()[0] or 0
    num_shards = max(
        math.ceil(num_tokens / KEYS_PER_SHARD),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        totals = [
            materialize(
                _compute_corpus_counts(blocks, n, num_shards, fan_out), "counts"
            )
            for n in range(1, order + 1)
        ]
    train_tokens, vocab_size = (
        total or 0
        for total in totals[0].agg(F.sum("occurrences"), F.sum("distinct")).first()
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, keep, order, train_tokens, vocab_size)

    blocks_with_counts = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, totals).groupBy("block")
    )
    return blocks_with_counts.applyInArrow(
        score_block,
        StructType([*docs.select(*keep).schema, *_SCORES_SCHEMA]).toNullable(),
    )


def _tokenize(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Token ids index the block's sorted word hashes, and boundary tokens delimit its texts."""
    for batch in batches:
        for block in iter_text_blocks(batch["text"], block_bytes):
            rows = batch["row"][block]
            words = split_on_whitespace(pc.ascii_lower(batch["text"][block]))
            hashes, token_ids = np.unique(
                np.insert(words.hashes(), 0, _BOUNDARY_HASH), return_inverse=True
            )
            tokens = np.insert(
                token_ids[1:][words.ids], words.offsets, BOUNDARY
            ).astype("<i4")
            columns = {
                "size": [len(tokens)],
                "tokens": [zstandard.compress(tokens)],
                "hashes": [_compress_sorted_ints(hashes)],
            }
            yield pa.record_batch(
                {"rows": pa.ListArray.from_arrays([0, len(rows)], rows), **columns}
            )


def range_widths(num_shards: int, fan_out: int) -> list[int]:
    """Return the number of shards per range at each level of the shuffle, ending with 1."""
    num_levels = next(count for count in range(1, 64) if fan_out**count >= num_shards)
    branching_factor = next(
        count for count in range(1, fan_out + 1) if count**num_levels >= num_shards
    )
    return [branching_factor**level for level in reversed(range(num_levels))]


def _compute_corpus_counts(
    blocks: DataFrame, length: int, num_shards: int, fan_out: int
) -> DataFrame:
    """Return the corpus ``counts`` of each block's n-grams of this ``length``, per shard range and in key order."""
    widths = range_widths(num_shards, fan_out)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            yield _build_requests(
                block["block"][0],
                *_count_block_ngrams(block, length),
                num_shards,
                widths[0],
            )

    return _resolve_requests(
        blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA), num_shards, widths
    ).withColumn("length", lit(length))


def _resolve_requests(
    requests: DataFrame, num_shards: int, widths: Sequence[int]
) -> DataFrame:
    """Return the responses to ``requests``, each of which covers ``widths[0]`` shards starting at its ``shard``."""
    if len(widths) == 1:
        return requests.groupBy("shard").applyInArrow(_serve_requests, _RESPONSE_SCHEMA)

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_requests(relay_requests)
        sort_idx = np.argsort(keys)
        return pa.table(
            _build_requests(
                relay_requests["relay"][0],
                keys[sort_idx],
                counts[sort_idx],
                num_shards,
                widths[1],
            )
        )

    def route_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, totals, key_indices = _merge_requests(relay_requests)
        totals[np.argsort(keys)] = np.concatenate(
            list(
                map(_decompress_ints, responses.sort_by("shard")["counts"].to_pylist())
            )
        )
        ngram_stats = (
            pc.sum(responses[name]).as_py() for name in ("occurrences", "distinct")
        )
        return _build_responses(relay_requests, totals, key_indices, *ngram_stats)

    # Salt each range across as many relays as it has shards, so each relay gets about one shard's worth of data.
    # The next level treats a relay as a block.
    relay = col("shard") + pmod(xxhash64("block"), lit(widths[0]))
    relays = materialize(requests.withColumn("relay", relay), "requests").groupBy(
        "relay"
    )
    responses = materialize(
        _resolve_requests(
            relays.applyInArrow(forward_requests, _REQUEST_SCHEMA),
            num_shards,
            widths[1:],
        ),
        "answers",
    )
    return relays.cogroup(responses.groupBy("block")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def _read_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    tokens = np.frombuffer(zstandard.decompress(block["tokens"][0].as_py()), "<i4")
    return (
        block["rows"][0].values,
        tokens,
        np.cumsum(_decompress_ints(block["hashes"][0].as_py())),
    )


def _count_block_ngrams(
    block: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-gram keys and their counts in its training texts."""
    rows, tokens, hashes = _read_block(block)
    is_training = rows.field("training").to_numpy(zero_copy_only=False)
    is_training_token = np.insert(
        np.repeat(is_training, np.diff(np.flatnonzero(tokens == BOUNDARY))), 0, False
    )
    *_, (ends, keys) = iter_ngram_keys(tokens, hashes, length)
    keys, key_indices = np.unique(keys, return_inverse=True)
    return keys, np.bincount(key_indices[is_training_token[ends]], minlength=len(keys))


def _build_requests(
    sender_id: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    width: int,
) -> pa.RecordBatch:
    shard_ids, starts = np.unique(
        ((keys >> 32) * np.uint64(num_shards) >> 32) // width * width, return_index=True
    )
    key_ranges = [slice(start, end) for start, end in pairwise([*starts, len(keys)])]
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int64),
            "block": pa.repeat(sender_id, len(key_ranges)),
            "keys": pa.array(
                [_compress_sorted_ints(keys[key_range]) for key_range in key_ranges],
                pa.binary(),
            ),
            "counts": pa.array(
                [_compress_ints(counts[key_range]) for key_range in key_ranges],
                pa.binary(),
            ),
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys of ``requests``, their summed counts, and each request's indices into those keys."""
    keys = [
        np.cumsum(_decompress_ints(packed)) for packed in requests["keys"].to_pylist()
    ]
    encoded = pa.array(np.concatenate(keys)).dictionary_encode()
    key_indices = encoded.indices.to_numpy()
    counts = np.bincount(
        key_indices,
        np.concatenate(
            [_decompress_ints(packed) for packed in requests["counts"].to_pylist()]
        ),
    )
    return (
        encoded.dictionary.to_numpy(),
        counts,
        np.split(
            key_indices,
            lengths_to_offsets([len(request_keys) for request_keys in keys])[1:-1],
        ),
    )


def _serve_requests(requests: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge_requests(requests)
    return _build_responses(
        requests, totals, key_indices, int(totals.sum()), np.count_nonzero(totals)
    )


def _build_responses(
    requests: pa.Table,
    totals: np.ndarray,
    key_indices: list,
    occurrences: int,
    distinct: int,
) -> pa.Table:
    """Build one response per request. Only the first carries the total and distinct n-gram counts."""
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": [_compress_ints(totals[indices]) for indices in key_indices],
            "occurrences": is_first * occurrences,
            "distinct": is_first * distinct,
        }
    )


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    keep: Sequence[str],
    order: int,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    rows, tokens, hashes = _read_block(block)
    responses_by_length = (
        responses.filter(pc.equal(responses["length"], length)).sort_by("shard")
        for length in range(1, order + 1)
    )
    counts = [
        np.concatenate([[], *map(_decompress_ints, group["counts"].to_pylist())])
        for group in responses_by_length
    ]
    unigram_denominator = train_tokens + vocab_size + 1
    boundaries = np.flatnonzero(tokens == BOUNDARY)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, boundaries[:-1] + 1)

    log10_probs = sum_per_text(
        build_automaton(tokens, hashes, counts, unigram_denominator).walk(tokens)
    )
    return pa.table(
        {
            **dict(zip(keep, rows.flatten()[1:])),
            "n_tokens": np.diff(boundaries),
            "n_known": sum_per_text((counts[0] > 0).astype(np.int64)[tokens]),
            "train_tokens": np.full(len(rows), train_tokens),
            "unigram_log10": sum_per_text(
                np.log10((counts[0] + 1) / unigram_denominator)[tokens]
            ),
            "log10_probability": log10_probs,
            "perplexity": 10 ** (-log10_probs / np.diff(boundaries)),
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling them first so that zero bytes form runs that compress well."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _compress_sorted_ints(values: np.ndarray) -> bytes:
    return _compress_ints(np.diff(values, prepend=np.uint64(0)))


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view("<u8")
    )
