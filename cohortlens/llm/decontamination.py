"""Benchmark decontamination using latent semantic retrieval.

1. Texts are split into overlapping passages and weighted by TF-IDF, using corpus-wide frequencies.
2. A distributed randomised SVD of all benchmark and corpus passages produces a latent space.
3. Each corpus passage is projected into that space and becomes a candidate if it has high cosine similarity to a
   benchmark passage. Sharing a phrase also qualifies, because the context around a short item can lower the similarity.
   A verbatim copy is therefore always a candidate, regardless of item length and benchmark size.
4. A candidate is a leak if the IDF-weighted longest common subsequence of its context and the benchmark passage reaches
   a threshold. This tolerates substituted, deleted and inserted words. A lower threshold applies if the item's answer
   appears nearby. A long verbatim excerpt is a leak regardless of weight. Items under five words must match in full.

The benchmark is the query set and is processed in blocks of bounded size. All blocks share the same term frequencies
and latent space, so blocking affects neither the results nor the number of passes over the corpus. A single block is
sent to every task without shuffling the documents. Multiple blocks are streamed against one document shard at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from cohortlens.functions.names import unique_column_name
from cohortlens.llm.columns import sanitized_text
from cohortlens.llm.passages import (
    OOV_TERM,
    PASSAGE_WORDS,
    WHOLE_ITEM_WORDS,
    BenchmarkItems,
    Passages,
    PhraseIndex,
    Vocabulary,
    common_subsequence_weights,
    split_benchmark_items,
    split_into_passages,
    build_phrase_index,
    longest_common_substring_lengths,
    tokenize_for_search,
    hashes_to_slots,
)
from cohortlens.llm.svd import randomized_svd
from cohortlens.llm.words import lengths_to_offsets, iter_text_blocks
from cohortlens.operators.joins import lookup
from cohortlens.sources.scratch import materialize

# Total weight of the corpus relative to the benchmark in the SVD. The corpus is only needed to identify common patterns.
CORPUS_WEIGHT = 0.5

# Minimum number of question words a passage needs for the answer check to apply.
QUESTION_WORDS = 8

# Matching this many consecutive item words is a leak. Item passages overlap by more, so any such run fits in one passage.
QUESTION_MATCH_WORDS = 13

# Passages are indexed by trigrams, which are short enough that a paraphrase usually preserves one. That may not hold for
# items shorter than QUESTION_MATCH_WORDS, so their bigrams are also indexed if they carry this fraction of the IDF weight.
PHRASE_WORDS, TELLING_SHARE = 3, 0.2

# Maximum number of feature columns in the SVD input. Additional terms are hashed into the same columns.
EXCERPT_MATCH_WORDS = 2**15

# Approximate number of passages per document shard (50 MB). A task keeps one shard in memory while streaming the blocks.
PASSAGES_PER_SHARD = 2**18

# Number of passages packed into each row for fitting, and number of rows a task unpacks at a time.
PASSAGES_PER_ROW, ROWS_PER_PART = 64, 128

_PACKED_PASSAGES_SCHEMA = "item boolean, passages long, terms binary"
_MATCHES_SCHEMA = "doc_id long, row_key long, item_id long, first_word long, cosine double, overlap double, answered boolean"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Leak detection thresholds and memory limits.

    Overlap is the fraction of a benchmark passage's IDF weight covered by the common subsequence. The latent space is
    fitted on the full benchmark and corpus. Each task searches for about ``block_bytes`` of the benchmark at a time;
    the block size does not affect results.
    """

    rank: int = 128
    min_cosine: float = 0.45
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    block_bytes: int = 2**20


DEFAULT_SETTINGS = DecontaminationSettings()


@dataclass(frozen=True)
class LatentSpace:
    """The benchmark vocabulary, its ``idf`` over ``corpus_passages`` passages, and the latent vector of each term."""

    vocabulary: Vocabulary
    idf: np.ndarray
    corpus_passages: int
    term_vectors: np.ndarray


@dataclass(frozen=True)
class LatentIndex:
    """Search index for a block of ``items``, with the unit ``vectors`` and indexed ``phrases`` of their passages."""

    space: LatentSpace
    items: BenchmarkItems
    vectors: np.ndarray
    phrases: list[PhraseIndex]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per document and leaked ``item_id``, with the best passage's ``overlap``, ``cosine`` and ``first_word``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's last sentence.
    ``answered`` indicates whether the answer was found. ``row_key`` distinguishes documents with duplicate or null ids.
    Case and punctuation are ignored, and in scripts without spaces each letter is treated as a word.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), _row_key().alias("row_key"), "text"
    )
    texts = texts.withColumn("text", sanitized_text())
    items = _deduplicate_items(benchmark)
    if (space := fit_latent_space(texts, items, settings)) is None:
        matches = docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    else:
        matches = materialize(_find_matches(texts, items, space, settings), "leaks")
    best_match = F.max(struct("overlap", "answered", "cosine", "first_word")).alias(
        "best"
    )
    return (
        matches.groupBy("doc_id", "row_key", "item_id")
        .agg(best_match)
        .select("doc_id", "row_key", "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the matching ``item_ids`` and the best ``overlap`` for each row of ``docs``.

    Null or empty texts are clean, as are all texts if the benchmark is empty. Long texts are searched in full. Each row
    is evaluated on its own text, so ids may be duplicated or null, and duplicate rows get the same result. Duplicate
    items count once, items with no words never match, and items with a null id flag a document without appearing in
    ``item_ids``. Empty input gives no rows, and extra columns are ignored.
    """
    leaks = find_leaks(docs, benchmark, settings).groupBy("row_key")
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return lookup(
        docs.select("doc_id", _row_key().alias("row_key")), leaks, ["row_key"]
    ).select(
        "doc_id",
        col("overlap").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("overlap", lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    join_key = unique_column_name("_row_key", docs)
    contaminated_keys = (
        find_leaks(docs, benchmark, settings)
        .select(col("row_key").alias(join_key))
        .distinct()
    )
    return lookup(
        docs.withColumn(join_key, _row_key()),
        contaminated_keys,
        [join_key],
        "left_anti",
    ).drop(join_key)


def fit_latent_space(
    texts: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DEFAULT_SETTINGS,
) -> LatentSpace | None:
    """Fit a latent space over the vocabulary of ``items``, since no other words can match. Return None if it is empty."""
    slots = (
        items.select("text")
        .mapInArrow(_extract_vocabulary_slots, "slot int")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )
    if not len(slots):
        return None
    vocabulary = Vocabulary(np.sort(slots))
    doc_passages = texts.select("text").mapInArrow(
        partial(_pack_passages, vocabulary, False), _PACKED_PASSAGES_SCHEMA
    )
    item_passages = items.mapInArrow(
        partial(_pack_passages, vocabulary, True), _PACKED_PASSAGES_SCHEMA
    )
    # Tokenizing costs more than an SVD iteration, so materialize once and reuse for the counts and every iteration.
    packed = materialize(doc_passages.union(item_passages), "passages")
    partial_counts = packed.filter(~col("item")).mapInArrow(
        partial(_count_passage_frequencies, vocabulary), "term long, passages long"
    )
    terms, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("term").sum("passages").toArrow().columns
    )
    passage_freqs = np.bincount(terms, counts, vocabulary.size)
    num_features = min(vocabulary.size, EXCERPT_MATCH_WORDS)
    feature_idf = _compute_idf(
        np.bincount(terms % num_features, counts, num_features), passage_freqs[OOV_TERM]
    )
    num_item_passages = packed.filter("item").agg(F.sum("passages")).first()[0]
    corpus_scale = min(
        math.sqrt(CORPUS_WEIGHT * num_item_passages / max(passage_freqs[OOV_TERM], 1)),
        1.0,
    )

    def iter_tfidf_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for mask, scale in (
            (batch["item"], 1.0),
            (pc.invert(batch["item"]), corpus_scale),
        ):
            for passages in _unpack_passages(vocabulary, batch.filter(mask)):
                yield _build_tfidf_rows(passages % num_features, feature_idf, scale)

    singular_values, components = randomized_svd(
        packed, num_features, settings.rank, entries=iter_tfidf_rows
    )
    # Components common to a whole language have large singular values. Damp them so similarity reflects specific content.
    term_vectors = (
        feature_idf[:, None] * components / np.hypot(singular_values, 1)
    ).astype(np.float32)
    return LatentSpace(
        vocabulary,
        _compute_idf(passage_freqs, passage_freqs[OOV_TERM]),
        int(passage_freqs[OOV_TERM]),
        term_vectors,
    )


def build_index(block: pa.RecordBatch, space: LatentSpace) -> LatentIndex:
    """Build the search index for a ``block`` of benchmark items."""
    items = split_benchmark_items(block, space.vocabulary)
    item_lengths = items.lengths[items.owner, None]
    weights = space.idf[items.passages]
    is_distinctive = weights[:, :-1] + weights[:, 1:] >= TELLING_SHARE * weights.sum(
        axis=1, keepdims=True
    )
    masks_by_width = {
        PHRASE_WORDS: True,
        2: is_distinctive & (item_lengths < QUESTION_MATCH_WORDS),
        1: item_lengths == 1,
    }
    phrase_indexes = (
        build_phrase_index(items.passages, width, mask)
        for width, mask in masks_by_width.items()
    )
    vectors = sum(
        space.term_vectors[terms % len(space.term_vectors)]
        for terms in items.passages.T
    )
    return LatentIndex(
        space,
        items,
        _l2_normalize(vectors),
        [index for index in phrase_indexes if len(index.keys)],
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    answer = (
        col("answer").cast("string")
        if "answer" in benchmark.columns
        else lit(None).cast("string")
    )
    last_sentence = regexp_extract(
        sanitized_text(), r"(?s)^.*[.?!:]\s+(\S+\s+\S+\s+\S.*)$", 1
    )
    return benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        concat_ws(" ", sanitized_text(), answer).alias("text"),
        coalesce(answer, last_sentence).alias("answer"),
    ).distinct()


def _find_matches(
    texts: DataFrame,
    items: DataFrame,
    space: LatentSpace,
    settings: DecontaminationSettings,
) -> DataFrame:
    num_blocks = math.ceil(
        items.agg(F.sum(octet_length("text") + 16)).first()[0] / settings.block_bytes
    )
    if num_blocks == 1:
        index = build_index(pa.concat_batches(items.toArrow().to_batches()), space)
        return texts.mapInArrow(
            partial(_search_unsharded, index, settings), _MATCHES_SCHEMA
        )
    num_shards = max(
        math.ceil(space.corpus_passages / PASSAGES_PER_SHARD),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    items_by_block = items.groupBy(pmod(xxhash64(*items.columns), lit(num_blocks)))
    replicated_blocks = items_by_block.agg(
        collect_list(struct(*items.columns)).alias("items")
    ).select("items", explode(sequence(lit(0), lit(num_shards - 1))).alias("shard"))
    # Salt with the input partition id so that identical rows can spread across shards.
    sharded_texts = texts.withColumn(
        "shard", pmod(F.hash("row_key", spark_partition_id()), lit(num_shards))
    )
    combined = sharded_texts.unionByName(
        replicated_blocks, allowMissingColumns=True
    ).repartition(num_shards, "shard")
    documents_first = combined.sortWithinPartitions("shard", col("items").isNotNull())
    return documents_first.mapInArrow(
        partial(_search_shards, space, settings), _MATCHES_SCHEMA
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    )


def _extract_vocabulary_slots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(
            {"slot": hashes_to_slots(tokenize_for_search(block["text"]).hashes())}
        )
        for block in _iter_blocks(batches)
    )


def _pack_passages(
    vocabulary: Vocabulary, of_items: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Serialize the sorted term ids of each item or document passage, using the smallest dtype that fits."""
    for block in _iter_blocks(batches):
        terms = (
            split_benchmark_items(block, vocabulary).passages
            if of_items
            else split_into_passages(block["text"], vocabulary).terms()
        )
        terms = np.sort(terms, axis=1).astype(np.min_scalar_type(vocabulary.size))
        if rows := [
            terms[start : start + PASSAGES_PER_ROW]
            for start in range(0, len(terms), PASSAGES_PER_ROW)
        ]:
            packed = [row.tobytes() for row in rows]
            yield pa.record_batch(
                {
                    "item": [of_items] * len(rows),
                    "passages": list(map(len, rows)),
                    "terms": packed,
                }
            )


def _unpack_passages(
    vocabulary: Vocabulary, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    for start in range(0, len(batch), ROWS_PER_PART):
        packed = b"".join(batch["terms"].slice(start, ROWS_PER_PART).to_pylist())
        yield np.frombuffer(packed, np.min_scalar_type(vocabulary.size)).reshape(
            -1, PASSAGE_WORDS
        ).astype(np.int32)


def _count_passage_frequencies(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the passages in a partition that contain each term. The ``OOV_TERM`` entry holds the total passage count."""
    passage_freqs = np.zeros(vocabulary.size, np.int64)
    for terms in (
        chunk for batch in batches for chunk in _unpack_passages(vocabulary, batch)
    ):
        passage_freqs += np.bincount(
            terms[np.diff(terms, axis=1, prepend=np.int32(OOV_TERM)) > 0],
            minlength=len(passage_freqs),
        )
        passage_freqs[OOV_TERM] += len(terms)
    yield pa.record_batch(
        {
            "term": np.flatnonzero(passage_freqs),
            "passages": passage_freqs[passage_freqs > 0],
        }
    )


def _compute_idf(passage_freqs: np.ndarray, passages: float) -> np.ndarray:
    idf = np.log1p((passages + 1) / (passage_freqs + 1)).astype(np.float32)
    idf[OOV_TERM] = 0
    return idf


def _build_tfidf_rows(
    terms: np.ndarray, idf: np.ndarray, length: float
) -> pa.RecordBatch:
    """Return each passage's sparse TF-IDF vector as distinct ``terms`` and ``weights``, scaled to L2 norm ``length``."""
    terms = np.sort(terms, axis=1)
    run_starts = np.flatnonzero(np.diff(terms, axis=1, prepend=np.int32(-1)) != 0)
    term_ids = terms.take(run_starts)
    term_freqs = np.diff(run_starts, append=terms.size).astype(np.float32)
    in_vocab = np.flatnonzero(term_ids != OOV_TERM)
    term_ids = term_ids.take(in_vocab)
    row_idx = run_starts.take(in_vocab) // PASSAGE_WORDS
    weights = idf.take(term_ids) * term_freqs.take(in_vocab)
    weights *= (
        (length / np.sqrt(np.bincount(row_idx, weights**2, len(terms))).clip(1e-9))
        .astype(np.float32)
        .take(row_idx)
    )
    to_list_array = partial(
        pa.ListArray.from_arrays,
        lengths_to_offsets(np.bincount(row_idx, minlength=len(terms))),
    )
    return pa.record_batch(
        {"terms": to_list_array(term_ids), "weights": to_list_array(weights)}
    )


def _search_unsharded(
    index: LatentIndex,
    settings: DecontaminationSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    for rows in _iter_blocks(batches):
        yield from _search_passages(
            index,
            settings,
            rows,
            split_into_passages(rows["text"], index.space.vocabulary),
        )


def _search_shards(
    space: LatentSpace,
    settings: DecontaminationSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    """Search each shard against every item block. A shard's documents arrive first and are split into passages once."""
    current_shard, buffered_docs = None, []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_block = batch["items"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(shards) | np.diff(is_block)) + 1, len(batch)]
        ):
            if shards[start] != current_shard:
                current_shard, buffered_docs = shards[start], []
            if not is_block[start]:
                for rows in _iter_blocks([batch[start:end]]):
                    # take() copies the key columns so that the text buffers can be freed.
                    keys = rows.select(["doc_id", "row_key"]).take(np.arange(len(rows)))
                    buffered_docs.append(
                        (keys, split_into_passages(rows["text"], space.vocabulary))
                    )
            elif buffered_docs:
                for block in batch["items"][start:end]:
                    index = build_index(
                        pa.RecordBatch.from_struct_array(block.values), space
                    )
                    for rows, passages in buffered_docs:
                        yield from _search_passages(index, settings, rows, passages)


def _search_passages(
    index: LatentIndex,
    settings: DecontaminationSettings,
    rows: pa.RecordBatch,
    passages: Passages,
) -> Iterator:
    if not (num_queries := len(index.vectors)):
        return
    for offset in range(
        0, len(passages.text), chunk_size := max(2**19 // num_queries, 256)
    ):
        chunk = slice(offset, offset + chunk_size)
        cosines = (
            _l2_normalize(passages.vectors(index.space.term_vectors, chunk))
            @ index.vectors.T
        )
        is_candidate = cosines >= settings.min_cosine
        for phrase_index in index.phrases:
            is_candidate |= phrase_index.shared_with(passages.terms(chunk))
        candidates = np.flatnonzero(is_candidate)
        for start in range(0, len(candidates), 4096):
            passage_idx, query_idx = np.divmod(
                candidates[start : start + 4096], num_queries
            )
            yield _verify_candidates(
                rows,
                passages,
                offset + passage_idx,
                query_idx,
                cosines[passage_idx, query_idx],
                index,
                settings,
            )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-9)[:, None]
    )


def _verify_candidates(
    rows: pa.RecordBatch,
    passages: Passages,
    passage_idx: np.ndarray,
    query_idx: np.ndarray,
    cosine: np.ndarray,
    index: LatentIndex,
    settings: DecontaminationSettings,
) -> pa.RecordBatch:
    """Return the candidate pairs of corpus passage and benchmark query that pass the exact checks."""
    items = index.items
    context = passages.surroundings(passage_idx)
    query_terms = items.passages[query_idx]
    is_question = items.is_question[query_idx]
    item_idx = items.owner[query_idx]

    def compute_overlap(weights: np.ndarray, mask: np.ndarray) -> np.ndarray:
        lcs_weights = common_subsequence_weights(
            query_terms[mask], weights[mask], context[mask]
        )
        return np.round(lcs_weights / weights[mask].sum(axis=1, dtype=float), 4)

    # Terms absent from the context cannot be in a common subsequence, so this upper bound prunes most candidates early.
    idf = index.space.idf[query_terms]
    overlap = np.zeros(len(passage_idx))
    in_context = (query_terms[:, :, None] == context[:, None, :]).any(axis=2) & (
        query_terms != OOV_TERM
    )
    is_excerpt = in_context.sum(axis=1) >= QUESTION_MATCH_WORDS
    is_excerpt[is_excerpt] = (
        longest_common_substring_lengths(query_terms[is_excerpt], context[is_excerpt])
        >= QUESTION_MATCH_WORDS
    )
    overlap_bound = (idf * in_context).sum(axis=1) / idf.sum(axis=1)
    passes_prefilter = is_excerpt | (
        overlap_bound + 1e-4
        >= min(settings.min_overlap, settings.min_overlap_with_answer)
    )
    overlap[passes_prefilter] = compute_overlap(idf, passes_prefilter)
    has_answer = is_excerpt | (overlap >= settings.min_overlap_with_answer)
    for i in np.flatnonzero(has_answer):
        has_answer[i] = passages.holds(
            items.answers[item_idx[i]],
            passage_idx[i],
            within=items.lengths[item_idx[i]],
        )
    is_leak = is_excerpt | (overlap >= settings.min_overlap)
    if (
        is_borderline := has_answer
        & ~is_leak
        & (is_question.sum(axis=1) >= QUESTION_WORDS)
    ).any():
        is_leak[is_borderline] = (
            compute_overlap(idf * is_question, is_borderline)
            >= settings.min_overlap_with_answer
        )
    if (is_short := is_leak & (items.lengths[item_idx] <= WHOLE_ITEM_WORDS)).any():
        hashes = passages.surroundings(passage_idx[is_short], as_hashes=True)
        is_leak[is_short] = (
            longest_common_substring_lengths(
                items.first_words[item_idx[is_short]], hashes
            )
            == items.lengths[item_idx[is_short]]
        )
    columns = {
        **{
            name: rows[name].take(passages.text[passage_idx])
            for name in ("doc_id", "row_key")
        },
        "item_id": items.ids.take(item_idx),
        "first_word": passages.first_word[passage_idx],
        "cosine": cosine.astype(float),
        "overlap": overlap,
        "answered": has_answer,
    }
    return pa.record_batch(columns).filter(is_leak)
