"""Tests that packed sequences contain exactly the token IDs produced by the ``tokenizers`` library."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import queries
from cohortlens.llm.corpus import read_corpus_table
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.tokenizer import DEFAULT_TOKENIZER_FILE, load_tokenizer
from tests.llm.support import make_corpus_df
from tests.support import read_records, rows

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0 　'.,1é—日\N{GRINNING FACE}",
    "  ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder(end_id=0)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, plain_ids, texts):
    ids, lengths = encode(pa.array(texts, pa.string()))
    expected = [plain_ids(text) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_splits_documents_by_binary_decomposition_of_length(
    spark, corpus_dir, plain_ids
):
    expected = []
    for document in read_records(corpus_dir, "documents"):
        ids = np.array(plain_ids(document["text"]), "<u4")
        start = 0
        while start < len(ids):
            length = min(1024, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (
                    document["doc_id"],
                    start,
                    length,
                    zlib.crc32(ids[start : start + length]),
                    len(ids),
                    0,
                )
            )
            start += length
    packed_df = queries.packed_sequences(spark, str(corpus_dir))
    assert rows(packed_df.drop("sequence_id", "batch_id")) == sorted(expected)
    assert rows(packed_df, "sequence_id") == [
        (sequence_id,) for sequence_id in range(len(expected))
    ]


def test_packs_very_long_whitespace_and_single_letter_runs(spark, plain_ids, tmp_path):
    texts = [
        "a" + "\n" * 2_000_000 + "b",
        "so a" + " " * 2_000_000 + "b c",
        "an " + "x" * 300_000 + " end",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, read_corpus_table(spark, str(tmp_path)), str(tmp_path)
    )
    sequences = rows(packed_df, "doc_id", "start", "ids")
    for i, text in enumerate(texts):
        token_bytes = b"".join(ids for doc_id, _, ids in sequences if doc_id == i)
        assert np.array_equal(np.frombuffer(token_bytes, "<u4"), plain_ids(text))
    checksums = rows(
        queries.packed_sequences(spark, str(tmp_path)), "doc_id", "start", "ids_crc32"
    )
    assert checksums == [
        (doc_id, start, zlib.crc32(ids)) for doc_id, start, ids in sequences
    ]


def test_buckets_and_batches_are_independent_of_partitioning(
    spark, scattered, tokenizer, sample_documents
):
    texts = [document["text"] for document in sample_documents[:80]]
    input_dfs = make_corpus_df(spark, texts), make_corpus_df(scattered, texts)
    packed_rows, repartitioned_rows = (
        rows(pack_documents(docs_df, tokenizer, 64, 256, seed=0))
        for docs_df in input_dfs
    )
    assert packed_rows == repartitioned_rows
    lengths_by_batch = defaultdict(list)
    for _, batch_id, _, _, length, *_ in packed_rows:
        lengths_by_batch[batch_id].append(length)
    assert list(lengths_by_batch) == list(range(len(lengths_by_batch)))
    for batch_index, lengths in lengths_by_batch.items():
        next_length = lengths_by_batch.get(batch_index + 1, [0])[0]
        assert len(set(lengths)) == 1 and next_length <= lengths[0]
        assert sum(lengths) == 256 or (sum(lengths) < 256 and next_length < lengths[0])


def test_rejects_invalid_settings(spark, tokenizer):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_corpus_df(spark, []), tokenizer, max_length=1000)
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
