"""Corpus fixtures shared by the tests in this package."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import read_records

# Synthetic texts that expose differences in tokenization, counting and case handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "a b c d",
    "É é İ \N{KELVIN SIGN} no\N{NO-BREAK SPACE}break next\x85line \N{GRINNING FACE} \x00nul",
    "CC-BY cc_by, Cc\nbY écc by general public licensé GENERAL  PUBLIC\tLICENSE; all rights reserved cc by",
    "same line\nsame line\r\n \n \nsame line\n- item...\n• item…",
    " ".join(["go"] * 9),
    " ".join(["go"] * 8),
    "the a b c d e f g h x a b c d e f g h y and so on to the very end of it # <> | 12 34",
    "the quick brown fox jumps over the lazy dog and " * 300,
]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Write ``EDGE_CASE_TEXTS`` as a corpus and return its directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    documents = pa.table(
        {"doc_id": range(len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS}
    )
    pq.write_table(documents, output_dir / "documents.parquet")
    return output_dir


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def corpus_dir(request) -> Path:
    """Parametrize a test over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    """Return the sample corpus documents sorted by ``doc_id``, which is sequential from 0."""
    return sorted(
        read_records(sample_dir, "documents"), key=lambda document: document["doc_id"]
    )
