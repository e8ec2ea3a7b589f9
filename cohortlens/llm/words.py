"""Texts as arrays inside a task.

Work is done on blocks of a few megabytes of whole texts, which bounds memory by the block or the longest text.
A block's words are numbered, so that whatever depends on a word alone is computed once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cohortlens.llm.columns import sanitized_text

BLOCK_BYTES = 2 * 2**20

# An odd multiplier (2⁶⁴ over the golden ratio) that folds the hashes of consecutive words into one.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: those of text ``t`` are ``vocabulary[ids[offsets[t]:offsets[t + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each entry of the vocabulary, the same in every block."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """The runs between ASCII white space."""
    trimmed = pc.ascii_trim_whitespace(texts)
    # An empty string would split into one empty word, but a null splits into none.
    pieces = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = pieces.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pieces.offsets.to_numpy().astype(np.int64),
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of letters and digits of any script, in lower case."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    blanked = from_bytes(
        data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE),
        offsets,
        pa.large_string(),
    )
    return split_on_whitespace(
        pc.replace_substring_regex(blanked, r"[^\pL\pM\pN\x00-\x7F]+", " ")
    )


def add_boundary_markers(words: pa.Array) -> pa.Array:
    """Each word between two spaces, so that its first and last letters can be told from the others."""
    space, nothing = (pa.scalar(text, words.type) for text in (" ", ""))
    return pc.binary_join_element_wise(space, words, space, nothing)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, one after another, and the offsets of each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The reverse of ``as_bytes``, as large strings or large binaries."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these ``lengths`` start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every run, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Cut non-null ``texts`` into consecutive blocks of about ``block_bytes``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // block_bytes)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, text: Column | None = None
) -> Column:
    """A column of type ``returns`` that ``compute`` fills for one block of texts at a time."""

    def in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[block]) for block in iter_text_blocks(texts)]
        )

    # The results are repeatable. Declaring otherwise keeps the optimizer from computing them again for a filter.
    return arrow_udf(in_blocks, returns).asNondeterministic()(
        sanitized_text() if text is None else text
    )


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """An Arrow struct array of the named ``fields``."""
    return pa.record_batch(fields).to_struct_array()
