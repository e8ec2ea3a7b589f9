"""Byte-level BPE tokenization for batches of texts."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from cohortlens.llm.words import to_byte_buffer, from_bytes, lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The pre-tokenization regex that splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken takes quadratic time on long words and overflows its stack on long runs of whitespace.
SHORT_WORD_BYTES = 1000

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")


@dataclass(frozen=True)
class ByteLevelBpe:
    """A BPE vocabulary that is serialised with each task, so executors do not need the tokenizer file.

    Token ids match those that the ``tokenizers`` library produces from the JSON ``definition`` without adding special
    tokens. Each distinct word in a batch is encoded once: long words by that library, and short words by ``tiktoken``,
    which is about ten times faster.
    """

    definition: str
    ranks: dict[bytes, int]
    special: dict[str, int]

    def encoder(
        self, end_id: int
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function mapping texts to flat token ids, with ``end_id`` after each text, and per-text counts."""
        # Imported lazily so that only sequence packing requires these dependencies.
        import tiktoken
        import tokenizers

        fast_encoder = tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )
        get_fallback_tokenizer = cache(
            lambda: tokenizers.Tokenizer.from_str(self.definition)
        )
        encoders = _WordEncoders(
            short=lambda words: fast_encoder.encode(words, allowed_special="all"),
            long=lambda word: get_fallback_tokenizer()
            .encode_batch_fast([word], add_special_tokens=False)[0]
            .ids,
            token_bytes=np.zeros(fast_encoder.n_vocab, np.int64),
        )
        vocab = self.ranks | {
            token.encode(): token_id for token, token_id in self.special.items()
        }
        encoders.token_bytes[list(vocab.values())] = list(map(len, vocab))
        return lambda texts: _encode_texts(texts, encoders, end_id)


@dataclass(frozen=True)
class _WordEncoders:
    short: Callable[[str], list[int]]
    long: Callable[[str], list[int]]
    token_bytes: np.ndarray


def load_tokenizer(file: str | None = None) -> ByteLevelBpe:
    """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    path = (
        Path(file)
        if file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    config = json.loads(definition := path.read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model.get("merges", [])
    ]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_supported
        or config["normalizer"]
        or not merge_ids
        or merge_ids != sorted(merge_ids)
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE whose ids follow the order of its merges."
        )
    # The file stores printable bytes as themselves and maps the other bytes to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + index): byte
        for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return ByteLevelBpe(definition, ranks, special_tokens)


def _encode_texts(
    texts: pa.Array, encoders: _WordEncoders, end_id: int
) -> tuple[np.ndarray, ...]:
    data, offsets = to_byte_buffer(texts)
    # It is safe to split before a space that is followed by non-whitespace, because no token crosses that boundary.
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = (
        is_boundary[offsets]
    ) = True
    word_offsets = np.flatnonzero(is_boundary)
    words = from_bytes(data, word_offsets, pa.large_string()).dictionary_encode()
    tokens = _encode_words(words.dictionary, encoders).take(words.indices)
    bounds = tokens.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
    return (
        np.insert(tokens.values.to_numpy(), bounds[1:], end_id).astype(
            "<u4", copy=False
        ),
        np.diff(bounds) + 1,
    )


def _encode_words(words: pa.Array, encoders: _WordEncoders) -> pa.LargeListArray:
    """Return each word's token ids. Short words whose leading space is a token boundary are batched, then split."""
    data, offsets = to_byte_buffer(words)
    first_bytes = data[offsets[:-1]]
    second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    short_mask = np.diff(offsets) <= SHORT_WORD_BYTES
    batch_mask = (
        short_mask
        & (first_bytes == ord(" "))
        & ~np.isin(second_bytes, _WHITESPACE_LEAD_BYTES)
    )
    batch_data, batch_offsets = to_byte_buffer(words.filter(batch_mask))
    ids = np.array(encoders.short(batch_data.tobytes().decode()), np.uint32)
    batched_ids = pa.LargeListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(encoders.token_bytes[ids]), batch_offsets),
        ids,
    )
    unbatched_words = zip(
        words.filter(~batch_mask).to_pylist(), short_mask[~batch_mask]
    )
    unbatched_ids = [
        encoders.short(word) if is_short else encoders.long(word)
        for word, is_short in unbatched_words
    ]
    original_order = (
        np.where(
            batch_mask, np.cumsum(batch_mask), len(batched_ids) + np.cumsum(~batch_mask)
        )
        - 1
    )
    return pa.concat_arrays(
        [batched_ids, pa.array(unbatched_ids, batched_ids.type)]
    ).take(original_order)
