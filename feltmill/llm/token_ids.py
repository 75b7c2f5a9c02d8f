"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from feltmill.llm.arrays import (
    WordCache,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    strings_from_offsets,
    utf8_bytes,
)

TOKEN_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Token ids are stored in the binary column as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
_ID_LIST_TYPE = pa.list_(pa.uint32())

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Maximum size of the per-word token id cache. Above this, lookups cost more than re-encoding.
_CACHE_BYTES = 8 << 20

# Uncached words are concatenated in batches of this size to amortize per-call overhead.
_WORDS_PER_CALL = 256

# Longer words fall back to the original tokenizer. So do words containing an added token or a character
# from ranges where Unicode still adds letters, which the two libraries may classify differently.
_MAX_WORD_BYTES = 1024
_RECENT_UNICODE_PATTERN = (
    r"[\x{0870}-\x{089F}\x{0C58}-\x{0C5F}\x{0CDC}-\x{0CDF}\x{1C80}-\x{1C8F}\x{A7C0}-\x{A7FF}"
    r"\x{10000}-\x{1EFFF}\x{20000}-\x{3FFFF}]"
)

# UTF-8 lead bytes of whitespace characters, plus the control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into chunks of ``max_length``; the first may be shorter.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. The result follows :data:`TOKEN_CHUNK_SCHEMA`,
    where ``start`` is the chunk's token offset in its document. Null or empty text yields only ``eos_id``.
    Each row is a separate document, even if its id is null or duplicated. Empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            offset = 0
            for texts in iter_chunks(batch["text"]):
                yield _build_chunk_batch(
                    batch["doc_id"].slice(offset, len(texts)),
                    encoder.encode(texts),
                    max_length,
                    eos_id,
                )
                offset += len(texts)

    columns = col(doc_id).cast("bigint").alias("doc_id"), make_valid_utf8(text).alias(
        "text"
    )
    return docs.select(*columns).mapInArrow(tokenize_partition, TOKEN_CHUNK_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
        ID_TYPE, copy=False
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    chunk_counts = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (
        doc_lengths[doc_index]
        - (chunk_counts[doc_index] - 1 - chunk_index) * max_length
    )
    length = np.minimum(end, max_length)
    byte_offsets = (lengths_to_offsets(length) * ID_TYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_index),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            ),
        }
    )


class Encoder:
    """Produces the same token ids as the original tokenizer, about ten times faster for byte-level BPE.

    Byte-level BPE always starts a new token at a space followed by non-whitespace. Texts are split at
    those boundaries and each distinct word is encoded once, using tiktoken's faster implementation with
    the same merges. Other tokenizer types encode full texts directly.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._loaded = None
        config = json.loads(tokenizer_json)
        ranks = _get_byte_level_ranks(config)
        self._merger = ranks and tiktoken.Encoding(
            "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values(), default=0) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
        ] = False
        self._unusual = "|".join(
            [_RECENT_UNICODE_PATTERN, *map(re.escape, added_tokens)]
        )
        self._word_ids = WordCache(self._encode_words, _ID_LIST_TYPE, _CACHE_BYTES)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._merger:
            return self._by_tokenizer(texts)
        data, offsets = utf8_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._starts_word[data[spaces + 1]]]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids_by_word = self._word_ids(strings_from_offsets(data, boundaries))
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(boundaries, offsets)),
            ids_by_word.values,
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        too_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
        needs_fallback = pc.or_(
            too_long, pc.match_substring_regex(words, self._unusual)
        ).to_numpy(zero_copy_only=False)
        encoded = pa.concat_arrays(
            [
                self._by_merger(words.filter(~needs_fallback)),
                self._by_tokenizer(words.filter(needs_fallback)),
            ]
        )
        return encoded.take(
            np.argsort(np.argsort(needs_fallback, kind="stable"), kind="stable")
        )

    def _by_merger(self, words: pa.StringArray) -> pa.ListArray:
        """Concatenate words at safe token boundaries, encode with tiktoken, then split the ids by byte length."""
        data, offsets = utf8_bytes(words)
        starts = offsets[:-1]
        padded = np.append(data, np.uint8(0))
        can_concat = (
            (data[starts] == ord(" "))
            & self._starts_word[padded[starts + 1]]
            & (np.diff(offsets) > 1)
        )
        can_concat[::_WORDS_PER_CALL] = False
        word_batches = strings_from_offsets(
            data, np.append(starts[~can_concat], len(data))
        ).to_pylist()
        ids = np.concatenate(
            [np.empty(0, np.uint32), *map(self._merger.encode_to_numpy, word_batches)]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _by_tokenizer(self, texts: pa.StringArray) -> pa.ListArray:
        if len(texts) and self._loaded is None:
            self._loaded = tokenizers.Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        encoded = [
            self._loaded.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(encoded, _ID_LIST_TYPE)


def _get_byte_level_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order; otherwise return an empty dict."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or "merges" not in model
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return {}
    # The vocabulary represents printable bytes as themselves and all others as code points from 256 up.
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {
        byte: byte for byte in range(256) if byte not in unprintable
    } | dict(enumerate(unprintable, 256))
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or any(
        vocab[first] >= vocab[second] for first, second in pairwise(merged_tokens)
    ):
        return {}
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
