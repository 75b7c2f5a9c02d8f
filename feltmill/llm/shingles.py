"""Word n-gram (shingle) sets, represented as 64-bit hashes.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than n words
produces a single shingle containing all of them. A text with no words produces no shingles.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from feltmill.llm.arrays import lengths_to_offsets, iter_chunks

# An odd hash multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Splitting and hashing use about 20x the input size in memory, so chunks are smaller than the default.
_PORTION_BYTES = 512 << 10


def shingles(text_column: str, shingle_size: int, share: float = 1.0) -> Column:
    """Return each text's sorted, distinct shingle hashes that fall in the lowest ``share`` of the hash range."""
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        sampled_hashes = [
            hashes[hashes <= max_hash] for hashes in _shingle_sets(texts, shingle_size)
        ]
        return pa.array(sampled_hashes, pa.list_(pa.int64()))

    return hash_shingles(text_column)


def shingle_summary(text_column: str, shingle_size: int) -> Column:
    """Return the ``size`` and 128-bit ``fingerprint`` of each text's shingle set. Equal sets share a fingerprint."""

    @arrow_udf("size bigint, fingerprint binary")
    def compute_summary(texts: pa.Array) -> pa.Array:
        rows = [
            (len(hashes), xxhash.xxh3_128_digest(hashes))
            for hashes in _shingle_sets(texts, shingle_size)
        ]
        return pa.array(
            rows, pa.struct({"size": pa.int64(), "fingerprint": pa.binary()})
        )

    return compute_summary(text_column)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(texts, _PORTION_BYTES):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(chunk))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        row_indexes = tokens.value_parent_indices().to_numpy()[is_word]
        encoded = tokens.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

        # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
        word_counts = np.bincount(row_indexes, minlength=len(chunk))
        padded = np.zeros(len(row_indexes) + (len(chunk) + 1) * shingle_size, np.uint64)
        padded[np.arange(len(row_indexes)) + row_indexes * shingle_size] = word_hashes[
            encoded.indices.to_numpy()[is_word]
        ]
        hashes = np.zeros(len(padded) - shingle_size, np.uint64)
        for offset in range(shingle_size):
            hashes = (hashes ^ hashes >> 32) * _MULTIPLIER + padded[
                offset : offset + len(hashes)
            ]

        for start, end in pairwise(
            lengths_to_offsets(word_counts + shingle_size).tolist()
        ):
            num_words = end - start - shingle_size
            row_hashes = np.sort(
                hashes[
                    start : start + max(num_words - shingle_size + 1, min(num_words, 1))
                ].view(np.int64)
            )
            yield np.concatenate(
                [row_hashes[:1], row_hashes[1:][row_hashes[1:] != row_hashes[:-1]]]
            )
