"""Document fingerprints built from the phrase hashes of a locally consistent parse.

An edit changes the hashes of only a few nearby phrases at each level, however far it shifts the remaining
text. The fraction of hashes two texts share therefore tracks how much of their content overlaps. A
fingerprint is the full-text hash followed by a MinHash sketch: the minimum phrase hash in each bin.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, lower, sha2

from feltmill.llm.arrays import lengths_to_offsets, iter_chunks, utf8_bytes
from feltmill.llm.identity import deduplicate_by_id
from feltmill.llm.phrases import parse, parse_in_windows
from feltmill.llm.successors import with_next

# Eight bytes for the full-text hash and two per bin. The similarity estimate has a standard error below 0.05.
BINS, _NAME_BYTES = 128, 8
FINGERPRINT_BYTES = _NAME_BYTES + 2 * BINS

# Shorter phrases are syllables and short words, which any two texts in the same language share.
MIN_PHRASE_BYTES = 8

_PHRASE_FIELDS = {
    "level": pa.int32(),
    "start": pa.int32(),
    "length": pa.int32(),
    "name": pa.int64(),
}

# Parsing uses about 50x the input size in memory, so chunks are smaller than the default.
_PORTION_BYTES = 256 << 10

_EMPTY_HASH = np.iinfo(np.uint64).max


def fingerprint(text: str, min_phrase_bytes: int = MIN_PHRASE_BYTES) -> Column:
    """Compute a fingerprint of :data:`FINGERPRINT_BYTES` bytes over each full text, regardless of length.

    The fingerprint depends only on the text, so equal texts have equal fingerprints. A null text is treated
    as empty and yields all zeros. Apart from the text itself, memory usage does not grow with text length.
    """

    @arrow_udf("binary")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [
                compute_fingerprint_matrix(chunk, min_phrase_bytes)
                for chunk in iter_chunks(texts, _PORTION_BYTES)
            ]
        )
        fixed_width = pa.Array.from_buffers(
            pa.binary(FINGERPRINT_BYTES), len(matrix), [None, pa.py_buffer(matrix)]
        )
        return fixed_width.cast(pa.binary())

    return fingerprint_udf(text)


def fingerprint_similarity(first: str, second: str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The estimate is the fraction of matching bins among those that are non-empty in either fingerprint.
    Returns null if either fingerprint is null. Two empty texts have a similarity of 1.
    """

    @arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        left_bins, right_bins = _bins(left), _bins(right)
        num_nonempty = np.count_nonzero(left_bins | right_bins, axis=1)
        is_null = np.logical_or(left.is_null(), right.is_null())
        return pa.array(
            1
            - np.count_nonzero(left_bins != right_bins, axis=1)
            / np.maximum(num_nonempty, 1),
            mask=is_null,
        )

    return similarity_udf(first, second)


def hashed_phrases(text: str, min_phrase_bytes: int = MIN_PHRASE_BYTES) -> Column:
    """Return the (level, start, length, name) of the phrases a fingerprint samples from, sorted by level and start.

    Offsets are zero-based, and offsets and lengths are in UTF-8 bytes. ``name`` is the phrase hash; group by
    it to find passages shared between texts at any offset. The last phrase is the full text. A null or empty
    text has no phrases.
    """

    @arrow_udf("array<struct<level: int, start: int, length: int, name: bigint>>")
    def phrases_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _phrase_lists(chunk, min_phrase_bytes)
                for chunk in iter_chunks(texts, _PORTION_BYTES)
            ]
        )

    return phrases_udf(text)


def fingerprint_with_next(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``fingerprint`` and a ``next`` struct with the next document's text and fingerprint.

    The last document wraps around to the first, so a single document is its own successor. A null text is
    treated as empty, rows with a null id are dropped, and duplicate ids keep the minimum text. Other columns
    are ignored, and empty input produces no rows.
    """
    texts = docs.select(
        col(doc_id).cast("bigint").alias("doc_id"),
        coalesce(text, lit("")).alias("text"),
    )
    fingerprinted = deduplicate_by_id(texts, "doc_id").withColumn(
        "fingerprint", fingerprint("text")
    )
    return with_next(fingerprinted, "doc_id", ["text", "fingerprint"])


def compare_edits(docs: DataFrame, edited_text: str) -> DataFrame:
    """Compare each document from :func:`fingerprint_with_next` with its ``edited_text`` (null is treated as empty).

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints in hex, their similarity as
    ``near_edited``, and the similarity to the next document as a baseline, ``near_next``.
    """
    return docs.withColumn("edited_fingerprint", fingerprint(edited_text)).select(
        "doc_id",
        length("text").cast("bigint").alias("n_chars"),
        sha2(coalesce(edited_text, lit("")), 256).alias("edited_sha256"),
        *(
            lower(F.hex(name)).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next.fingerprint").alias("near_next"),
    )


def compute_fingerprint_matrix(
    texts: pa.StringArray, min_phrase_bytes: int = MIN_PHRASE_BYTES
) -> np.ndarray:
    """Return a byte matrix with one fingerprint per row. Texts must be non-null. Empty bins are encoded as 0."""
    text_hashes = np.zeros((len(texts), 1), ">u8")
    min_hashes = np.full(len(texts) * BINS, _EMPTY_HASH, np.uint64)
    for level in parse_in_windows(*utf8_bytes(texts), _PORTION_BYTES):
        text_hashes[level.owners[level.is_whole], 0] = level.names[level.is_whole]
        sampled = np.flatnonzero((level.lengths >= min_phrase_bytes) | level.is_whole)
        hashes = level.names[sampled]
        np.minimum.at(
            min_hashes,
            level.owners[sampled] * BINS + (hashes % BINS).view(np.int64),
            hashes // BINS,
        )
    bins = (
        np.where(min_hashes == _EMPTY_HASH, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .reshape(len(texts), BINS)
    )
    return np.hstack([text_hashes.view(np.uint8), bins.view(np.uint8)])


def _bins(fingerprints: pa.Array) -> np.ndarray:
    data, _ = utf8_bytes(
        fingerprints.cast(pa.binary()).fill_null(bytes(FINGERPRINT_BYTES))
    )
    return data.reshape(len(fingerprints), FINGERPRINT_BYTES)[:, _NAME_BYTES:].view(
        np.uint16
    )


def _phrase_lists(texts: pa.StringArray, min_phrase_bytes: int) -> pa.ListArray:
    phrases_by_level = [np.empty((1 + len(_PHRASE_FIELDS), 0), np.int64)]
    for level_number, level in enumerate(parse(*utf8_bytes(texts)), start=1):
        columns = np.broadcast_arrays(
            level.owners,
            level_number,
            level.starts,
            level.lengths,
            level.names.view(np.int64),
        )
        phrases_by_level.append(
            np.stack(columns)[:, (level.lengths >= min_phrase_bytes) | level.is_whole]
        )
    text_indices, *columns = np.hstack(phrases_by_level)
    phrases = pa.record_batch(columns, schema=pa.schema(_PHRASE_FIELDS)).take(
        np.argsort(text_indices, kind="stable")
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        phrases.to_struct_array(),
    )
