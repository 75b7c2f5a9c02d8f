"""Convert between Spark's Arrow batches and NumPy arrays with bounded memory usage."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of about this size, because intermediate arrays are many times larger than the input.
CHUNK_BYTES = 2 << 20


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` in order, without splitting a text. Nulls become empty strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end].fill_null("").cast(pa.string())
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and boundary offsets of a string array that has no nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and boundary offsets without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a numeric list array to a matrix, zero-padding or truncating each row to ``width``."""
    lists = pc.list_slice(lists, 0, width)
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


class WordCache:
    """Memoize an expensive vectorized function per distinct word, clearing the cache once it exceeds ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.Array],
        value_type: pa.DataType,
        max_bytes: int,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words, self._values = self._empty = pa.array([], pa.string()), pa.array(
            [], value_type
        )

    def __call__(self, words: pa.StringArray) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = self._empty
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        if len(encoded.dictionary) > num_cached:
            self._words = encoded.dictionary
            self._values = pa.concat_arrays(
                [self._values, self._compute(self._words[num_cached:])]
            )
        return self._values.take(encoded.indices[num_cached:])
