"""Exact top-k search over integer vectors by block-max pruning (Mallia, Suel and Tonellotto, 2024).

The index splits rows into blocks of adjacent ids. Each block stores a forward index (its vectors)
and the maximum of each term. Each component maps to two terms, its value and its negation, so query
weights are non-negative and their dot product with the maxima is an upper bound on the block's scores.
Blocks are scored in descending order of upper bound until the bound falls below the k-th best score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feltmill.llm.arrays import as_lists, as_matrix
from feltmill.llm.vector_scan import (
    PART_COMPONENTS,
    TopK,
    scan_index,
    filter_valid_vectors,
    get_max_dimension,
)
from feltmill.sources.scratch import materialize

# Dtypes from fastest to slowest, each with the magnitude below which integer sums and products are exact.
_EXACT_TYPES = (
    (np.float32, 2**24),
    (np.float64, 2**52),
    (np.int64, 2**62),
    (object, np.inf),
)
_INT64_MAX = np.iinfo(np.int64).max


def quantize(
    df: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (id, vector) with each component x quantized to floor(scale * x), dropping non-finite vectors."""
    vectors = filter_valid_vectors(df, id_column, vector_column)
    return vectors.selectExpr(
        "id", f"transform(vector, x -> floor({float(scale)!r}D * x)) AS vector"
    )


def top_k_by_block_max(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "id",
    vector_column: str = "vector",
    block_rows: int = 16,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` rows by inner product.

    Both inputs must contain integer vectors. Ties are broken by the smaller id, and a row with the
    query's own id is excluded. Rows with a null id, vector or component are dropped, ids are deduplicated,
    and shorter vectors are zero-padded. Scores are clamped to the 64-bit integer range.
    Other columns are ignored. The result is empty if either input is empty.

    Blocks are built in id order within each partition, so pruning is more effective when adjacent ids
    have similar vectors.
    """
    vectors, queries = (
        filter_valid_vectors(table, id_column, vector_column, "bigint")
        for table in (df, queries)
    )
    dim = get_max_dimension(vectors)
    blocks_per_batch = max(1, PART_COMPONENTS // (dim * block_rows))

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), blocks_per_batch * block_rows):
                yield _blocks(
                    batch.slice(start, blocks_per_batch * block_rows), dim, block_rows
                )

    index_schema = "ids array<bigint>, forward array<bigint>, maxima array<bigint>"
    index = materialize(
        vectors.sortWithinPartitions("id").mapInArrow(build_index, index_schema)
    )
    return scan_index(index, queries, dim, k, search_blocks, blocks_per_batch)


def _blocks(batch: pa.RecordBatch, dim: int, block_rows: int) -> pa.RecordBatch:
    vectors = np.maximum(as_matrix(batch["vector"], dim), -_INT64_MAX)
    offsets = np.append(np.arange(0, len(batch), block_rows), len(batch))
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays(offsets, batch["id"]),
            "forward": pa.ListArray.from_arrays(offsets * dim, vectors.ravel()),
            "maxima": as_lists(
                np.maximum.reduceat(np.hstack([vectors, -vectors]), offsets[:-1])
            ),
        }
    )


def search_blocks(
    blocks: pa.RecordBatch, queries: np.ndarray, bests: list[TopK]
) -> None:
    """Update each query's top-k results, pruning blocks whose upper bound is below its score threshold."""
    queries, dim = np.maximum(queries, -_INT64_MAX), queries.shape[1]
    block_sizes = blocks["ids"].value_lengths().to_numpy()
    max_block_size = int(block_sizes.max())
    ids = as_matrix(blocks["ids"], max_block_size)
    valid_mask = np.arange(max_block_size) < block_sizes[:, None]
    maxima = as_matrix(blocks["maxima"], 2 * dim)

    max_magnitude = float(maxima.max()) * np.abs(queries).sum(axis=1, dtype=float).max(
        initial=0
    )
    exact_dtype = next(dtype for dtype, limit in _EXACT_TYPES if max_magnitude < limit)
    forward_index = as_matrix(blocks["forward"], max_block_size * dim).astype(
        exact_dtype
    )
    maxima = maxima.astype(exact_dtype)

    for query, top_k in zip(queries.astype(exact_dtype), bests, strict=True):
        upper_bounds = _as_scores(
            maxima @ np.maximum(np.concatenate([query, -query]), 0)
        )
        pending = np.argsort(-upper_bounds)
        # Double the batch size each iteration so that even a poorly pruned query needs few NumPy calls.
        batch_size = top_k.k
        while len(
            candidates := pending[:batch_size][
                upper_bounds[pending[:batch_size]] >= top_k.bar
            ]
        ):
            scores = _as_scores(forward_index[candidates].reshape(-1, dim) @ query)
            is_valid = valid_mask[candidates].ravel()
            top_k.offer(ids[candidates].ravel()[is_valid], scores[is_valid])
            pending = pending[batch_size:]
            batch_size = 2 * batch_size


def _as_scores(values: np.ndarray) -> np.ndarray:
    return (
        values.clip(-_INT64_MAX, _INT64_MAX) if values.dtype == object else values
    ).astype(np.int64)
