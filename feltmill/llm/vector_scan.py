"""Shared utilities for both vector searches: scan a stored index with blocks of queries.

The index is never shuffled. Queries are broadcast in bounded blocks, each task keeps the top-k rows
per query from its index partition, and only those candidates are shuffled for the final ranking.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feltmill.functions.sql import add_columns
from feltmill.llm.arrays import as_matrix
from feltmill.llm.identity import deduplicate_by_id
from feltmill.operators.firsts import top_n_per_key
from feltmill.sources.scratch import materialize, materialize_with_count, scratch_folder
from feltmill.sources.sinks import write_table

# Maximum number of vector components plus results per query block (tens of megabytes).
MAX_BLOCK_VALUES = 1 << 22

# Approximate number of index vector components that a task processes at a time.
PART_COMPONENTS = 1 << 20


def filter_valid_vectors(
    rows: DataFrame, id_column: str, vector: str, element_type: str = "double"
) -> DataFrame:
    """Return (id, vector) for rows with a non-null id and all-finite components, keeping the smallest per id."""
    vectors = rows.select(
        col(id_column).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    finite_vectors = vectors.filter(
        "forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return deduplicate_by_id(
        finite_vectors.selectExpr(
            "id", f"CAST(vector AS array<{element_type}>) AS vector"
        ),
        "id",
    )


def get_max_dimension(vectors: DataFrame) -> int:
    """Return the maximum vector length, with a minimum of 1."""
    return vectors.selectExpr("max(size(vector))").first()[0] or 1


class TopK:
    """Tracks the ``k`` highest scores for one query, breaking ties by smaller id."""

    def __init__(self, query_id: int, k: int, score_type: np.dtype) -> None:
        self.query_id, self.k = query_id, k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, score_type)

    @property
    def bar(self) -> float:
        """The minimum score a candidate needs to enter the top k."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k, excluding self-matches. Each id must be offered at most once."""
        candidates = np.flatnonzero((scores >= self.bar) & (ids != self.query_id))
        if len(candidates) > self.k:
            candidates = candidates[
                scores[candidates] >= np.partition(scores[candidates], -self.k)[-self.k]
            ]
        if len(candidates):
            ids = np.concatenate([self.ids, ids[candidates]])
            scores = np.concatenate([self.scores, scores[candidates]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


SearchFunction = Callable[[pa.RecordBatch, np.ndarray, list[TopK]], None]


def scan_index(
    index: DataFrame,
    queries: DataFrame,
    width: int,
    k: int,
    search: SearchFunction,
    batch_size: int,
) -> DataFrame:
    """Return each query's top ``k`` as (query_id, rank, vec_id, score), using :meth:`QueryBlock.best_in`."""
    return search_query_blocks(
        queries, width, k, lambda block: block.best_in(index, search, batch_size)
    )


class QueryBlock(NamedTuple):
    """A block of query ``ids`` and a broadcast variable holding the ids and their vector matrix."""

    ids: np.ndarray
    shared: Broadcast
    k: int
    score_type: str

    def best_in(
        self, rows: DataFrame, search: SearchFunction, batch_size: int
    ) -> DataFrame:
        """Return the ranked top ``k`` rows per query. Scores use the query vectors' element type.

        ``search`` receives up to ``batch_size`` rows, the query matrix, and one :class:`TopK` per query to update.
        """
        broadcast_queries, k = self.shared, self.k
        candidates = rows.mapInArrow(
            lambda batches: _scan(
                batches, *broadcast_queries.value, k, search, batch_size
            ),
            f"query_id bigint, vec_id bigint, score {self.score_type}",
        )
        return top_n_per_key(
            candidates, ["query_id"], ["score DESC", "vec_id"], k, "rank"
        )


def search_query_blocks(
    queries: DataFrame,
    width: int,
    k: int,
    search_block: Callable[[QueryBlock], DataFrame],
) -> DataFrame:
    """Run ``search_block`` on each query block and union the materialized (query_id, rank, vec_id, score) results."""
    if k < 1:
        raise ValueError("k must be at least 1")
    score_type = queries.schema["vector"].dataType.elementType.simpleString()
    queries, query_count = materialize_with_count(
        queries.selectExpr("id", f"slice(vector, 1, {width}) AS vector")
    )
    results = []
    for block in _blocks(queries, query_count, max(1, MAX_BLOCK_VALUES // (width + k))):
        ids = block["id"].to_numpy()
        matrix = as_matrix(block["vector"].combine_chunks(), width)
        broadcast_queries = queries.sparkSession.sparkContext.broadcast((ids, matrix))
        results.append(
            materialize(search_block(QueryBlock(ids, broadcast_queries, k, score_type)))
        )
        broadcast_queries.destroy()
    return reduce(DataFrame.union, results).select(
        "query_id", "rank", "vec_id", "score"
    )


def _blocks(
    queries: DataFrame, size: int, max_rows: int, seed: int = 0
) -> Iterator[pa.Table]:
    """Yield blocks of at most ``max_rows`` queries. Blocks are written once and counted before being collected."""
    if size <= max_rows:
        yield queries.toArrow()
        return
    bucketed = add_columns(
        queries, block=f"pmod(xxhash64({seed}, id), {math.ceil(1.1 * size / max_rows)})"
    )
    staged = write_table(
        bucketed.repartition("block"),
        scratch_folder(queries.sparkSession, "queries"),
        ["block"],
    )
    for block_id, count in staged.groupBy("block").count().collect():
        yield from _blocks(
            staged.filter(f"block = {block_id}").drop("block"),
            count,
            max_rows,
            seed + 1,
        )


def _scan(
    batches: Iterator[pa.RecordBatch],
    ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    search: SearchFunction,
    batch_size: int,
) -> Iterator[pa.RecordBatch]:
    top_k_per_query = [TopK(query_id, k, queries.dtype) for query_id in ids]
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            search(batch.slice(start, batch_size), queries, top_k_per_query)
    if top_k_per_query:
        yield pa.record_batch(
            {
                "query_id": np.repeat(
                    ids, [len(top_k.ids) for top_k in top_k_per_query]
                ),
                "vec_id": np.concatenate([top_k.ids for top_k in top_k_per_query]),
                "score": np.concatenate([top_k.scores for top_k in top_k_per_query]),
            }
        )
