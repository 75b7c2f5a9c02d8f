"""Approximate nearest neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is centred, rotated and quantized to its sign bits. The index stores only this code and two
scalars: a correction factor that gives an unbiased estimate of any inner product, and a bound on that
estimate's error. One index scan finds each query's k-th largest lower bound, and a second finds the rows
whose upper bound reaches it. Only those candidates' vectors are fetched, once for all queries, and rescored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feltmill.functions.sql import named
from feltmill.llm.arrays import as_lists, as_matrix, lengths_to_offsets
from feltmill.llm.vector_scan import (
    PART_COMPONENTS,
    TopK,
    QueryBlock,
    search_query_blocks,
    filter_valid_vectors,
    get_max_dimension,
)
from feltmill.operators.joins import semi_join_ids
from feltmill.sources.scratch import materialize, materialize_with_count

_INDEX_SCHEMA = "id bigint, code array<bigint>, scale double, error double"

# Number of (query, vector) pairs to estimate per batch.
_PAIRS_PER_BATCH = 1 << 20


def nearest_by_one_bit_codes(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector: str = "embedding",
    min_bits: int = 256,
    confidence: float = 1.9,
    seed: int = 0,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the ``k`` largest inner products found for each query.

    Every row is indexed with one bit per dimension, and at least ``min_bits`` in total. The error bound is
    ``confidence`` standard deviations, so at 1.9 even a borderline neighbour is found with probability
    above 97%. Scores are exact, in double precision.

    Ties are broken by the smaller id, and rows with the query's own id are excluded. Rows with a null id are
    skipped, as are vectors that are null, all zero, or contain a null or non-finite component. Ids are
    deduplicated and shorter vectors are zero-padded. Other columns are ignored. The result is empty if
    either input is empty.
    """
    vectors, queries = (
        filter_valid_vectors(df, id_column, vector).filter(
            "exists(vector, x -> x <> 0)"
        )
        for df in (rows, queries)
    )
    width = get_max_dimension(vectors)
    codec = OneBitCodec.around(_mean_vector(vectors, width), min_bits, seed)
    batch_size = max(1, PART_COMPONENTS // (4 * codec.bits))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield codec.encode(batch.slice(start, batch_size))

    codes = materialize(vectors.mapInArrow(encode_batches, _INDEX_SCHEMA))

    def search_block(block: QueryBlock) -> DataFrame:
        candidates, num_candidates = materialize_with_count(
            shortlist(codes, block, codec, confidence, batch_size)
        )
        full_vectors = semi_join_ids(vectors, candidates, "id", num_candidates).join(
            candidates.hint("merge"), "id"
        )
        return block.best_in(
            full_vectors, _rescore_candidates, max(1, PART_COMPONENTS // width)
        )

    return search_query_blocks(queries, width, k, search_block)


def shortlist(
    codes: DataFrame,
    block: QueryBlock,
    codec: "OneBitCodec",
    confidence: float,
    rows: int,
) -> DataFrame:
    """Return each top-k candidate's ``id`` and the indices of its matching ``queries``, using only the codes."""

    def offer_lower_bounds(
        part: pa.RecordBatch, queries: np.ndarray, bests: list[TopK]
    ) -> None:
        ids = part["id"].to_numpy()
        for top_k, lower in zip(
            bests,
            chain.from_iterable(codec.bounds(part, queries, -confidence)),
            strict=True,
        ):
            top_k.offer(ids, lower)

    kth_bounds = block.best_in(codes, offer_lower_bounds, 8 * rows).filter(
        f"rank = {block.k}"
    )
    # The tolerance retains the k-th row itself in case the second scan rounds its bound differently.
    threshold_by_id = dict(
        kth_bounds.selectExpr("query_id", "score - 1e-9 * abs(score)").collect()
    )
    broadcast = block.shared
    thresholds = np.array(
        [threshold_by_id.get(query_id, -np.inf) for query_id in block.ids.tolist()]
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part in (
            batch.slice(start, rows)
            for batch in batches
            for start in range(0, len(batch), rows)
        ):
            is_candidate = np.empty((len(thresholds), len(part)), bool)
            offset = 0
            for upper in codec.bounds(part, broadcast.value[1], confidence):
                query_slice = slice(offset, offset + len(upper))
                offset = offset + len(upper)
                is_candidate[query_slice] = ~(upper < thresholds[query_slice, None])
            counts = is_candidate.sum(axis=0)
            query_indices = pa.ListArray.from_arrays(
                lengths_to_offsets(counts),
                np.nonzero(is_candidate.T)[1].astype(np.int32),
            )
            yield pa.record_batch({"id": part["id"], "queries": query_indices}).filter(
                counts > 0
            )

    return codes.mapInArrow(filter_candidates, "id bigint, queries array<int>")


def _rescore_candidates(
    part: pa.RecordBatch, queries: np.ndarray, bests: list[TopK]
) -> None:
    ids = part["id"].to_numpy()
    vectors = as_matrix(part["vector"], queries.shape[1])
    query_indices = part["queries"].flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(part)), part["queries"].value_lengths())[
        np.argsort(query_indices)
    ]
    offsets = lengths_to_offsets(np.bincount(query_indices, minlength=len(queries)))
    for i in np.flatnonzero(np.diff(offsets)):
        candidates = row_indices[offsets[i] : offsets[i + 1]]
        # cumsum fixes the summation order, so identical vectors get identical scores.
        bests[i].offer(
            ids[candidates], np.cumsum(vectors[candidates] * queries[i], axis=1)[:, -1]
        )


def _mean_vector(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the mean vector, rounded to single precision to mask differences in summation order."""
    means = (
        vectors.selectExpr("posexplode(vector)")
        .groupBy("pos")
        .agg(*named(mean="float(avg(col))"))
        .toArrow()
    )
    centre = np.zeros(width)
    centre[means["pos"].to_numpy()] = np.nan_to_num(
        means["mean"].to_numpy(), posinf=0, neginf=0
    )
    return centre


@dataclass(frozen=True)
class OneBitCodec:
    """One-bit quantizer defined by a centre and a rotation into one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> "OneBitCodec":
        """Create a codec with a uniformly random rotation and a code length rounded up to a multiple of 64 bits."""
        bits = 64 * -(-max(min_bits, len(centre)) // 64)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centre)))
        )
        return cls(centre, (q * np.sign(np.diag(r))).T)

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.rotation.shape[1]

    def encode(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return each row's ``id``, bit-packed ``code``, ``scale`` factor and standard ``error`` for a unit query."""
        rotated = (
            as_matrix(rows["vector"], len(self.centre)) - self.centre
        ) @ self.rotation
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms, l1_norms, out=np.zeros(len(rows)), where=l1_norms > 0
        )
        error = np.sqrt(
            np.maximum(scale**2 * self.bits - squared_norms, 0) / (self.bits - 1)
        )
        code = as_lists(np.packbits(rotated > 0, axis=1).view(np.int64))
        return pa.record_batch(
            {"id": rows["id"], "code": code, "scale": scale, "error": error}
        )

    def bounds(
        self, part: pa.RecordBatch, queries: np.ndarray, errors: float
    ) -> Iterator[np.ndarray]:
        """Yield each query batch's estimated inner products with the encoded rows, plus ``errors`` standard errors."""
        packed = as_matrix(part["code"], self.bits // 64).view(np.uint8)
        signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        scale = part["scale"].to_numpy()
        margin = errors * part["error"].to_numpy()
        batch_size = max(1, _PAIRS_PER_BATCH // max(len(part), self.bits))
        for start in range(0, len(queries), batch_size):
            query_batch = queries[start : start + batch_size]
            norms = np.linalg.norm(query_batch, axis=1, keepdims=True)
            products = (query_batch / norms @ self.rotation).astype(
                np.float32
            ) @ signs.T
            yield (products * scale + margin) * norms + (query_batch @ self.centre)[
                :, None
            ]
