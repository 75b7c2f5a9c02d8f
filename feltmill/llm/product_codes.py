"""Vector compression using product quantisation with equal-average search (Guan and Kamel, 1992).

Each vector is split into subvectors, each stored as one byte: the index of the nearest centroid in that
subspace's codebook. Two d-dimensional subvectors whose sums differ by g have a squared distance of at least
g^2/d. The search therefore starts at the centroids with the closest sum and expands until this lower bound
exceeds the best distance. All arithmetic uses integers, so results are independent of partitioning.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    col,
    floor,
    forall,
    inline,
    lit,
    struct,
    transform,
)

from feltmill.functions.sql import named
from feltmill.llm.arrays import as_lists, as_matrix, utf8_bytes
from feltmill.llm.vector_scan import PART_COMPONENTS, get_max_dimension
from feltmill.operators.joins import lookup_join
from feltmill.sources import files
from feltmill.sources.scratch import materialize

_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) indexed by (subspace, centroid, component), in units of ``1 / scale``."""

    entries: np.ndarray
    scale: float

    @property
    def sha256(self) -> str:
        """SHA-256 digest of the flattened centroids, formatted as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Assign the subvectors of integer vectors to their nearest centroids, in batches.

        Yields (subvectors, centroid indexes, squared distances), each indexed by subspace, then vector.
        """
        num_subspaces, _, subvector_dim = self.entries.shape
        batch_size = max(1, PART_COMPONENTS // (num_subspaces * subvector_dim))
        for start in range(0, len(vectors), batch_size):
            subvectors = _split_subvectors(
                vectors[start : start + batch_size], num_subspaces, subvector_dim
            )
            diff_bound = sum(
                float(np.abs(values, dtype=float).max())
                for values in (subvectors, self.entries)
            )
            # Fall back to Python integers when a sum of squares could overflow int64.
            dtype = (
                np.int64
                if num_subspaces * (subvector_dim * diff_bound) ** 2 < 2**62
                else object
            )
            subvectors, centroids = subvectors.astype(dtype), self.entries.astype(dtype)
            indexes, distances, _ = zip(
                *map(equal_average_search, subvectors, centroids), strict=True
            )
            yield subvectors, np.stack(indexes), np.stack(distances)


def fit_codebooks(
    rows: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: float = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Train a codebook of ``entries`` centroids (at most 256) for each of ``parts`` equal-sized subspaces.

    Each component x is quantised to floor(scale * x), clamped to int64. Centroids are initialised from the
    vectors with the smallest ids. Each k-means round scans all vectors and sets every centroid to the floored
    mean of its assigned subvectors, leaving unused centroids unchanged. Tasks pre-aggregate their rows, so a
    round shuffles only one set of partial sums per task.

    Null vectors and vectors with null or non-finite components are skipped. The rest, including empty ones,
    are zero-padded to the maximum dimension, rounded up to a multiple of ``parts``. Rows are not deduplicated,
    ties on id are broken by vector, and null ids sort last. The number of centroids is capped at the number
    of vectors, so an empty table gives empty codebooks. Other columns are ignored.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError("a vector needs a part, and a codebook from 1 to 256 entries")
    vectors = rows.filter(_is_finite(vector)).select(
        col(id_column).alias("id"), _quantize_vector(vector, scale).alias("vector")
    )
    seeds = (
        vectors.orderBy(asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = Codebooks(
        _split_subvectors(seeds, parts, -(-get_max_dimension(vectors) // parts)), scale
    )
    for _ in range(rounds if len(seeds) else 0):
        codebooks = _update_codebooks(codebooks, vectors.select("vector"))
    return codebooks


def write_codebooks(spark: SparkSession, books: Codebooks, path: str) -> None:
    """Write codebooks to a new JSON file so that other jobs can decode existing codes or encode new vectors."""
    payload = {
        "scale": books.scale,
        "shape": books.entries.shape,
        "components": books.entries.ravel().tolist(),
    }
    files.write_text(
        spark,
        files.qualify_path(spark, path),
        json.dumps({**payload, "sha256": books.sha256}),
    )


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Read codebooks saved by :func:`write_codebooks`, raising ``ValueError`` on a centroid checksum mismatch."""
    payload = json.loads(files.read_text(spark, path))
    codebooks = Codebooks(
        np.array(payload["components"], np.int64).reshape(payload["shape"]),
        payload["scale"],
    )
    if codebooks.sha256 != payload["sha256"]:
        raise ValueError(f"the codebooks in {path!r} do not match their digest")
    return codebooks


def encode_vectors(
    rows: DataFrame, books: Codebooks, vector: str = "embedding"
) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (total squared distance in quantised units) columns.

    Ties resolve to the lowest centroid index, and errors are clamped to int64. Rows whose vector is null or
    has a null or non-finite component are dropped, as are all rows if the codebooks are empty. Other rows are
    preserved, including duplicates. Vectors are truncated or zero-padded to the codebooks' dimension.
    Existing ``code`` and ``error`` columns are replaced. No shuffle is required.
    """

    @arrow_udf("code binary, error bigint")
    def encode_batch(vectors: pa.Array) -> pa.Array:
        codes, errors = [], []
        for _, indexes, distances in books.assign(vectors):
            codes += map(bytes, indexes.T.astype(np.uint8))
            errors += np.minimum(distances.sum(axis=0), _INT64_MAX).tolist()
        return pa.array(
            zip(codes, errors, strict=True),
            pa.struct({"code": pa.binary(), "error": pa.int64()}),
        )

    valid_rows = rows.filter(_is_finite(vector) & lit(books.entries.size > 0))
    return valid_rows.drop("code", "error").select(
        "*", inline(array(encode_batch(_quantize_vector(vector, books.scale))))
    )


def decode_vector(books: Codebooks, code: str = "code") -> Column:
    """Reconstruct a vector from its code, using the midpoint of each component's quantisation interval.

    Returns null if the code is null or invalid for these codebooks, meaning that its length differs from
    the number of subspaces or it contains an out-of-range centroid index.
    """
    num_subspaces, num_centroids, subvector_dim = books.entries.shape

    @arrow_udf("array<double>")
    def decode_batch(codes: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(codes.cast(pa.binary()).fill_null(b""))
        is_valid = np.diff(offsets) == num_subspaces
        indexes = data[offsets[:-1][is_valid, None] + np.arange(num_subspaces)]
        in_range = indexes.max(axis=1).astype(int) < num_centroids
        is_valid[np.flatnonzero(is_valid)] = in_range
        quantized = books.entries[np.arange(num_subspaces), indexes[in_range]].reshape(
            in_range.sum(), num_subspaces * subvector_dim
        )
        return as_lists((quantized + 0.5) / books.scale).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    return decode_batch(code)


def with_group_error(
    codes: DataFrame, group_column: str, output_column: str
) -> DataFrame:
    """Add the total ``error`` of each row's group, clamped to int64. Null keys form a single group."""
    keyed = materialize(
        codes.drop(output_column).select(
            struct(group_column).alias("key"), struct("*").alias("row")
        )
    )
    total_expr = f"bigint(least(sum(CAST(row.error AS decimal(28))), {_INT64_MAX}))"
    totals = keyed.groupBy("key").agg(*named(total=total_expr))
    return lookup_join(keyed, totals, ["key"]).select(
        "row.*", col("total").alias(output_column)
    )


def equal_average_search(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each subvector's nearest centroid index and squared distance, plus the number of distances computed.

    The search is vectorised: at each step, every subvector visits the next centroid above or below, whichever
    has the closer sum. Ties resolve to the lowest index, so a centroid whose lower bound equals the best
    distance must still be evaluated.
    """
    order = np.argsort(entries.sum(axis=1), kind="stable")
    centroid_sums, query_sums, last_index = (
        entries[order].sum(axis=1),
        parts.sum(axis=1),
        len(entries) - 1,
    )
    above = np.searchsorted(centroid_sums, query_sums)
    below, active = above - 1, np.arange(len(parts))
    nearest = np.zeros(len(parts), int)
    min_distances = np.zeros(len(parts), parts.dtype)
    num_evaluated = 0
    for step in range(len(entries)):
        gap_below = query_sums - centroid_sums[np.maximum(below, 0)]
        gap_above = centroid_sums[np.minimum(above, last_index)] - query_sums
        use_above = (below < 0) | ((above <= last_index) & (gap_above < gap_below))
        if step:
            remaining = np.flatnonzero(
                np.where(use_above, gap_above, gap_below) ** 2
                <= parts.shape[1] * min_distances[active]
            )
            active, query_sums, below, above, use_above = (
                values[remaining]
                for values in (active, query_sums, below, above, use_above)
            )
        if not len(active):
            break
        index = order[np.where(use_above, above, below)]
        differences = parts.take(active, axis=0) - entries.take(index, axis=0)
        distance = np.einsum("pc,pc->p", differences, differences)
        best_distance = min_distances[active]
        is_better = (
            (step == 0)
            | (distance < best_distance)
            | ((distance == best_distance) & (index < nearest[active]))
        )
        nearest[active[is_better]], min_distances[active[is_better]] = (
            index[is_better],
            distance[is_better],
        )
        below, above, num_evaluated = (
            below - ~use_above,
            above + use_above,
            num_evaluated + len(active),
        )
    return nearest, min_distances, num_evaluated


def _update_codebooks(books: Codebooks, vectors: DataFrame) -> Codebooks:
    shape = books.entries.shape

    def sum_by_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        counts = np.zeros(shape[:2], np.int64)
        for batch in batches:
            for subvectors, indexes, _ in books.assign(batch["vector"]):
                sums = np.zeros(shape, subvectors.dtype)
                assignments = (np.arange(shape[0])[:, None], indexes)
                np.add.at(sums, assignments, subvectors)
                np.add.at(counts, assignments, 1)
                totals += sums.astype(object)
        flat_counts = np.repeat(counts, shape[2])
        flat_indexes = np.flatnonzero(flat_counts)
        flat_totals = pa.array(totals.ravel()[flat_indexes].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {
                "cell": flat_indexes,
                "total": flat_totals,
                "members": flat_counts[flat_indexes],
            }
        )

    partial_sums = vectors.mapInArrow(
        sum_by_centroid, "cell bigint, total decimal(38), members bigint"
    )
    centroids = books.entries.copy()
    for flat_index, total, count in (
        partial_sums.groupBy("cell").sum("total", "members").collect()
    ):
        centroids.flat[flat_index] = int(total) // count
    return Codebooks(centroids, books.scale)


def _split_subvectors(vectors: pa.Array, num_subspaces: int, size: int) -> np.ndarray:
    matrix = as_matrix(vectors, num_subspaces * size)
    return np.ascontiguousarray(
        matrix.reshape(len(matrix), num_subspaces, size).swapaxes(0, 1)
    )


def _is_finite(vector: str) -> Column:
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _quantize_vector(vector: str, scale: float) -> Column:
    return transform(vector, lambda x: floor(x.cast("double") * float(scale)))
