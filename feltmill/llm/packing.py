"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with exactly g free tokens. Each piece is placed to minimize the
sum of N(g)^2, which keeps a variety of gap sizes available so that later pieces find an exact fit. The
online algorithm also opens new sequences to increase that variety. Here pieces arrive longest first, where
that only wastes space, so a new sequence is opened only when a piece fits nowhere else.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr, struct, xxhash64

from feltmill.functions.sql import named

# Each shard is packed independently and leaves a few sequences partially filled, so avoid small shards.
DOCUMENTS_PER_SHARD = 32_768


def shard_count(docs: DataFrame) -> int:
    """Return the number of shards to use when packing these documents."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))


def pack_pieces(
    pieces: DataFrame, capacity: int, shards: int, copies_apart: bool = False
) -> DataFrame:
    """Give each (doc_id, piece, length) row a ``sequence_id``, and a gapless ``offset`` in it.

    Pieces are dealt to shards by a hash and stream through a packer, longest first. It sees only their
    lengths and holds only the open sequences, so the one shuffle can carry the token ids along.

    Ties go to the tightest gap, and equally long pieces are placed by id, so reruns agree. Repeated
    rows are each placed, with ``copies_apart`` never two in one sequence, and columns with the two new
    names are replaced. A piece whose length is null or not from 1 to ``capacity`` gets nulls, and an
    empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shard = expr(f"CAST(pmod(xxhash64(row.doc_id, row.piece), {shards}) AS int)")
    num_partitions = min(
        shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = (
        pieces.select(struct("*").alias("row"))
        .withColumn("shard", shard)
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard", desc("row.length"), "row.doc_id", "row.piece")
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_shard = packer = None
        for columns in batches:
            placements = []
            for shard_id, length, piece_key in zip(
                *(column.to_pylist() for column in columns), strict=True
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = SumOfSquaresPacker(capacity)
                if length is not None and 0 < length <= capacity:
                    sequence, offset = packer.place(
                        length, piece_key if copies_apart else None
                    )
                    placements.append((sequence * shards + shard_id, offset))
                else:
                    placements.append((None, None))
            yield pa.array(
                placements, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
            )

    # Each placement depends on the preceding rows, so Spark must not eliminate the sort or push filters below the UDF.
    placement = assign_sequences.asNondeterministic()(
        "shard", "row.length", xxhash64("row.doc_id", "row.piece")
    )
    return sharded.select("row", placement.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids``, token count, and document ids and offsets."""
    pieces = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(*named(pieces=pieces, length="sum(length)"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class SumOfSquaresPacker:
    """Bin packer that assigns pieces one at a time to sequences numbered from 0."""

    def __init__(self, capacity: int) -> None:
        self._capacity, self._opened = capacity, 0
        self._with_gap = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence enters or leaves the bucket for each gap size.
        # Full sequences are not counted, and leaving an empty bucket has infinite cost.
        self._entering = np.ones(capacity)
        self._leaving = np.full(capacity + 1, np.inf)
        self._entering[0] = 0
        self._last_name, self._held_back = None, []

    def place(self, length: int, piece_key: int | None = None) -> tuple[int, int]:
        """Assign a piece its sequence and offset. Consecutive pieces with the same key get different sequences."""
        if piece_key is None or piece_key != self._last_name:
            for gap, sequence in self._held_back:
                self._with_gap[gap].append(sequence)
                self._recount(gap)
            self._last_name, self._held_back = piece_key, []
        cost_deltas = (
            self._leaving[length:] + self._entering[: self._capacity + 1 - length]
        )
        gap = length + int(cost_deltas.argmin())
        if cost_deltas[gap - length] == np.inf:
            gap, sequence, self._opened = self._capacity, self._opened, self._opened + 1
        else:
            sequence = self._with_gap[gap].pop()
            self._recount(gap)
        if gap > length:
            self._held_back.append((gap - length, sequence))
        return sequence, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._entering[gap] = 2 * count + 1
        self._leaving[gap] = 1 - 2 * count if count else np.inf
