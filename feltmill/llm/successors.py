"""Pair each row with the next row in id order, without an unpartitioned window."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, lead, posexplode_outer, struct

# Target rows per block. Blocks grow as needed to keep their number within MAX_BLOCKS.
BLOCK_ROWS, MAX_BLOCKS = 512, 1_000_000


def with_next(
    rows: DataFrame, id_column: str, columns: Sequence[str], output_column: str = "next"
) -> DataFrame:
    """Add a struct of the next row's ``columns`` in id order, wrapping from the last row to the first.

    Ids must be unique integers. Rows are range-partitioned into blocks using hash-sampled ids as boundaries,
    which works for any id distribution. The first row of each block is also copied to the end of the
    previous block, so a single shuffle co-locates every row with its successor.
    """
    ids = rows.select(col(id_column).alias("id"))
    row_count, min_id = ids.selectExpr("count(*)", "coalesce(min(id), 0)").first()
    block_size = max(BLOCK_ROWS, 2 * row_count // MAX_BLOCKS)
    # Any ids are valid boundaries, so the limit caps the broadcast size without affecting the result.
    sampled_ids = (
        ids.filter(f"pmod(xxhash64(id), {block_size}) = 0")
        .limit(MAX_BLOCKS)
        .toArrow()["id"]
        .to_numpy()
    )
    boundaries = rows.sparkSession.sparkContext.broadcast(
        np.union1d(sampled_ids, [min_id])
    )

    @arrow_udf("array<bigint>")
    def assign_blocks(batch: pa.Array) -> pa.Array:
        block_ids = (
            np.searchsorted(boundaries.value, batch.to_numpy(), side="right") - 1
        )
        is_boundary = boundaries.value[block_ids] == batch.to_numpy()
        assignments = np.insert(
            block_ids,
            np.flatnonzero(is_boundary) + 1,
            (block_ids[is_boundary] - 1) % len(boundaries.value),
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(1 + is_boundary)), assignments
        )

    exploded = rows.drop(output_column).select(
        struct("*").alias("row"),
        posexplode_outer(assign_blocks(id_column)).alias("is_copy", "block"),
    )
    block_window = Window.partitionBy("block").orderBy("is_copy", col("row")[id_column])
    next_row = lead("row").over(block_window)
    paired = exploded.withColumn("following", next_row).filter("is_copy = 0")
    return paired.select(
        "row.*",
        struct(*(col("following")[name].alias(name) for name in columns)).alias(
            output_column
        ),
    )
