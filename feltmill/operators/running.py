"""Running aggregates per key that avoid processing all of a key's rows in one task.

Rows are bucketed by sort order into range blocks of roughly equal size. Windows run within each key
and block, and the offsets from preceding blocks are joined from a table with one row per key and block.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from feltmill.functions.clock import intervals_since_epoch
from feltmill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    aliased,
    add_columns,
    named,
    over,
)
from feltmill.sources.scratch import materialize_with_count

# To avoid tiny blocks, small inputs use fewer blocks than the session has shuffle partitions.
MIN_BLOCK_ROWS = 500
MAX_BLOCKS = 20_000

# Boundaries only affect load balancing, so this many samples per block are enough to estimate them.
_POSITIONS_PER_BLOCK = 1000


def with_range_blocks(rows: DataFrame, position: str) -> DataFrame:
    """Materialize the rows and add ``block``, a range bucket id that is non-decreasing in ``position``."""
    rows, row_count = materialize_with_count(rows)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(num_partitions, row_count // MIN_BLOCK_ROWS, MAX_BLOCKS)
    if num_blocks < 2:
        return add_columns(rows, block="0D")
    if dict(rows.dtypes)[position] == "timestamp_ntz":
        position = intervals_since_epoch(position)
    with_position = add_columns(rows, _position=f"CAST({position} AS double)")
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    sample = with_position.select("_position").sample(
        min(1.0, _POSITIONS_PER_BLOCK * num_blocks / row_count), seed=0
    )
    boundaries = sorted(
        set(sample.approxQuantile("_position", probabilities, 0.1 / num_blocks))
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_position",
        outputCol="block",
    )
    return bucketizer.transform(with_position).drop("_position")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    frame: str = CUMULATIVE_FRAME,
) -> DataFrame:
    """Add the named running ``sums`` and ``maxima`` per key. Keys must not be null.

    Equivalent to a window partitioned by ``keys`` and ordered by ``order``, whose ``frame`` must start at
    the first row. To emulate ``lag``, take the maximum over preceding rows of a struct that starts with
    the ``order`` columns.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_functions = {**dict.fromkeys(sums, "sum"), **dict.fromkeys(maxima, "max")}
    agg_exprs = {
        name: f"{agg_functions[name]}({expr})"
        for name, expr in {**sums, **maxima}.items()
    }
    bucketed = with_range_blocks(rows, order[0])
    block_keys = [*keys, "block"]

    offset_window = over(keys, ["block"], PRECEDING_ROWS_FRAME)
    block_offsets = (
        bucketed.groupBy(*block_keys)
        .agg(*named(**agg_exprs))
        .selectExpr(
            *block_keys,
            *(
                f"{agg_functions[name]}({name}) {offset_window} AS _to_{name}"
                for name in agg_exprs
            ),
        )
    )
    block_window = over(block_keys, order, frame)
    partials = add_columns(
        bucketed,
        **{f"_in_{name}": f"{expr} {block_window}" for name, expr in agg_exprs.items()},
    )
    combined_exprs = {
        **{
            name: f"coalesce(_to_{name} + _in_{name}, _to_{name}, _in_{name})"
            for name in sums
        },
        **{name: f"greatest(_to_{name}, _in_{name})" for name in maxima},
    }
    return partials.join(block_offsets, block_keys).selectExpr(
        *rows.columns, *aliased(**combined_exprs)
    )
