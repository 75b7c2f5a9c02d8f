"""Top-N and deduplication operators that avoid shuffling an entire hot key into one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feltmill.functions.sql import add_columns, named, over, struct
from feltmill.operators.joins import semi_join_keys, anti_join_keys
from feltmill.operators.sizes import estimate_source_bytes

# Number of salt buckets per key in the first stage of flag_first_per_key.
HEATS = 4096

# Approximate maximum rows per task in reduce_in_bounded_partitions. The events of this many converted rows
# take a few hundred megabytes in downstream sorts.
ROWS_PER_TASK = 100_000

# Sources up to this size on disk fit Spark's default partitioning, so the initial count is skipped.
SMALL_SOURCE_BYTES = 4 << 20

# Spark's default shuffle bypass merge threshold. With more partitions than this, a task buffers its output rows.
UNBUFFERED_PARTITIONS = 200

# This many converted rows take at least half a gigabyte in the shuffle buffer.
MAX_BUFFERED_ROWS = 1_000_000


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int, rank: str
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark applies a limit on ``row_number`` on both sides of the shuffle, so each input partition
    sends at most ``count`` rows per key. Items of ``order`` may end in ``DESC``.
    """
    return add_columns(rows, **{rank: f"row_number() {over(keys, order)}"}).filter(
        f"{rank} <= {count}"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def first_with_copies(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Return the first row per key, with the sum of ``weight`` over the key's rows as ``copies``."""
    columns = [name for name in rows.columns if name != "copies"]
    value_columns = [name for name in columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        *named(
            _first=f"min_by({struct(*value_columns)}, {struct(*order)})",
            copies=f"sum({weight})",
        )
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_first.{name}" for name in columns), "copies"
    )


def reduce_in_bounded_partitions(
    rows: DataFrame,
    group: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    partitioned: bool = False,
) -> DataFrame:
    """Apply ``reducer`` to wide rows, keeping partition size bounded as the input grows.

    ``reducer`` must return one row per key, where the key includes the ``group`` columns, and be safe to reapply
    to its own output. If ``partitioned`` is true, the result is partitioned by ``group``.

    Spark sorts each entire input partition for a map-side combine. For large sources, groups are therefore
    counted first, and only those too large for one task are combined map-side. The rest are shuffled once,
    unsorted, which keeps a group's rows adjacent for the best compression.
    """
    rows, row_count = reduce_oversized_groups(rows, group, reducer)
    if row_count <= ROWS_PER_TASK:
        return reducer(rows).repartition(*group) if partitioned else reducer(rows)
    return reducer(in_sized_tasks(rows, group, row_count))


def in_sized_tasks(rows: DataFrame, group: Sequence[str], size: int) -> DataFrame:
    """Repartition ``size`` rows by ``group``, up to about :data:`ROWS_PER_TASK` per task. Groups must be small."""
    # The partition count scales in powers of two, so previously repartitioned rows mostly keep their partitions.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * 2 ** math.ceil(
        math.log2(max(size / ROWS_PER_TASK / parallelism, 1))
    )
    if num_partitions > UNBUFFERED_PARTITIONS:
        rows = _repartition_if_oversized(rows, group)
    return rows.repartition(num_partitions, *group)


def _repartition_if_oversized(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rebalance the input if any partition has more than :data:`MAX_BUFFERED_ROWS` rows.

    A scan cannot split a Parquet row group, and a typical 128 MB one holds millions of rows. The rebalance uses
    few enough partitions to avoid shuffle buffering, and adaptive execution splits them to its advisory size.
    """
    partition_counts = (
        rows.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    if (
        partition_counts.selectExpr("coalesce(max(count), 0)").first()[0]
        <= MAX_BUFFERED_ROWS
    ):
        return rows
    return rows.hint("rebalance", UNBUFFERED_PARTITIONS, *group)


def reduce_oversized_groups(
    rows: DataFrame, group: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Reduce the groups too large for one task. Return all rows and the input row count (0 if not counted)."""
    source_bytes = estimate_source_bytes(rows)
    row_count = 0
    max_group_size = 0
    group_counts = rows.groupBy(*group).count()
    if source_bytes is None or source_bytes > SMALL_SOURCE_BYTES:
        row_count, max_group_size = group_counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
    if max_group_size > ROWS_PER_TASK:
        hot_keys = group_counts.filter(f"count > {ROWS_PER_TASK}").select(*group)
        max_hot_keys = row_count // ROWS_PER_TASK
        rows = anti_join_keys(rows, hot_keys, max_hot_keys).unionByName(
            reducer(semi_join_keys(rows, hot_keys, max_hot_keys))
        )
    return rows, row_count


def flag_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for the first row of each key.

    Rows are first ranked within salt buckets based on a hash of ``order``, which must be unique. Only the
    first rows of the buckets are then ranked together, so each window holds a small fraction of a hot key.
    """
    salted = add_columns(rows, _heat=f"pmod(xxhash64({', '.join(order)}), {HEATS})")
    is_first = f"row_number() {over([*keys, '_heat'], order)} = 1"
    rebucketed = salted.selectExpr(*rows.columns, f"if({is_first}, -1, _heat) AS _heat")
    return rebucketed.selectExpr(
        *rows.columns, f"_heat = -1 AND {is_first} AS {flag_column}"
    )
