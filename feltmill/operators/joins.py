"""Many-to-one joins that handle key skew with broadcasting and salting."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from feltmill.functions.sql import add_columns
from feltmill.sources.scratch import materialize_with_count, materialize_with_metrics

# Lookup tables hold a key and a few numeric columns, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 300_000

# Integer ids are far more compact, which allows a higher broadcast threshold.
MAX_BROADCAST_IDS = 5_000_000

# Keys with more rows than this are hot and get sharded. The threshold is raised to stay under MAX_HOT_KEYS.
MIN_SHARD_ROWS = 200_000
MAX_HOT_KEYS = 20_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup`` table that has at most one row per key.

    The table is materialized and counted first, unless ``size`` gives an upper bound on its row count.
    A small table is broadcast to avoid shuffling ``rows``; otherwise hot keys are salted. Detecting them
    takes an extra scan of the join keys, so materialize ``rows`` first if it is expensive to compute.
    """
    if size is None:
        lookup, size = materialize_with_count(lookup)
    if size <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return HotKeys(rows, keys).join(rows, lookup, how)


def anti_join_ids(
    rows: DataFrame, excluded: DataFrame, id_column: str, size: int | None = None
) -> DataFrame:
    """Return the rows whose unique integer id is not in ``excluded``.

    The excluded ids are counted unless ``size`` is given, and broadcast if within the threshold.
    """
    ids = excluded.select(id_column)
    if size is None:
        ids, size = materialize_with_count(ids)
    if not size:
        return rows
    return rows.join(
        broadcast(ids) if size <= MAX_BROADCAST_IDS else ids, id_column, "left_anti"
    )


def semi_join_ids(
    rows: DataFrame, included: DataFrame, id_column: str, size: int
) -> DataFrame:
    """Return the rows whose unique integer id is in ``included``, which is broadcast if ``size`` is small."""
    ids = included.select(id_column)
    return rows.join(
        broadcast(ids) if size <= MAX_BROADCAST_IDS else ids, id_column, "left_semi"
    )


def lookup_join_by_id(rows: DataFrame, lookup: DataFrame, id_column: str) -> DataFrame:
    """Left join a lookup table with one number per integer id. Ids are unique, so there is no skew."""
    lookup, size = materialize_with_count(lookup)
    return rows.join(
        broadcast(lookup) if size <= MAX_BROADCAST_IDS else lookup, id_column, "left"
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """Return the rows with a match in ``keys``, which has at most ``size`` rows and is broadcast if small."""
    return rows.join(
        _broadcast_if_small(keys, size), keys.columns, "left_semi"
    ).selectExpr(*rows.columns)


def anti_join_keys(rows: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """Return the rows with no match in ``keys``: the complement of :func:`semi_join_keys`."""
    return rows.join(
        _broadcast_if_small(keys, size), keys.columns, "left_anti"
    ).selectExpr(*rows.columns)


def _broadcast_if_small(keys: DataFrame, size: int) -> DataFrame:
    return broadcast(keys) if size <= MAX_BROADCAST_ROWS else keys


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], table_size: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins materialized ``rows`` to any lookup table of ``table_size`` rows.

    Intended for iterative algorithms. If the tables are too large to broadcast, ``rows`` is salted,
    partitioned and sorted once, then cached. If an executor is lost, its cached partitions are
    recomputed from the materialized rows.
    """
    if table_size <= MAX_BROADCAST_ROWS:
        yield lambda lookup: rows.join(broadcast(lookup), list(keys))
        return
    hot_keys = HotKeys(rows, keys)
    cached = (
        hot_keys.salted(rows)
        .repartition(*hot_keys.on)
        .sortWithinPartitions(*hot_keys.on)
        .persist()
    )
    try:
        yield lambda lookup: cached.join(hot_keys.repeated(lookup), hot_keys.on).drop(
            "_shard"
        )
    finally:
        cached.unpersist()


class HotKeys:
    """Detect join keys with too many rows for one task, and salt joins on them.

    Rows of a hot key are hashed into shards, and only the lookup rows for hot keys are replicated, once
    per shard. Fewer than :data:`MAX_HOT_KEYS` keys can be hot, which bounds the broadcast key list.
    Pass a precomputed ``count`` per key as ``counts`` to avoid an extra scan.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
    ) -> None:
        counts = rows.groupBy(*keys).count() if counts is None else counts
        hot_counts, metrics = materialize_with_metrics(
            counts.filter(f"count > {MIN_SHARD_ROWS}"), total="sum(count)"
        )
        self._keys = self.on = list(keys)
        self._shards = None
        if metrics["total"]:
            rows_per_shard = max(MIN_SHARD_ROWS, metrics["total"] // MAX_HOT_KEYS + 1)
            shard_counts = hot_counts.selectExpr(
                *keys, f"ceil(count / {rows_per_shard}) AS _shards"
            ).filter("_shards > 1")
            self._shards = broadcast(shard_counts)
            self.on = [*keys, "_shard"]

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the original rows, or rows with the same keys, to ``lookup`` using salted keys."""
        return (
            self.salted(rows).join(self.repeated(lookup), self.on, how).drop("_shard")
        )

    def salted(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one shard of its key.

        Floating-point columns are excluded from the hash: computed values can differ in their last
        digits when a task is retried, and the shard assignment must be deterministic.
        """
        hash_columns = ", ".join(
            name for name, data_type in rows.dtypes if "double" not in data_type
        )
        return self._with_shard(
            rows, f"pmod(xxhash64({hash_columns}), coalesce(_shards, 1))"
        )

    def repeated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row across all shards of its key."""
        return self._with_shard(
            lookup, "explode(sequence(0L, coalesce(_shards, 1) - 1))"
        )

    def _with_shard(self, rows: DataFrame, shard: str) -> DataFrame:
        if self._shards is None:
            return rows
        return add_columns(
            rows.join(self._shards, self._keys, "left"), _shard=shard
        ).drop("_shards")
