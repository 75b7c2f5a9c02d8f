"""Appends and upserts on a plain folder of partitioned Parquet.

The folder contains only the current rows, so any Parquet reader can open it. Within a partition,
each file of a load covers a key range. An upsert reads only the key columns to find the matching
files, skips keys whose rows are unchanged, and rewrites only the files that contain changed keys.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.clock import intervals_since_epoch
from feltmill.functions.sql import add_columns, literal, named
from feltmill.operators.joins import semi_join_keys, anti_join_keys
from feltmill.operators.sizes import estimate_value_bytes
from feltmill.sources import files
from feltmill.sources.loads import (
    FILE_COLUMN,
    LoadLog,
    get_source_files,
    filter_by_files,
)
from feltmill.sources.scratch import cached

PARTITION_COLUMN = "part"

# Number of partitions for a new table. It is fixed once the table is created.
PARTITIONS_SETTING = "spark.feltmill.table.partitions"
DEFAULT_PARTITIONS = 32

# Approximate maximum rows per file, which also bounds the rows rewritten for one changed key.
FILE_ROWS_SETTING = "spark.feltmill.table.fileRows"
DEFAULT_FILE_ROWS = 2_000_000

# A single task sorts each file, so wide rows are split into more files of about this in-memory size.
MAX_SORT_BYTES = 256 << 20

# Number of batches between small-file compactions for a table written by a stream.
BATCHES_PER_COMPACTION = 50

# Maximum number of leading key values, such as tournament IDs, to push down to the scan as an IN filter.
# Thousands would slow down query planning for every job built on the scan.
MAX_NAMED_KEYS = 300

Transform = Callable[[DataFrame], DataFrame]


class Partitioning(NamedTuple):
    """Assigns partitions by ``number``, a stable SQL expression over key ``columns``, modulo the partition count.

    ``rises`` means it increases with the first column, so a load's min and max values can be used to skip row groups.
    """

    columns: Sequence[str]
    number: str
    rises: bool = True


# IDs increase over time, so grouping them into ranges limits a load of recent tournaments to a few partitions.
BY_TOURNAMENT = Partitioning(["tourn_id"], "tourn_id DIV 4096")


def by_hash(*columns: str) -> Partitioning:
    """Partition by hash, for keys with no natural order, such as nicknames, paths and pseudonyms."""
    return Partitioning(columns, f"xxhash64({', '.join(columns)})", rises=False)


def by_time(column: str) -> Partitioning:
    """Partition by 28-day intervals of a time column."""
    return Partitioning([column], intervals_since_epoch(column, "28 DAY"))


class ParquetTable:
    """A Parquet table at ``path``, created by its first load.

    Files are sorted and split into ranges by ``order``; rows with equal values in ``together``, a prefix of it,
    share a file. Without a ``partitioning``, each load is its own partition and the table is append-only.

    A load is skipped if its streaming ``batch_id`` matches the last one applied, which makes replays
    idempotent. Replaced files are archived in ``<work>/superseded``; by default ``work`` is next to the table.

    For a table of deltas that readers sum up, pass that aggregation as ``fold`` so compaction shrinks the table.

    Writing takes three passes over the input. Disable ``cache_loads`` if the input is just a scan of stored rows.
    Input built from the result of :meth:`dealt_out` is written in a single pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        order: Sequence[str] = (),
        work: str | None = None,
        together: Sequence[str] = (),
        fold: Transform | None = None,
        cache_loads: bool = True,
    ) -> None:
        parent, _, table_name = files.qualify_path(spark, path).rpartition("/")
        self._spark = spark
        self.path = path
        self._partitioning = partitioning
        self._fold = fold
        self._order = order or (partitioning.columns if partitioning else ())
        self._together = together or self._order
        self._work = work or f"{parent}/_work/{table_name}"
        self._loads = LoadLog(spark, path, self._work, depth=2)
        self._held = cached if cache_loads else nullcontext

    @property
    def loads(self) -> int:
        """How many loads the table has taken; 0 while it does not exist."""
        load_count = self._loads.last().number
        if not load_count and files.list_child_names(self._spark, self.path, "[!_.]*"):
            raise FileExistsError(
                f"{self.path!r} holds files, but its work folder {self._work!r} does not"
            )
        return load_count

    def read(self) -> DataFrame:
        """Read the current rows. The result is valid until the next upsert. Fails while a load is pending."""
        return self._scan().drop(PARTITION_COLUMN, FILE_COLUMN)

    def last_load(self) -> DataFrame:
        """Read the rows added by the latest load, scanning only its folder. For tables without a ``partitioning``."""
        partition = f"{PARTITION_COLUMN}={self.loads - 1}"
        if not files.exists(self._spark, f"{self.path}/{partition}"):
            return self.read().limit(0)
        return self._loads.scan(partition).drop(PARTITION_COLUMN, FILE_COLUMN)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match any of ``keys``. Only the key columns are read from files without a match."""
        keys = keys.distinct()
        pruned_df, key_count = self._near(self._scan(), keys)
        return semi_join_keys(
            filter_by_files(
                pruned_df, get_source_files(semi_join_keys(pruned_df, keys, key_count))
            ),
            keys,
            key_count,
        ).drop(PARTITION_COLUMN, FILE_COLUMN)

    def dealt_out(self, rows: DataFrame, size: int) -> DataFrame:
        """Add :data:`PARTITION_COLUMN` and repartition ``rows`` by the table's keys for a load of ``size`` rows.

        A load derived from the result is written directly if it keeps that column and adds no shuffle. This
        pays off when the load is larger than ``rows``, or needs a shuffle on the same keys anyway.
        """
        partitioned_df = add_columns(rows, **{PARTITION_COLUMN: self._part})
        range_count = math.ceil(size / self._file_rows(rows))
        if range_count <= 1:
            return partitioned_df.repartition(PARTITION_COLUMN)
        task_count = max(range_count, self._spark.sparkContext.defaultParallelism)
        return partitioned_df.repartitionByRange(
            task_count, PARTITION_COLUMN, *self._together
        )

    def finish_load(self) -> None:
        """Commit an interrupted load, if any. The writer must call this before reading; all write methods do."""
        self._loads.finish()

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the batch was already applied. Spark replays only the last batch, so an older one raises."""
        self.finish_load()
        last_batch_id = None if batch_id is None else self._loads.last().batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.path!r} is ahead of this stream; was the stream's progress lost?"
            )
        return last_batch_id is not None and batch_id == last_batch_id

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        if not self.has_batch(batch_id):
            self._load(rows, [], batch_id)

    def append_new(
        self, rows: DataFrame, key: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Append only the rows whose ``key`` is not already in the table. This is idempotent."""
        if not self.loads:
            self.append(rows, batch_id)
        elif not self.has_batch(batch_id):
            with cached(rows) as incoming_df:
                keys_df = incoming_df.select(*key).distinct()
                pruned_df, key_count = self._near(self._scan(), keys_df)
                # Deduplicate the stored keys before the shuffle. Usually only a few conflict with the incoming keys.
                with cached(
                    semi_join_keys(
                        pruned_df.select(*key).distinct(), keys_df, key_count
                    )
                ) as existing_keys_df:
                    conflict_count = existing_keys_df.count()
                    self._load(
                        (
                            anti_join_keys(
                                incoming_df, existing_keys_df, conflict_count
                            )
                            if conflict_count
                            else incoming_df
                        ),
                        [],
                        batch_id,
                    )

    def replace(
        self, keys: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace all stored rows that match any of ``keys`` with ``rows``."""
        if not self.loads:
            self.append(rows, batch_id)
        elif not self.has_batch(batch_id):
            with cached(keys.distinct()) as keys:
                self._upsert(keys, rows, None, batch_id)

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        combine: Transform,
        batch_id: int | None = None,
    ) -> None:
        """Upsert rows that are unique by ``key``; ``combine`` reduces each key's rows to one."""
        if not self.loads:
            self.append(rows, batch_id)
        elif not self.has_batch(batch_id):
            with cached(rows) as incoming_df:
                self._upsert(incoming_df.select(*key), incoming_df, combine, batch_id)

    def compact(self) -> None:
        """Compact files that are less than half full, in each partition that has more than one of them."""
        self.finish_load()
        table_df = self._scan()
        small_files_df = (
            table_df.groupBy(PARTITION_COLUMN, FILE_COLUMN)
            .count()
            .filter(
                f"2 * count < {self._file_rows(table_df.drop(PARTITION_COLUMN, FILE_COLUMN))}"
            )
        )
        if files_to_compact := get_source_files(
            add_columns(
                small_files_df,
                others=f"count(*) OVER (PARTITION BY {PARTITION_COLUMN}) - 1",
            ).filter("others > 0")
        ):
            df = filter_by_files(table_df, files_to_compact).drop(
                PARTITION_COLUMN, FILE_COLUMN
            )
            self._load(self._fold(df) if self._fold else df, files_to_compact, None)

    def _upsert(
        self,
        keys: DataFrame,
        rows: DataFrame,
        combine: Transform | None,
        batch_id: int | None,
    ) -> None:
        table_df = self._scan()
        columns = table_df.drop(PARTITION_COLUMN, FILE_COLUMN).columns
        pruned_df, key_count = self._near(table_df, keys)
        matched_files = get_source_files(semi_join_keys(pruned_df, keys, key_count))
        if not matched_files:
            self._load(
                rows.select(
                    [*columns, PARTITION_COLUMN]
                    if PARTITION_COLUMN in rows.columns
                    else columns
                ),
                [],
                batch_id,
            )
            return
        candidates_df = filter_by_files(pruned_df, matched_files)
        rows = rows.drop(PARTITION_COLUMN)
        old_df = semi_join_keys(candidates_df, keys, key_count).select(columns)
        with (
            cached(combine(old_df.unionByName(rows)) if combine else rows) as new_df,
            cached(
                _find_unchanged_keys(old_df, new_df, keys.columns)
            ) as unchanged_keys_df,
        ):
            changed_keys_df = anti_join_keys(keys, unchanged_keys_df, key_count)
            retired_files = get_source_files(
                semi_join_keys(candidates_df, changed_keys_df, key_count)
            )
            retained_df = anti_join_keys(
                filter_by_files(table_df, retired_files), changed_keys_df, key_count
            ).select(columns)
            self._load(
                retained_df.unionByName(
                    anti_join_keys(new_df, unchanged_keys_df, key_count)
                ),
                retired_files,
                batch_id,
            )

    def _near(self, table_df: DataFrame, keys: DataFrame) -> tuple[DataFrame, int]:
        """Return the scan pruned to partitions and row groups that may contain the distinct ``keys``, and the key count.

        Parquet skips row groups whose min/max statistics or dictionary rule out all of a filter's values. This
        also works for scattered keys, such as pseudonyms or a late-arriving tournament among recent ones.
        """
        if not self._partitioning or not set(self._partitioning.columns) <= set(
            keys.columns
        ):
            return table_df, keys.count()
        leading_column = self._partitioning.columns[0]
        key_type = dict(table_df.dtypes)[leading_column]

        def cast_literal(value: str) -> str:
            return f"CAST({literal(value)} AS {key_type})"

        key_partitions_df = keys.selectExpr(
            f"{self._part} AS {PARTITION_COLUMN}", f"{leading_column} AS value"
        )
        value_counts_df = (
            key_partitions_df.groupBy(PARTITION_COLUMN, "value")
            .count()
            .selectExpr(PARTITION_COLUMN, "string(value)", "count")
        )
        if (
            len(value_counts := value_counts_df.take(MAX_NAMED_KEYS + 1))
            <= MAX_NAMED_KEYS
        ):
            key_count = sum(count for *_, count in value_counts)
            partitions = {
                partition for partition, value, _ in value_counts if value is not None
            }
            values = sorted(
                {
                    cast_literal(value)
                    for _, value, _ in value_counts
                    if value is not None
                }
            )
            # Invalid UTF-8 bytes are collected as replacement characters, which would not match the stored values.
            in_list = ", ".join(values)
            condition = (
                "true"
                if "\N{REPLACEMENT CHARACTER}" in in_list
                else f"{leading_column} IN ({in_list})"
            )
        else:
            key_count, partitions, *bounds = key_partitions_df.selectExpr(
                "count(*)",
                f"collect_set({PARTITION_COLUMN})",
                "string(min(value))",
                "string(max(value))",
            ).first()
            use_range_filter = partitions and self._partitioning.rises
            condition = (
                f"{leading_column} BETWEEN {' AND '.join(map(cast_literal, bounds))}"
                if use_range_filter
                else "true"
            )
        if not partitions:
            return table_df.filter("false"), key_count
        return (
            table_df.filter(condition).filter(
                f"{PARTITION_COLUMN} IN ({', '.join(map(str, sorted(partitions)))})"
            ),
            key_count,
        )

    def _load(
        self, rows: DataFrame, retired_files: Sequence[str], batch_id: int | None
    ) -> None:
        self._loads.add(
            partial(self._write, rows, bool(retired_files) or not self.loads),
            retired_files,
            batch_id,
        )
        if self._partitioning and batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            self.compact()

    def _write(self, rows: DataFrame, may_leave_table_empty: bool, folder: str) -> None:
        def write_sorted(partitioned_df: DataFrame) -> None:
            partitioned_df.sortWithinPartitions(
                PARTITION_COLUMN, *self._order
            ).write.parquet(folder, partitionBy=PARTITION_COLUMN)

        if not self._partitioning:
            add_columns(rows, **{PARTITION_COLUMN: str(self.loads)}).write.parquet(
                folder, partitionBy=PARTITION_COLUMN
            )
        elif PARTITION_COLUMN in rows.columns:
            write_sorted(rows)
        else:
            with self._held(rows):
                # Repartition even an empty load, so the partition count is persisted before any reader needs it.
                partitioned_df = self.dealt_out(rows, row_count := rows.count())
                if row_count:
                    write_sorted(partitioned_df)
        if may_leave_table_empty and not files.has_glob_match(
            self._spark, f"{files.escape_glob(folder)}/{PARTITION_COLUMN}=*"
        ):
            # Write an empty file so readers can still infer the schema if the table has no rows.
            rows.drop(PARTITION_COLUMN).limit(0).write.parquet(
                f"{folder}/{PARTITION_COLUMN}=0"
            )

    @cached_property
    def _part(self) -> str:
        partition_count_path = f"{self._work}/partitions"
        if not files.exists(self._spark, partition_count_path):
            files.write_text(
                self._spark,
                partition_count_path,
                self._spark.conf.get(PARTITIONS_SETTING, str(DEFAULT_PARTITIONS)),
            )
        return f"int(pmod({self._partitioning.number}, {int(files.read_text(self._spark, partition_count_path))}))"

    def _file_rows(self, rows: DataFrame) -> int:
        max_rows = int(self._spark.conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)))
        return min(
            max_rows, math.ceil(MAX_SORT_BYTES / estimate_value_bytes(rows.schema))
        )

    def _scan(self) -> DataFrame:
        if not files.exists(self._spark, self.path):
            raise FileNotFoundError(f"no table is stored at {self.path!r}")
        return self._loads.scan()


def _find_unchanged_keys(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    signed_df = add_columns(old_df, _gain="-1").unionByName(
        add_columns(new_df, _gain="1")
    )
    net_counts_df = signed_df.groupBy(old_df.columns).agg(*named(_gain="sum(_gain)"))
    return (
        net_counts_df.groupBy(*key)
        .agg(*named(_equal="every(_gain = 0)"))
        .filter("_equal")
        .select(*key)
    )
