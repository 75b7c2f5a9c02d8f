"""Streaming conversion and deduplication of incoming logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.sql import add_columns, named, struct
from feltmill.model.rows import rejected_rows, usable_rows
from feltmill.operators.firsts import first_per_key, reduce_in_bounded_partitions
from feltmill.operators.joins import anti_join_ids, anti_join_keys
from feltmill.parsing.convert import (
    CONVERTED_FILE_COLUMNS,
    convert_logs,
    with_arrival_order_lineage,
)
from feltmill.parsing.status import IS_FAULTY, inspect_files
from feltmill.schema import ARCHIVE_SCHEMA, HAND_KEY, PLAYER_HAND_KEY, REJECTED_ROWS
from feltmill.sources.partitioned import BY_TOURNAMENT, ParquetTable, Transform
from feltmill.sources.scratch import cached
from feltmill.sources.sinks import run_concurrently
from feltmill.sources.tables import repartition_large_logs, ensure_min_parallelism
from feltmill.streaming.feeds import BatchHandler

FAILED_FILES = "failed_files"

ARRIVAL_ORDER = ("arrived_at", "file_id", "source_row")


def make_conversion_handler(
    apply_rows: BatchHandler, state_folder: str, needed: Transform | None = None
) -> BatchHandler:
    """Create a batch handler that converts logs and passes the resulting rows to ``apply_rows``.

    Each file is validated independently, so output names never collide. A failed file is recorded with
    its failure reason and bytes in ``<state_folder>/failed_files`` and does not stop the stream.

    If ``apply_rows`` caches ``needed(rows)``, including ``file_id``, that cache is reused to identify the
    valid files. Only the remaining files are then parsed again to get their failure reasons.
    """

    def process_logs(logs: DataFrame, batch_id: int) -> None:
        spark = logs.sparkSession
        logs = ensure_min_parallelism(logs)
        failures = ParquetTable(spark, f"{state_folder}/{FAILED_FILES}")
        rows = convert_logs(repartition_large_logs(logs))

        def write_rows_and_failures(unverified_logs: DataFrame) -> None:
            run_concurrently(
                spark,
                partial(apply_rows, rows, batch_id),
                partial(
                    failures.append,
                    inspect_files(unverified_logs).filter(IS_FAULTY),
                    batch_id,
                ),
            )

        if needed is None:
            write_rows_and_failures(logs)
            return
        with cached(needed(rows)) as cached_rows, cached(
            _get_valid_file_ids(logs, cached_rows)
        ) as valid_file_ids:
            write_rows_and_failures(
                anti_join_ids(logs, valid_file_ids, "file_id", valid_file_ids.count())
            )

    return process_logs


def _get_valid_file_ids(logs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the IDs of files that produced rows. IDs shared by several files are ambiguous and excluded."""
    unique_ids = logs.groupBy("file_id").count().filter("count = 1").select("file_id")
    return unique_ids.join(rows.select("file_id").distinct(), "file_id", "left_semi")


class ConvertedRowArchive:
    """Append-only archive of the rows from every valid file. Redelivered files are not deduplicated."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = ParquetTable(spark, f"{folder}/converted_rows")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of converted rows."""
        self.table.append(
            with_arrival_order_lineage(rows).selectExpr(*ARCHIVE_SCHEMA, "file_id"),
            batch_id,
        )


class DeduplicatedHands:
    """Keeps the earliest-arriving converted row per player and hand in ``table``.

    Duplicates are counted in the append-only ``repeats`` table, so a hand that is logged again does not read
    or write any payload columns. Only an earlier-arriving duplicate replaces a stored row. A growing log
    repeats its hands in every batch, so compaction sums the counts in the files it merges.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table, self.repeats = (
            ParquetTable(
                spark,
                f"{folder}/{name}",
                BY_TOURNAMENT,
                PLAYER_HAND_KEY,
                together=HAND_KEY,
                fold=reducer,
            )
            for name, reducer in [
                ("distinct_rows", None),
                ("repeats", _sum_duplicate_counts),
            ]
        )
        self.quarantine = ParquetTable(spark, f"{folder}/{REJECTED_ROWS}")

    def read(self) -> DataFrame:
        """Return the deduplicated rows, each with its total occurrence count in ``copies``."""
        with_counts = self.table.read().join(
            _sum_duplicate_counts(self.repeats.read()), list(PLAYER_HAND_KEY), "left"
        )
        return add_columns(with_counts, copies="1 + coalesce(repeats, 0)").drop(
            "repeats"
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of converted rows."""
        with cached(rows.selectExpr(*CONVERTED_FILE_COLUMNS, "arrived_at")) as rows:
            run_concurrently(
                rows.sparkSession,
                partial(self._keep_earliest, usable_rows(rows), batch_id),
                partial(self.quarantine.append, rejected_rows(rows), batch_id),
            )

    def _keep_earliest(self, rows: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        key = list(PLAYER_HAND_KEY)
        arrival_order = struct(*ARRIVAL_ORDER)
        batch_stats = rows.groupBy(key).agg(
            *named(earliest=f"min({arrival_order})", copies="count(*)")
        )
        existing = (
            self.table.matching(rows.select(key)) if self.table.loads else rows.limit(0)
        )
        with cached(
            batch_stats.join(
                existing.selectExpr(*key, f"{arrival_order} AS stored"), key, "left"
            )
        ) as joined:
            # Write the counts first: they depend on the pre-batch table, including when the batch is replayed.
            duplicate_counts = joined.selectExpr(
                *key, "copies - int(stored IS NULL) AS repeats"
            )
            self.repeats.append(duplicate_counts.filter("repeats > 0"), batch_id)
            unchanged_keys = joined.filter("stored <= earliest").select(key)
            candidates = anti_join_keys(
                rows.dropna(subset=key), unchanged_keys, unchanged_keys.count()
            )
            earliest_rows = reduce_in_bounded_partitions(
                candidates,
                HAND_KEY,
                partial(first_per_key, keys=key, order=ARRIVAL_ORDER),
            )
            self.table.replace(
                joined.filter("earliest < stored").select(key), earliest_rows, batch_id
            )


def _sum_duplicate_counts(repeats: DataFrame) -> DataFrame:
    return repeats.groupBy(*PLAYER_HAND_KEY).agg(*named(repeats="sum(repeats)"))
