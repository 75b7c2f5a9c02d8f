"""Read raw logs from folders of text files or from a table of delivered files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.clock import from_epoch_micros, utc_now
from feltmill.functions.sql import add_columns
from feltmill.parsing.grammar import LOG_PREFIX, LOG_SUFFIX
from feltmill.schema import HAND_LOGS_SCHEMA, PATH_KEY
from feltmill.sources.folders import FolderSource, FileListing, content_digest
from feltmill.sources.partitioned import ParquetTable, by_hash
from feltmill.sources.scratch import cached, materialize_with_count, scratch_folder
from feltmill.sources.sinks import write_with_metrics
from feltmill.sources.tables import (
    is_table,
    read_source_table,
    read_wide_table,
    ensure_min_parallelism,
)

LOG_GLOB = f"{LOG_PREFIX}*{LOG_SUFFIX}"

# A file version is identified by its modification time and length.
_FILE_VERSION = "struct(modified, length)"

# The fingerprint stored for ingested content, and the condition under which a new version may have the same content.
_CONTENT_FINGERPRINT = (
    "struct(length(raw_bytes) AS length, unhex(sha2(raw_bytes, 256)) AS digest)"
)
_MAY_BE_UNCHANGED = "is_new AND length = content.length"


def read_logs(spark: SparkSession, source: str) -> DataFrame:
    """Read a source's log files, with the columns of :data:`~feltmill.schema.HAND_LOGS_SCHEMA`.

    A folder is first copied into a scratch table, so each small file is opened only once and every
    downstream step sees the same bytes, even for a log that is still being written.

    Fails fast if the source is missing, is neither a table nor a folder, or contains no logs.
    """
    if is_table(source):
        return ensure_min_parallelism(
            read_source_table(spark, source, HAND_LOGS_SCHEMA)
        )
    snapshot_path = scratch_folder(spark, "logs")
    with FolderSource(spark, [source], LOG_GLOB).listing() as listing:
        deliveries_df = listing.read().selectExpr(
            "xxhash64(folder, file_name) AS file_id",
            *PATH_KEY,
            f"coalesce({from_epoch_micros('modified')}, {utc_now()}) AS arrived_at",
            "raw_bytes",
        )
        if not write_with_metrics(deliveries_df, snapshot_path, files="count(*)")[1][
            "files"
        ]:
            raise FileNotFoundError(f"source {source!r} holds no {LOG_GLOB} file")
    return ensure_min_parallelism(
        read_wide_table(spark, snapshot_path, HAND_LOGS_SCHEMA)
    )


class LogIngestor:
    """Ingest each version of each log in a set of folders into the ``deliveries`` table exactly once.

    A state table holds the latest version of each path. Each poll compares a single listing of all
    folders with that table, so it runs as many Spark jobs for a thousand folders as for one, and its cost
    does not grow with the delivery history.

    Copying or restoring a folder changes every file's modification time. Files with an unchanged length are
    hashed first; if the content matches, only the time is updated and nothing is stored or converted again.
    """

    def __init__(
        self, spark: SparkSession, folders: Sequence[str], state_folder: str
    ) -> None:
        self._folders = FolderSource(spark, folders, LOG_GLOB)
        self.deliveries = ParquetTable(spark, f"{state_folder}/deliveries")
        self.latest = ParquetTable(
            spark, f"{state_folder}/_state/latest_files", by_hash("folder"), PATH_KEY
        )

    def poll(self) -> None:
        """Ingest new and changed logs. An unreadable log is recorded once and retried on every poll."""
        self._note_versions()
        with self._folders.listing() as listing:
            if not self.deliveries.loads:
                self._deliver(listing.read())
                return
            file_state_df = listing.files.join(
                self.latest.read(), list(PATH_KEY), "left"
            )
            with cached(
                add_columns(
                    file_state_df, is_new=f"NOT {_FILE_VERSION} <=> version"
                ).filter("is_new OR unread")
            ) as pending_df:
                conditions = ("is_new", _MAY_BE_UNCHANGED, "NOT is_new")
                new_count, same_length_count, retry_count = pending_df.selectExpr(
                    *(f"count_if({condition})" for condition in conditions)
                ).first()
                if same_length_count:
                    self._deliver_unless_same(
                        listing, pending_df.filter("is_new"), new_count
                    )
                elif new_count:
                    self._deliver(listing.read(pending_df.filter("is_new")))
            if retry_count:
                self._retry(listing)

    def _deliver_unless_same(
        self, listing: FileListing, new_df: DataFrame, new_count: int
    ) -> None:
        same_length_df = new_df.filter(_MAY_BE_UNCHANGED)
        digests_df = listing.read(same_length_df, content_digest).join(
            same_length_df.select(*PATH_KEY, "content"), list(PATH_KEY)
        )
        state_exprs = (f"{_FILE_VERSION} AS version", "false AS unread", "content")
        unchanged_df, unchanged_count = materialize_with_count(
            digests_df.filter("raw_bytes = content.digest").selectExpr(
                *PATH_KEY, *state_exprs
            )
        )
        if unchanged_count < new_count:
            self._deliver(
                listing.read(new_df.join(unchanged_df, list(PATH_KEY), "left_anti"))
            )
        if unchanged_count:
            self.latest.replace(unchanged_df.select(*PATH_KEY), unchanged_df)

    def _retry(self, listing: FileListing) -> None:
        unread_df = self.latest.read().filter("unread").select(*PATH_KEY)
        retried_df = listing.read(
            listing.files.join(unread_df, list(PATH_KEY), "left_semi")
        )
        with cached(retried_df.filter("raw_bytes IS NOT NULL")) as recovered_df:
            if recovered_df.count():
                self._deliver(recovered_df)

    def _deliver(self, logs_df: DataFrame) -> None:
        deliveries_df = add_columns(
            logs_df,
            file_id=f"xxhash64(folder, file_name, {self.deliveries.loads})",
            arrived_at=utc_now(),
        )
        state_exprs = (
            f"{_FILE_VERSION} AS version",
            "raw_bytes IS NULL AS unread",
            f"{_CONTENT_FINGERPRINT} AS content",
        )
        self.deliveries.append(
            deliveries_df.selectExpr(*HAND_LOGS_SCHEMA, *state_exprs)
        )
        self._note_versions()

    def _note_versions(self) -> None:
        """Apply the last load to the state table. Runs after every load, so a crash leaves it at most one behind."""
        self.deliveries.finish_load()
        if (load_number := self.deliveries.loads) and not self.latest.has_batch(
            load_number
        ):
            versions_df = self.deliveries.last_load().select(
                *PATH_KEY, "version", "unread", "content"
            )
            self.latest.replace(versions_df.select(*PATH_KEY), versions_df, load_number)
