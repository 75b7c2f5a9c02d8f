"""Streaming file sources and helpers for running ``foreachBatch`` queries on them."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feltmill.functions.sql import literal
from feltmill.schema import ARCHIVE_SCHEMA, HAND_LOGS_SCHEMA, to_ddl
from feltmill.sources import files
from feltmill.sources.converted import read_sessions
from feltmill.sources.logs import LogIngestor
from feltmill.sources.sinks import FINISHED_MARKER_GLOB, Session
from feltmill.sources.tables import is_table

BatchHandler = Callable[[DataFrame, int], None]

# Micro-batch size limits when processing a backlog: bytes for a table source, whole sessions for a session source.
MAX_BATCH_BYTES = 64 * 2**30
MAX_BATCH_SESSIONS = 32

# By default Spark ignores files over a week older than the newest it has seen. Effectively disable that limit.
_MAX_FILE_AGE = "36500d"


def read_log_stream(
    spark: SparkSession, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet table of raw log files as a stream."""
    return _read_table_stream(spark, table, HAND_LOGS_SCHEMA, batch_bytes)


def read_row_stream(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the given columns from a Parquet table of converted rows as a stream.

    Spark cannot prune columns based on what the batch handler uses, so they are selected here.
    """
    return _read_table_stream(
        spark, table, {name: ARCHIVE_SCHEMA[name] for name in columns}, batch_bytes
    )


def follow(
    stream: DataFrame,
    handler: BatchHandler,
    state_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, checkpointing to ``<state_folder>/_progress``.

    If ``every`` is a trigger interval such as ``5 minutes``, the query runs until it is stopped. Otherwise
    it terminates once all available data has been processed.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{state_folder}/_progress")
        .trigger(**trigger)
        .start()
    )


def run_row_stream(
    spark: SparkSession,
    source: str,
    columns: Sequence[str],
    handler: BatchHandler,
    state_folder: str,
    every: str | None = None,
) -> None:
    """Run :func:`follow` on ``columns`` of a converted table or a directory of sessions, and await termination.

    For sessions, the stream reads the marker files, so each session is processed in full and only once finished.
    """
    if is_table(source):
        follow(
            read_row_stream(spark, source, columns), handler, state_folder, every
        ).awaitTermination()
        return

    def process_sessions(marker_paths: DataFrame, batch_id: int) -> None:
        sessions = [
            Session(spark, source, path.split("/")[-2])
            for (path,) in marker_paths.collect()
        ]
        handler(read_sessions(spark, sessions).select(*columns), batch_id)

    reader = spark.readStream.options(
        maxFilesPerTrigger=MAX_BATCH_SESSIONS, maxFileAge=_MAX_FILE_AGE
    )
    markers = reader.text(
        f"{files.escape_glob(source)}/{FINISHED_MARKER_GLOB}", wholetext=True
    )
    paths = markers.selectExpr(files.decode_uri_expr("_metadata.file_path"))
    follow(paths, process_sessions, state_folder, every).awaitTermination()


def run_log_stream(
    spark: SparkSession,
    sources: Sequence[str],
    handler: BatchHandler,
    state_folder: str,
    every: str | None = None,
) -> None:
    """Run :func:`follow` on one table of raw logs or on directories of ``HH*.txt`` files, and await termination.

    Spark's file source reads each path only once. For directories, each new file version is therefore first
    appended to the ``<state_folder>/deliveries`` table, which the stream then reads.
    """
    if len(sources) == 1 and is_table(sources[0]):
        follow(
            read_log_stream(spark, sources[0]), handler, state_folder, every
        ).awaitTermination()
        return
    ingestor = LogIngestor(spark, sources, state_folder)
    poll_seconds = (
        every
        and spark.sql(
            f"SELECT double(timestamp_seconds(0) + INTERVAL {literal(every)})"
        ).first()[0]
    )
    ingestor.poll()
    query = follow(
        read_log_stream(spark, ingestor.deliveries.path), handler, state_folder, every
    )
    try:
        while query.awaitTermination(poll_seconds) is False:
            ingestor.poll()
    finally:
        query.stop()


def _read_table_stream(
    spark: SparkSession, path: str, columns: Mapping[str, str], batch_bytes: int
) -> DataFrame:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"source {path!r} does not exist")
    reader = spark.readStream.schema(to_ddl(columns)).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    if files.is_folder(spark, path):
        return reader.parquet(files.escape_glob(path), recursiveFileLookup=True)
    # Spark can only stream directories, so read a single-file table from its parent with a glob filter.
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return reader.option("pathGlobFilter", files.escape_glob(name)).parquet(
        files.escape_glob(parent)
    )
