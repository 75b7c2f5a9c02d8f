"""Conversion job: parse raw logs into typed rows and write them to a session folder.

    <destination>/<session id>/
        player_hands/first_hand_month=<yyyy-MM>/   converted rows, sorted by first-hand date and tournament
        file_status/                               validation status of every input file
        success.txt/                               one line per converted file
        fail.txt/                                  one line per failed file, if any
        quarantine/                                invalid files and their raw bytes, if any
        FINISHED                                   completion marker, written last

The logs are read twice because output name collisions can only be resolved once all files are validated.
The second pass repartitions a large source into small tasks and sorts within each partition.
The converted rows are never shuffled.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.clock import format_month, utc_now
from feltmill.functions.sql import literal
from feltmill.operators.joins import anti_join_ids
from feltmill.parsing.convert import convert_logs, with_lineage
from feltmill.parsing.journal import FAILURE_LOG, SUCCESS_LOG, build_log_lines
from feltmill.parsing.status import (
    IS_COLLISION,
    IS_FAULTY,
    inspect_files,
    flag_name_collisions,
)
from feltmill.schema import ARCHIVE_SCHEMA
from feltmill.sources.converted import ROWS_TABLE
from feltmill.sources.logs import read_logs
from feltmill.sources.scratch import materialize
from feltmill.sources.sinks import (
    Session,
    run_concurrently,
    write_with_metrics,
    write_table,
)
from feltmill.sources.tables import repartition_large_logs, read_table

STATUS_TABLE = "file_status"
QUARANTINE_TABLE = "quarantine"

SESSION_SCHEMA = {
    **ARCHIVE_SCHEMA,
    "file_id": "bigint",
    "first_hand_date": "date",
    "first_hand_month": "string",
}

# Each task's file spans a whole month, so min/max id statistics cannot prune it, but a Bloom filter can. Parquet
# only writes one for columns without dictionary encoding, and keeps the smallest candidate that fits a row group.
_TOURNAMENT_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#tourn_id": "true",
    "parquet.enable.dictionary#tourn_id": "false",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(128 << 10),
    "parquet.bloom.filter.candidates.number#tourn_id": "8",
}


def convert_source(
    spark: SparkSession,
    source: str,
    destination: str,
    session_id: str | None = None,
    lenient: bool = False,
) -> Session:
    """Convert a folder of ``HH*.txt`` files, or a table of delivered files, into a new session.

    An invalid hand quarantines its whole file but never fails the run.
    """
    logs = read_logs(spark, source)
    session = Session.new(spark, destination, session_id)
    with session.writing() as folder:
        write_conversion(logs, folder, session.session_id, lenient)
    return session


def read_session_rows(session: Session) -> DataFrame:
    """Read the converted rows of a finished session."""
    return read_table(session.spark, session.folder(ROWS_TABLE), SESSION_SCHEMA)


def write_conversion(
    logs: DataFrame, folder: str, session_id: str, lenient: bool = False
) -> DataFrame:
    """Write a session's output to ``folder`` and return the persisted file status table."""

    def write_rows(accepted_logs: DataFrame) -> None:
        rows = with_lineage(
            convert_logs(repartition_large_logs(accepted_logs), lenient),
            literal(session_id),
            utc_now(),
        )
        output_rows = rows.selectExpr(
            *ARCHIVE_SCHEMA,
            "file_id",
            "first_hand_date",
            f"{format_month('first_hand_date')} AS first_hand_month",
        )
        sort_keys = (
            "first_hand_month",
            "first_hand_date",
            "tourn_id",
            "file_id",
            "source_row",
        )
        write_table(
            output_rows.sortWithinPartitions(*sort_keys),
            f"{folder}/{ROWS_TABLE}",
            sort_keys[:1],
            **_TOURNAMENT_BLOOM_FILTER_OPTIONS,
        )

    return write_validation_results(logs, folder, write_rows)


def write_validation_results(
    logs: DataFrame,
    folder: str,
    *extra_writers: Callable[[DataFrame], None],
    **extra_columns: str,
) -> DataFrame:
    """Write the file status, success log, failure log and quarantine, and return the persisted status.

    ``extra_writers`` run concurrently with the last three writes and receive the logs not rejected for a name collision.
    ``extra_columns`` are added to the status table, as in :func:`~feltmill.parsing.status.inspect_files`.
    """
    inspected_files = materialize(inspect_files(logs, **extra_columns))
    status, failure_counts = write_with_metrics(
        flag_name_collisions(inspected_files),
        f"{folder}/{STATUS_TABLE}",
        faulty=f"count_if({IS_FAULTY})",
        collided=f"count_if({IS_COLLISION})",
    )
    accepted_logs = anti_join_ids(
        logs, status.filter(IS_COLLISION), "file_id", failure_counts["collided"]
    )

    def write_log(name: str) -> None:
        lines = (
            build_log_lines(status)
            .filter(f"log_name = '{name}'")
            .sortWithinPartitions("folder", "file_name")
        )
        lines.select("line_text").write.text(f"{folder}/{name}")

    write_tasks = [
        *(partial(writer, accepted_logs) for writer in extra_writers),
        partial(write_log, SUCCESS_LOG),
    ]
    if any(failure_counts.values()):
        write_tasks.append(partial(write_log, FAILURE_LOG))
    if failure_counts["faulty"]:
        write_tasks.append(
            partial(
                write_table,
                inspected_files.filter(IS_FAULTY),
                f"{folder}/{QUARANTINE_TABLE}",
            )
        )
    run_concurrently(logs.sparkSession, *write_tasks)
    return status
