"""Resume interrupted conversions using the journal of previous sessions."""

from pyspark.sql import DataFrame

from feltmill.functions.clock import utc_now
from feltmill.functions.sql import add_columns, literal
from feltmill.operators.joins import anti_join_ids
from feltmill.operators.running import with_running_aggregates
from feltmill.parsing.journal import build_log_lines, get_resume_decisions
from feltmill.plans.convert import STATUS_TABLE, write_conversion
from feltmill.schema import JOURNAL_SCHEMA
from feltmill.sources import files
from feltmill.sources.partitioned import ParquetTable
from feltmill.sources.scratch import materialize
from feltmill.sources.sinks import Session, write_table

SESSION_JOURNAL = "journal"

_LINE_KEY = ("session_id", "folder", "log_name", "line_no")


def resume_conversion(
    logs: DataFrame, journal: ParquetTable, destination: str
) -> DataFrame:
    """Convert all log files not marked complete in the journal, in a single new session.

    Returns each log file's ``decision`` and, unless skipped, its ``status`` and ``player_rows``.

    A session is published together with its own journal entries, which are then appended to the main
    journal. If a run is interrupted between these steps, the next run appends them first. A file is therefore
    never marked complete without its rows, and never reprocessed once they are persisted.
    """
    spark = logs.sparkSession
    _sync_journal(journal, Session.finished_in(spark, destination))
    decisions = materialize(get_resume_decisions(logs, journal.read()))
    pending_logs = anti_join_ids(logs, decisions.filter("decision = 'skip'"), "file_id")

    session = Session.new(spark, destination)
    started_at = utc_now()
    with session.writing() as folder:
        lines = build_log_lines(
            write_conversion(pending_logs, folder, session.session_id)
        )
        numbered_lines = with_running_aggregates(
            lines.select("folder", "log_name", "file_id", "line_text"),
            ["folder", "log_name"],
            ["file_id"],
            sums={"line_no": "1"},
        )
        entries = add_columns(
            numbered_lines,
            session_id=literal(session.session_id),
            started_at=started_at,
        )
        write_table(entries.select(*JOURNAL_SCHEMA), f"{folder}/{SESSION_JOURNAL}")
    journal.append(session.table(SESSION_JOURNAL))

    outcomes = session.table(STATUS_TABLE).select("file_id", "status", "player_rows")
    return decisions.join(outcomes, "file_id", "left")


def _sync_journal(journal: ParquetTable, sessions: list[Session]) -> None:
    """Backfill missing journal entries. Every run syncs first, so only the latest session can be missing."""
    journal.finish_load()
    for session in reversed(sessions):
        if files.exists(session.spark, f"{session.path}/{SESSION_JOURNAL}"):
            journal.append_new(session.table(SESSION_JOURNAL), _LINE_KEY)
            return
