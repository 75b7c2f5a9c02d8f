"""Format and parse the success and failure logs of conversion sessions."""

from pyspark.sql import DataFrame

from feltmill.functions.sql import aliased, add_columns, named, struct
from feltmill.functions.text import first_match
from feltmill.operators.joins import lookup_join
from feltmill.parsing.split import IS_LOG
from feltmill.parsing.status import HAS_FAILED, IS_DONE
from feltmill.schema import PATH_KEY

SUCCESS_LOG = "success.txt"
FAILURE_LOG = "fail.txt"

# A line is "   DONE: <file name>" or "   FAIL: <file name> (<error type>: <message>)".
DONE_MARK = "   DONE: "
FAIL_MARK = "   FAIL: "
_DONE_LINE = rf"(?s)\A{DONE_MARK}(.*\.txt)\z"
_FAIL_LINE = rf"(?s)\A{FAIL_MARK}(?>(.*?\.txt) \()([A-Za-z]+):"


def build_log_lines(status: DataFrame) -> DataFrame:
    """Build the log line and target ``log_name`` for each converted or failed file."""
    return add_columns(
        status.filter(f"{IS_DONE} OR {HAS_FAILED}"),
        log_name=f"if({IS_DONE}, '{SUCCESS_LOG}', '{FAILURE_LOG}')",
        line_text=f"""if({IS_DONE},
            concat('{DONE_MARK}', file_name),
            concat('{FAIL_MARK}', file_name, ' (', detail, ')'))""",
    )


def get_latest_file_status(journal: DataFrame) -> DataFrame:
    """Return each file's latest status across all sessions, ignoring truncated and continuation lines."""
    lines = add_columns(
        journal,
        file_name="coalesce({}, {})".format(
            first_match("line_text", _DONE_LINE), first_match("line_text", _FAIL_LINE)
        ),
        error=first_match("line_text", _FAIL_LINE, 2),
    ).filter("file_name IS NOT NULL")
    last_success = "max(if(error IS NULL, started_at, NULL))"
    failure = f"if(error IS NULL, NULL, {struct('started_at', 'line_no', 'error')})"
    return lines.groupBy(*PATH_KEY).agg(
        *named(
            done_sessions="count(DISTINCT session_id) FILTER (WHERE error IS NULL)",
            failed_sessions="count(DISTINCT session_id) FILTER (WHERE error IS NOT NULL)",
            last_seen_at="max(started_at)",
            last_status=f"if({last_success} = max(started_at), 'done', 'failed')",
            last_error=f"max({failure}).error",
        )
    )


def get_resume_decisions(logs: DataFrame, journal: DataFrame) -> DataFrame:
    """Decide whether to ``skip`` each log file, ``retry`` it or convert it as ``new``.

    Only sessions that started at or after a file's arrival can have processed it, so a path that is
    redelivered after a successful conversion is converted again.
    """
    # A file name can itself contain ".txt (", so expand each failure line into all candidate names.
    line_body = f"substring(line_text, {len(DONE_MARK) + 1})"
    candidate_names = f"""transform(
        slice(split({line_body}, r'\\.txt \\('), 2, length(line_text)),
        (piece, i) -> concat(substring_index({line_body}, '.txt (', i + 1), '.txt'))"""
    attempts = journal.selectExpr(
        "folder",
        "started_at",
        *aliased(
            succeeded=f"startswith(line_text, '{DONE_MARK}')",
            file_name=f"""explode(CASE
                WHEN startswith(line_text, '{DONE_MARK}') THEN array({line_body})
                WHEN startswith(line_text, '{FAIL_MARK}') THEN {candidate_names}
            END)""",
        ),
    )
    latest_attempts = attempts.groupBy(*PATH_KEY).agg(
        *named(
            done_at="max(if(succeeded, started_at, NULL))", tried_at="max(started_at)"
        )
    )
    deliveries = logs.filter(IS_LOG).select("file_id", *PATH_KEY, "arrived_at")
    return lookup_join(deliveries, latest_attempts, PATH_KEY).selectExpr(
        "file_id",
        *PATH_KEY,
        """CASE
            WHEN done_at >= arrived_at THEN 'skip'
            WHEN tried_at >= arrived_at THEN 'retry'
            ELSE 'new'
        END AS decision""",
    )
