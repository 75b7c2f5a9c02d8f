"""``timestamp_ntz`` arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session
time zone, which shifts wall-clock times in that zone's spring DST gap. These helpers avoid the shift.
"""

from datetime import UTC, datetime

SITE_ZONE = "America/New_York"

# All hands are stored at a fixed UTC offset, so subtracting two timestamps gives the elapsed time.
ARCHIVE_ZONE = "+01:00"


def parse_timestamp(text: str) -> str:
    """Parse a ``yyyy/MM/dd H:m:s`` string as a timestamp, returning null for an invalid date or time."""
    return f"try_cast(replace({text}, '/', '-') AS timestamp_ntz)"


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return (
        f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({micros}) * INTERVAL 1 MICROSECOND)"
    )


def utc_now() -> str:
    """Return the current UTC time as a literal, so it is constant across tasks and retries."""
    return f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}'"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(CAST({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def eastern_to_cet(timestamp: str) -> str:
    """Convert a timestamp from the site's US Eastern time to fixed UTC+1.

    Ambiguous times in the autumn DST overlap resolve to the first occurrence. Times in the spring DST
    gap are clamped to the end of the gap: only they would convert to a later time than the next full hour.
    """
    zones = f"'{SITE_ZONE}', '{ARCHIVE_ZONE}'"
    next_hour = f"{truncate_to_hour(timestamp)} + INTERVAL 1 HOUR"
    return f"least(convert_timezone({zones}, {timestamp}), convert_timezone({zones}, {next_hour}))"


def intervals_between(start: str, end: str, interval: str) -> str:
    """Count whole intervals, such as ``30 MINUTE``, between two timestamps, truncating toward zero."""
    return f"(({end} - {start}) div INTERVAL {interval})"


def intervals_since_epoch(timestamp: str, interval: str = "1 MICROSECOND") -> str:
    """Convert a timestamp to a sortable integer: the number of whole intervals since 0001-01-01."""
    return intervals_between("TIMESTAMP_NTZ '0001-01-01 00:00:00'", timestamp, interval)


def format_day(timestamp: str, pattern: str) -> str:
    """Format the date part of a timestamp with a ``date_format`` pattern."""
    return f"date_format(CAST({timestamp} AS date), '{pattern}')"


def format_month(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM``."""
    return format_day(timestamp, "yyyy-MM")


# Minutes the owner's local time is ahead of archive time. Unlike a zone abbreviation, this is unambiguous.
OFFSET_MINUTES = intervals_between("hand_time_cet", "hand_time_local", "1 MINUTE")
