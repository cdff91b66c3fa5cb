"""Timestamp, time zone and date expressions.

Instants are ``TIMESTAMP`` and wall-clock times are ``TIMESTAMP_NTZ``. Every conversion uses epoch
values instead of casts, because a cast would depend on the session's time zone.
"""

from voltledger.functions.numbers import floor_div

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
QUARTER_SECONDS = 900
SLOTS_PER_DAY = 96
HOURS_PER_WEEK = 168

# Sentinels for open-ended ranges: before the year 1 and after the year 9999 in every time zone.
MIN_TIMESTAMP = "timestamp_seconds(-63000000000L)"
MAX_TIMESTAMP = "timestamp_seconds(254000000000L)"

# Source timestamps use the RFC 1123 format: "Tue, 02 Apr 2024 08:05:09 GMT".
_SOURCE_TIME_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d? \w{3} (?!0000)\d{4} \d\d:\d\d:\d\d GMT\z"
)
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds elapsed between two timestamps."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def local_seconds(timestamp: str, timezone: str) -> str:
    """Convert ``timestamp`` to local epoch seconds. An unknown ``timezone`` fails the job."""
    return f"unix_seconds(from_utc_timestamp({timestamp}, {timezone}))"


def seconds_to_wall_clock(seconds: str) -> str:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``."""
    return f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def seconds_to_date(seconds: str) -> str:
    """Convert epoch seconds to a date; much cheaper than casting a ``TIMESTAMP_NTZ``."""
    return f"date_from_unix_date(int({floor_div(seconds, DAY_SECONDS)}))"


def utc_clock(timestamp: str) -> str:
    """Convert ``timestamp`` to UTC wall-clock time, truncated to seconds."""
    return seconds_to_wall_clock(f"unix_seconds({timestamp})")


def wall_clock(timestamp: str, timezone: str) -> str:
    """Convert ``timestamp`` to wall-clock time in ``timezone``, truncated to seconds."""
    return seconds_to_wall_clock(local_seconds(timestamp, timezone))


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return seconds_to_date(f"unix_seconds({timestamp})")


def local_date(timestamp: str, timezone: str) -> str:
    """Return the date of ``timestamp`` in ``timezone``."""
    return seconds_to_date(local_seconds(timestamp, timezone))


def utc_midnight(date: str) -> str:
    """Return the timestamp at the start of ``date`` in UTC."""
    return f"timestamp_seconds(unix_date({date}) * {DAY_SECONDS}L)"


def local_midnight(date: str, timezone: str) -> str:
    """Return the timestamp at the start of ``date`` in ``timezone``."""
    return f"to_utc_timestamp({utc_midnight(date)}, {timezone})"


def is_weekend(date: str) -> str:
    """Check whether ``date`` is a Saturday or Sunday."""
    return f"(weekday({date}) >= 5)"


def days_in_range(start: str, end: str) -> str:
    """Count the calendar days from ``start`` to ``end``, inclusive."""
    return f"(datediff({end}, {start}) + 1L)"


def weekend_days_in_range(start: str, end: str) -> str:
    """Count the weekend days from ``start`` to ``end``, inclusive, without enumerating dates."""

    def weekend_days_before(epoch_day: str) -> str:
        since_monday = f"({epoch_day} + 3)"
        return f"(2 * {floor_div(since_monday, 7)} + greatest(pmod({since_monday}, 7) - 5, 0))"

    count_through_end = weekend_days_before(f"unix_date({end}) + 1")
    return f"({count_through_end} - {weekend_days_before(f'unix_date({start})')})"


def slot_of_day(local_time: str) -> str:
    """Return the 15-minute slot of the day (0 to 95) for a wall-clock time."""
    return f"(hour({local_time}) * 4 + minute({local_time}) DIV 15)"


def slot_label(slot: str) -> str:
    """Format the start of a 15-minute slot as ``HH:MM``."""
    return f"concat(lpad(string({slot} DIV 4), 2, '0'), ':', lpad(string({slot} % 4 * 15), 2, '0'))"


def parse_source_time(text: str) -> str:
    """Parse an RFC 1123 string to a timestamp; null for other formats and invalid dates or times.

    Spark cannot parse weekday names, so the pattern starts after the weekday.
    """
    parsed = f"try_to_timestamp(substr({text}, 6), 'd MMM yyyy HH:mm:ss O')"
    return f"CASE WHEN {text} RLIKE r'{_SOURCE_TIME_PATTERN}' THEN {parsed} END"


def format_source_time(timestamp: str) -> str:
    """Format a timestamp as an RFC 1123 string."""
    date_part = f"date_format({utc_date(timestamp)}, 'EEE, dd MMM yyyy')"
    return f"concat({date_part}, substr(string({utc_clock(timestamp)}), 11, 9), ' GMT')"


def parse_iso_date(text: str) -> str:
    """Parse a strict ``YYYY-MM-DD`` string to a date; null for other formats and invalid dates."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
