"""Timezone-naive date and time expressions, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from datetime import datetime

# A fixed timestamp, or a SQL expression for a timestamp that varies by row or by query.
Clock = datetime | str

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?\z"


def timestamp_literal(moment: datetime) -> str:
    if moment.tzinfo is not None:
        raise ValueError(
            f"Expected a wall-clock time without a zone, got {moment.isoformat()}."
        )
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def as_of_to_sql(as_of: Clock) -> str:
    return timestamp_literal(as_of) if isinstance(as_of, datetime) else as_of


def parse_timestamp(text: str) -> str:
    """Parse an ISO date with an optional time. Return null for any other input.

    A plain cast would also accept a year on its own and silently drop a time zone offset.
    """
    return (
        f"if({text} RLIKE r'{_ISO_TIMESTAMP}', try_cast({text} AS timestamp_ntz), NULL)"
    )


def day_of(moment: str) -> str:
    return f"cast({moment} AS date)"


def week_start(moment: str) -> str:
    """Truncate a timestamp to the Monday of its week."""
    return f"trunc({day_of(moment)}, 'week')"


def month_of(moment: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc({day_of(moment)}, 'month')"


def count_day_boundaries(start: str, end: str) -> str:
    """Count the day boundaries between two timestamps: 23:59 to 00:01 counts as one."""
    return f"cast(datediff({day_of(end)}, {day_of(start)}) AS bigint)"


def count_hour_boundaries(start: str, end: str) -> str:
    """Count the hour boundaries between two timestamps: 10:59 to 11:01 counts as one, 10:01 to 10:59 as zero."""
    return f"({count_day_boundaries(start, end)} * 24 + hour({end}) - hour({start}))"


def elapsed_micros(start: str, end: str) -> str:
    return (
        f"cast(cast({end} - {start} AS decimal(18, 6)) * {MICROS_PER_SECOND} AS bigint)"
    )


def elapsed_hours(start: str, end: str) -> str:
    return f"({elapsed_micros(start, end)} / {MICROS_PER_HOUR})"


def time_bucket(moment: str, seconds: int) -> str:
    """Return the index of the fixed-width time bucket containing ``moment``. Indexes increase with time."""
    return f"({elapsed_micros(timestamp_literal(datetime.min), moment)} div {seconds * MICROS_PER_SECOND})"
