"""UTC date and timestamp helpers, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
FRACTION = r"(?:\.[0-9]+)?"
ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime.

    Collecting a timestamp directly would return it in the driver's local time zone.
    """
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def month_number(date: str) -> str:
    """Return a date's month as a yyyyMM integer (e.g. 201809), safe to collect for any year."""
    return f"(year({date}) * 100 + month({date}))"


def days_between(start: str, end: str) -> str:
    """Return the number of UTC calendar days from ``start`` to ``end``."""
    return f"datediff({utc_date(end)}, {utc_date(start)})"


def hours_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_HOUR})"


def parse_iso_time(text: str) -> str:
    """Parse an ISO date with optional time, fractional seconds and offset; null if invalid.

    The format is checked first because a plain cast also accepts ``2018`` or ``12:30``.
    """
    timestamp_pattern = f"{DATE}[T ]{TIME_OF_DAY}{FRACTION}"
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'^{timestamp_pattern}{ZONE}\z' THEN {text}
        WHEN {text} RLIKE r'^{timestamp_pattern}\z' THEN concat({text}, 'Z')
        WHEN {text} RLIKE r'^{DATE}\z' THEN concat({text}, 'T00:00:00Z')
    END AS timestamp)"""


def parse_plain_time(text: str) -> str:
    """Parse a UTC timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; null if invalid."""
    matches = rf"{text} RLIKE r'^{DATE} {TIME_OF_DAY}\z'"
    return f"try_cast(CASE WHEN {matches} THEN concat({text}, 'Z') END AS timestamp)"
