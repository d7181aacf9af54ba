"""UTC timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# Capture groups: the timestamp up to minutes, the seconds, and any offset except a trailing +HH.
# The last alternative matches any other input without capturing.
_EXPORT_TIMESTAMP_PATTERN = (
    r"(?s)\A(?:\s*(\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d)(?::(\d\d(?:\.\d+)?))?"
    r" ?(?:([+-]\d\d(?::?\d\d)?)|Z)??(?:\+\d\d)?\s*|.*)\z"
)


def parse_export_time(text: Column) -> Column:
    """Parse a year-first export timestamp; null for any other format.

    A trailing ``+HH`` is ignored and the rest is treated as UTC, so ``10:00:00+07`` stays 10:00.
    Any other offset is applied: ``10:00:00+07:00`` becomes 03:00.
    """
    with_zone = F.regexp_replace(text, _EXPORT_TIMESTAMP_PATTERN, "$1:$2 UTC$3")
    return F.replace(with_zone, F.lit(": "), F.lit(":00 ")).try_cast("timestamp")


def iso_instant(text: str) -> datetime:
    """Parse an ISO date or timestamp from an argument or folder name, defaulting to UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).cast("timestamp")
