"""Timestamp parsing and conversion, and date and hour labels for reports.

Wall-clock times use ``TIMESTAMP_NTZ`` and instants use ``TIMESTAMP``. Conversions between them
use epoch arithmetic because casts would depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialtally.functions.constants import typed_literal
from dialtally.functions.text import matches, strip

IST_OFFSET = timedelta(hours=5, minutes=30)
IST = timezone(IST_OFFSET, "IST")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_UNPADDED_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
# A UTC offset's hours and minutes must total less than 24 hours.
_ZONE = r"(?:Z|[+-](?:(?:[01]\d|2[0-2]):\d\d|23:[0-5]\d))"
_HOUR_LABELS = [
    f"{hour or 12:02d}:00:00 {am_pm}" for am_pm in ("AM", "PM") for hour in range(12)
]
_TWELVE_HOUR_TIME = r"\A0?([1-9]|(?<!0)1[0-2]):([0-5]\d):[0-5]\d ([AaPp][Mm])\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are treated as UTC, not system local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP`` literal."""
    return F.lit(as_utc(dt))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("DATE")


def ntz_epoch_seconds(timestamp_ntz: Column, number_type: str = "BIGINT") -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to wall-clock seconds since 1970-01-01 00:00."""
    return (timestamp_ntz - F.expr(_EPOCH)).cast(number_type)


def strict_clock(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``TIMESTAMP_NTZ``, returning null if invalid."""
    return F.when(matches(text, f"{_DATE} {_TIME}"), text.try_cast("TIMESTAMP_NTZ"))


def lenient_clock(text: Column) -> Column:
    """Parse like :func:`strict_clock`, but also accept a ``T`` separator and unpadded fields."""
    matches_format = matches(text, rf"{_UNPADDED_DATE}[T ]\d\d?:\d\d?:\d\d?")
    return F.when(matches_format, text.try_cast("TIMESTAMP_NTZ"))


def parse_iso_ignoring_offset(text: Column) -> Column:
    """Parse an ISO date or datetime as a UTC timestamp, ignoring any offset."""
    matches_format = matches(text, rf"{_DATE}(?:[T ]{_TIME}(?:\.\d+)?{_ZONE}?)?")
    timestamp_ntz = F.regexp_replace(text, rf"{_ZONE}\z", "").try_cast("TIMESTAMP_NTZ")
    return F.when(
        matches_format,
        F.timestamp_seconds(ntz_epoch_seconds(timestamp_ntz, "DECIMAL(18,6)")),
    )


def parse_iso_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(matches(text, _DATE), text.try_cast("DATE"))


def date_label(day: Column) -> Column:
    """Format a date for the rollup, e.g. ``05-01-2024``."""
    return F.date_format(day, "dd-MM-yyyy")


def display_date(day: Column) -> Column:
    """Format a date for the dashboard, e.g. ``05 Jan 2024``."""
    return F.date_format(day, "dd MMM yyyy")


def parse_date_label(label: Column) -> Column:
    """Trim and parse a day-month-year or year-month-day label, returning null if invalid."""
    year = "((?!0000)[0-9]{4})"
    day_or_month = "([0-9][0-9]?)"
    # Trim and reorder to year-first in one pass. Non-matching text is reduced to two hyphens.
    pattern = rf"(?Us)\A(?:\s*+(?:{day_or_month}-{day_or_month}-{year}|{year}-{day_or_month}-{day_or_month})\s*+\z|.*)"
    return F.regexp_replace(label, pattern, "$3$4-$2$5-$1$6").try_cast("DATE")


def hour_label(hour: Column) -> Column:
    """Format an hour (0-23) for the rollup, e.g. ``03:00:00 PM``."""
    return F.get(typed_literal(_HOUR_LABELS, "ARRAY<STRING>"), hour)


def parse_hour_label(label: Column) -> Column:
    """Trim and parse a 12-hour time label into an hour (0-23), returning null if invalid."""
    hour_lookup = typed_literal(
        {text: hour for hour, text in enumerate(_HOUR_LABELS)}, "MAP<STRING, INT>"
    )
    hour_12 = F.nullif(
        F.regexp_extract(strip(label), _TWELVE_HOUR_TIME, 1), F.lit("")
    ).cast("INT")
    hour_24 = hour_12 % 12 + F.when(label.ilike("%PM%"), 12).otherwise(0)
    return F.coalesce(F.try_element_at(hour_lookup, label), hour_24)


def display_hour(label: Column) -> Column:
    """Format an hour label for the dashboard, e.g. ``3:00 PM``. Invalid labels are unchanged."""
    text = strip(label)
    formatted = F.upper(F.regexp_replace(text, _TWELVE_HOUR_TIME, "$1:$2 $3"))
    return F.when(text.rlike(_TWELVE_HOUR_TIME), formatted).otherwise(label)
