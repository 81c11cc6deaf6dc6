"""Timestamp, duration and UTC period helpers, all independent of the session time zone."""

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    upper,
    when,
)

from linepulse.functions.numbers import floor_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO-8601 with seconds and a UTC offset. A plain cast would also accept dates and naive timestamps.
_INSTANT_PATTERN = (
    r"\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:[Zz]|[+-]\d\d:\d\d)"
)
_MAX_UTC_OFFSET = 18 * HOUR


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, truncated to microseconds; return null for any other format."""
    return when(
        text.rlike(rf"^{_INSTANT_PATTERN}\z"), upper(text).try_cast("timestamp")
    )


def require_instant(value: datetime | str | None, setting: str) -> datetime:
    """Return a job setting as an aware datetime, requiring the same format as the data."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value
    if isinstance(value, str) and re.fullmatch(_INSTANT_PATTERN, value, re.ASCII):
        return datetime.fromisoformat(value.upper())
    raise ValueError(
        f"{setting} must be an instant such as 2025-01-31T00:00:00Z, not {value!r}"
    )


def text_bounds(after: datetime, until: datetime | None = None) -> tuple[str, str]:
    """Return lexicographic bounds covering a time range's timestamp strings in any UTC offset."""

    def format_date(time: datetime, offset: timedelta) -> str:
        ordinal = EPOCH.toordinal() + (time - EPOCH + offset) // DAY
        return (
            str(date.fromordinal(min(ordinal, date.max.toordinal())))
            if ordinal > 0
            else ""
        )

    last_day = "" if until is None else format_date(until, _MAX_UTC_OFFSET)
    return format_date(after, -_MAX_UTC_OFFSET), f"{last_day}~"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def shift(time: Column | str, offset: timedelta) -> Column:
    """Shift ``time`` by a fixed duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + micros(offset))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / micros(unit)


def period_number(time: Column | str, size: timedelta) -> Column:
    """Return the number of whole periods of length ``size`` between the epoch and ``time``."""
    return floor_divide(unix_micros(time), micros(size))


def period_start(time: Column | str, size: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned period of length ``size``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(size))))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return pmod(period_number(time, HOUR), lit(24)).cast("int")
