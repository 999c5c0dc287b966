"""Date and time helpers. All arithmetic is epoch-based, so day and hour boundaries are in UTC."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofweek,
    dayofyear,
    floor,
    lit,
    lpad,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from ullage.functions.values import as_column, floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A plain cast would also accept a bare year or a timestamp without a time zone.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Interpret a naive datetime as UTC rather than local time. Aware datetimes are unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time(), UTC)


def date_range(first: date, last: date) -> list[date]:
    """Return all dates from `first` to `last`, inclusive."""
    if first > last:
        raise ValueError(f"The first date {first} is after the last date {last}")
    return [first + offset * DAY for offset in range((last - first).days + 1)]


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor_div(unix_micros(ts), to_micros(period))


def period_start(period_index: Column | str, period: timedelta) -> Column:
    """Return the start timestamp of the period at `period_index`, counted from the epoch."""
    return timestamp_micros(as_column(period_index).cast("long") * to_micros(period))


def floor_time(ts: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to the start of its second, hour or other period."""
    return period_start(period_number(ts, period), period)


def whole_second(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(ts))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from `start` to `end` as a fractional number of units."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or an offset, truncated to seconds; null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), whole_second(text.try_cast("timestamp"))
    )


def sunday_week(day: Column | str) -> Column:
    """Return the two-digit week number, like `%U`. Days before the year's first Sunday get '00'."""
    week = floor((dayofyear(day) + 7 - dayofweek(day)) / 7)
    return lpad(week.cast("string"), 2, "0")


def duration_label(seconds: Column | str) -> Column:
    """A duration as the dashboard expects it: '1 hours 30 minutes', or ' 30 minutes'."""
    seconds = as_column(seconds)
    hours = floor(seconds / 3600)
    minutes = floor(seconds / 60) % 60
    hours_part = when(hours > 0, concat(hours.cast("string"), lit(" hours"))).otherwise(
        ""
    )
    return concat(hours_part, lit(" "), minutes.cast("string"), lit(" minutes"))
