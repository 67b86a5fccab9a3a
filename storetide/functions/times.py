"""Expressions for wall-clock timestamps and calendar periods.

Sensors report local time without a time zone. Spark's ``date_trunc``, ``date_format`` and
``timestamp_diff`` convert such values through the session time zone, which shifts timestamps that
fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storetide.functions.columns import as_column

# The only accepted formats: yyyy-MM-dd and yyyy-MM-dd HH:mm:ss.
DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"

SECONDS_BEFORE_1970 = 62_135_596_800


def parse_timestamp(text: Column | str) -> Column:
    """Trim spaces and parse ``text`` as a timestamp; null if malformed or out of range."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    """Parse ``text`` as a date without trimming; null if malformed or out of range."""
    return F.when(as_column(text).rlike(DATE_PATTERN), as_column(text).try_cast("date"))


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def at_hour(day: Column | str, hour: Column | int) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return as_column(day).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(date_of(timestamp), F.hour(timestamp))


def ten_minute_slot(timestamp: Column | str) -> Column:
    """Return the ten-minute slot of the day as a string, e.g. ``02:40`` for 02:47:09."""
    hour = F.lpad(F.hour(timestamp).cast("string"), 2, "0")
    return F.concat(
        hour, F.lit(":"), F.floor(F.minute(timestamp) / 10).cast("string"), F.lit("0")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed whole seconds; negative if ``end`` is before ``start``."""
    return (as_column(end) - as_column(start)).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed whole minutes, truncated toward zero."""
    return (seconds_between(start, end) / 60).cast("long")


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(_epoch(), timestamp)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert the result of :func:`epoch_seconds` back to a wall-clock timestamp."""
    return _epoch() + as_column(seconds).cast("interval second")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    return ((as_column(timestamp) - _epoch()).cast("decimal(18, 6)") * 1_000_000).cast(
        "long"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert the result of :func:`epoch_micros` back to a wall-clock timestamp."""
    return from_epoch_seconds(micros.cast("decimal(19)") / 1_000_000)


def to_event_time(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to the time-zone-aware type that watermarks require.

    Watermarks start at 1970 and would drop earlier rows, so values are offset to map year 1 to 1970.
    """
    return F.timestamp_seconds(epoch_seconds(timestamp) + SECONDS_BEFORE_1970)


def from_event_time(event_time: Column | str) -> Column:
    """Convert the result of :func:`to_event_time` back to a wall-clock timestamp."""
    return from_epoch_seconds(F.unix_seconds(event_time) - SECONDS_BEFORE_1970)


def week_start_sunday(day: Column | str) -> Column:
    """Return the first day of the Sunday-to-Saturday week containing the date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_start_monday(day: Column | str) -> Column:
    """Return the first day of the Monday-to-Sunday week containing the date."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing the date."""
    return F.trunc(day, "month")
