"""Column expressions for local time and timetable time.

Instants are epoch seconds. *Wall-clock seconds* count from 1970-01-01 00:00 in local time. Doing
the arithmetic on these integers keeps every result independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    greatest,
    lit,
    lpad,
    minute,
    pmod,
    replace,
    struct,
    substring,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    trim,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

HOUR = 3_600
DAY = 86_400

# H:MM:SS with optional padding. Hours of 24 or more are past midnight at the end of the service day.
_SCHEDULE_TIME_PATTERN = r"\A *[0-9]{1,3}:[0-5][0-9]:[0-5][0-9] *\z"


def epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to epoch seconds. Reject naive datetimes, which depend on the system time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return int(dt.timestamp())


def floor_to(seconds: Column, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return seconds - pmod(seconds, lit(step))


def epoch_to_local_seconds(instant: Column, timezone: Column) -> Column:
    """Convert epoch seconds to wall-clock seconds in the given time zone."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(instant), timezone))


def local_to_epoch_seconds(wall: Column, timezone: Column) -> Column:
    """Convert wall-clock seconds in the given time zone to epoch seconds.

    A time in a DST gap shifts forward by the gap's length; an ambiguous time resolves to its first occurrence.
    """
    return unix_seconds(to_utc_timestamp(timestamp_seconds(wall), timezone))


def date_of(seconds: Column) -> Column:
    """Return the local date for wall-clock seconds, or the UTC date for epoch seconds."""
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def local_date(instant: Column, timezone: Column) -> Column:
    """Convert epoch seconds to a date in the given time zone."""
    return date_of(epoch_to_local_seconds(instant, timezone))


def hour_of(seconds: Column) -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.hour(_naive_timestamp(seconds))


def format_datetime(seconds: Column) -> Column:
    """Format seconds as a datetime string, e.g. ``2024-03-01 08:05:09``."""
    return _naive_timestamp(seconds).cast("string")


def utc_text(instant: Column) -> Column:
    """Format epoch seconds as an ISO 8601 UTC string, e.g. ``2024-03-01T08:05:09Z``."""
    return concat(replace(format_datetime(instant), lit(" "), lit("T")), lit("Z"))


def time_text(seconds: Column) -> Column:
    """Format the time of day as ``HH:MM:SS``, wrapping at midnight: 25 h 10 min becomes ``01:10:00``."""
    return substring(format_datetime(seconds), -8, 8)


def clock_label(wall: Column) -> Column:
    """Format wall-clock seconds as a 12-hour time for riders, e.g. ``3:04 PM``."""
    timestamp = _naive_timestamp(wall)
    hour = F.hour(timestamp)
    return concat(
        ((hour + 11) % 12 + 1).cast("string"),
        lit(":"),
        lpad(minute(timestamp).cast("string"), 2, "0"),
        when(hour < 12, " AM").otherwise(" PM"),
    )


def day_label(day: Column) -> Column:
    """Format a date for chart axes, e.g. ``05 Mar``."""
    return date_format(day, "dd MMM")


def is_weekend(day: Column) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def is_blank(text: Column) -> Column:
    """Check whether a timetable time is null or blank, which indicates an untimed stop."""
    return text.isNull() | (trim(text) == "")


def is_malformed(text: Column) -> Column:
    """Check whether a timetable time is present but cannot be parsed."""
    return ~is_blank(text) & ~text.rlike(_SCHEDULE_TIME_PATTERN)


def schedule_seconds(text: Column) -> Column:
    """Parse a timetable time to seconds since the service day's midnight, or null if blank or malformed."""
    trimmed = trim(text)
    hours = substring_index(trimmed, ":", 1).try_cast("int")
    minutes = substring(trimmed, -5, 2).try_cast("int")
    seconds = substring(trimmed, -2, 2).try_cast("int")
    return when(
        text.rlike(_SCHEDULE_TIME_PATTERN), hours * HOUR + minutes * 60 + seconds
    )


def arrival_delay(
    instant: Column, day: Column, scheduled_seconds: Column, timezone: Column
) -> Column:
    """Return the delay in seconds of an arrival observed on the local date ``day``.

    Pings have no service date, so the scheduled time is evaluated on the previous, same and next
    day, and the closest candidate is used; ties resolve to the earlier day. Each candidate is
    converted separately because a day with a DST transition is not 86,400 seconds long.
    """
    scheduled_local = unix_date(day).cast("bigint") * DAY + scheduled_seconds % DAY
    candidate_delays = [
        instant - local_to_epoch_seconds(scheduled_local + offset, timezone)
        for offset in (-DAY, 0, DAY)
    ]
    nearest = greatest(
        *(struct((-F.abs(d)).alias("fit"), d.alias("delay")) for d in candidate_delays)
    )
    return nearest["delay"].cast("double")


def _naive_timestamp(seconds: Column) -> Column:
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
