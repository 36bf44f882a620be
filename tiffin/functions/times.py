"""Arithmetic on `timestamp_ntz` that is independent of the session time zone.

`date_trunc`, `date_format` and `unix_micros` first convert to a timezone-aware timestamp, which
shifts any value in a daylight-saving gap. These expressions use intervals and casts instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_sub,
    lit,
    lpad,
    pmod,
    regexp_extract,
    substring,
    weekday,
    when,
)

# TIME_FLOOR is the initial load watermark (exclusive). Current versions are valid until OPEN_END.
TIME_FLOOR = datetime(1980, 1, 1)
OPEN_END = datetime(2099, 12, 31)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
QUARTER_HOUR = timedelta(minutes=15)

_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"


def literal(value: datetime | int) -> Column:
    """Create a literal column; unlike with `lit`, a datetime becomes a `timestamp_ntz`."""
    if isinstance(value, datetime):
        return lit(value.isoformat(" ")).cast("timestamp_ntz")
    return lit(value)


def is_known_time(column: str) -> Column:
    """Check whether a timestamp is after `TIME_FLOOR`; sources use null or 1970 for unknown."""
    return col(column) > literal(TIME_FLOOR)


def is_unknown_time(column: str) -> Column:
    """Check whether a timestamp is null or fails `is_known_time`."""
    return col(column).isNull() | ~is_known_time(column)


def parse_iso(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff][zone]`, dropping the zone; null for invalid input."""
    pattern = rf"\A({_DAY_PATTERN}T{_CLOCK_PATTERN}){_ZONE_PATTERN}\z"
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def parse_plain(text: Column) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS[.ffffff]`; null for invalid input."""
    pattern = rf"\A({_DAY_PATTERN} {_CLOCK_PATTERN})\z"
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return call_function("div", end - start, lit(MICROSECOND))


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    return micros_between(literal(EPOCH), ts)


def floor_to(ts: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` since the epoch."""
    return ts - lit(MICROSECOND) * pmod(epoch_micros(ts), lit(interval // MICROSECOND))


def round_to_second(ts: Column) -> Column:
    """Round a timestamp to the nearest second (half up)."""
    return floor_to(ts + lit(SECOND / 2), SECOND)


def day_start(ts: Column) -> Column:
    """Truncate a timestamp to the start of its day."""
    return ts.cast("date").cast("timestamp_ntz")


def week_start(ts: Column) -> Column:
    """Return the Monday on or before a timestamp, as a date."""
    day = ts.cast("date")
    return date_sub(day, weekday(day))


def format_month(ts: Column) -> Column:
    """Format a timestamp as `YYYY-MM`."""
    return substring(ts.cast("date").cast("string"), 1, 7)


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS.ffffff`."""
    fraction = pmod(epoch_micros(ts), lit(SECOND // MICROSECOND)).cast("string")
    return concat(substring(ts.cast("string"), 1, 19), lit("."), lpad(fraction, 6, "0"))


def format_time_of_day(ts: Column) -> Column:
    """Format as `HH:MM:SS` to the nearest second; a day's last half second becomes `24:00:00`."""
    rounded = round_to_second(ts)
    is_next_day = rounded.cast("date") > ts.cast("date")
    return when(is_next_day, "24:00:00").otherwise(
        substring(rounded.cast("string"), 12, 8)
    )
