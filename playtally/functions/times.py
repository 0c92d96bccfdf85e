"""Helpers for timestamps, UTC dates and chart weeks.

Chart periods are start-exclusive and end-inclusive: a play exactly at midnight belongs to the
day and week ending at that midnight.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    next_day,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    unix_millis,
    when,
)

EPOCH = date(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Accepted timestamp format: ISO-8601 with seconds, at most six fractional digits and a UTC offset or Z.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def window_start(as_of: date | None = None, days: int = 7) -> date:
    """Return the start date of the chart window for `as_of` (default: today). The window starts at midnight."""
    return (as_of or utc_today()) - days * DAY


def expand_dates(dates: Iterable[date], min_offset: int, max_offset: int) -> list[date]:
    """Return the sorted, distinct dates `min_offset` through `max_offset` days after any of `dates`."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(min_offset, max_offset + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def sundays_between(first: date, last: date) -> list[date]:
    """Return all Sundays from `first` through `last`, both of which must be Sundays."""
    if first.isoweekday() != 7 or last.isoweekday() != 7 or first > last:
        raise ValueError(f"expected two Sundays in order, got {first} and {last}")
    return [first + weeks * WEEK for weeks in range((last - first) // WEEK + 1)]


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity, with full 64-bit precision."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def parse_played_at(text: Column) -> Column:
    """Parse `text` as a timestamp; null if the format is unsupported or the date or time is invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of `day` in UTC."""
    return timestamp_micros(lit(to_micros(day - EPOCH)))


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Return whether `day` is in `dates`. Dates are passed as strings, as PySpark cannot pass years before 1000."""
    return day.isin([lit(d.isoformat()).cast("date") for d in dates])


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `instant`."""
    return floor_div(unix_micros(instant), to_micros(width))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of `instant`."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of `instant`, from 0 to 23."""
    return pmod(time_bucket(instant, HOUR), 24).cast("int")


def day_end(instant: Column | str) -> Column:
    """Return the date of the first UTC midnight at or after `instant`."""
    return date_from_unix_date(
        (floor_div(unix_micros(instant) - 1, to_micros(DAY)) + 1).cast("int")
    )


def week_end(instant: Column | str) -> Column:
    """Return the date of the first Sunday midnight at or after `instant`."""
    return next_day(date_sub(day_end(instant), 1), "SUN")


def cursor_slots(now: Column, num_slots: int, step_ms: int) -> Column:
    """Return the pagination cursors, in epoch milliseconds, for a fetch at `now`, assuming no page is empty."""
    steps = sequence(lit(0).cast("long"), lit(num_slots - 1))
    return transform(steps, lambda step: unix_millis(now) - step * step_ms)
