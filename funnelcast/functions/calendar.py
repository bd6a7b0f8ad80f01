"""Epoch seconds as calendar time in a named zone, whatever the zone of the session or machine.

A log can hold any 64-bit number as a time, such as one in microseconds. Timestamps end after 290,000 years and
dates after five million, so parts and text are worked out in whole numbers and exist for every time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86400

# The calendar repeats after 400 years, which have this many days.
DAYS_PER_CYCLE = 146_097
SECONDS_PER_CYCLE = DAYS_PER_CYCLE * SECONDS_PER_DAY

# A date is 32 bits of days. This leaves room for any zone and for the month before and after.
MAX_DATE_SECONDS = (2**31 - 100) * SECONDS_PER_DAY

# 1970 began on a Thursday.
EPOCH_WEEKDAY = 3


def _to_column(seconds: Column | str) -> Column:
    return col(seconds) if isinstance(seconds, str) else seconds


def _local_seconds_since_utc_midnight(seconds: Column, zone: str) -> Column:
    """What the clock in ``zone`` shows, in seconds from the start of the UTC day; it may leave that day."""
    if zone == "UTC":
        return pmod(seconds, SECONDS_PER_DAY)
    # A cycle away from 1970, a zone's rules repeat with the calendar, so further cycles can be left out.
    cycles = (
        when(seconds >= SECONDS_PER_CYCLE, 1)
        .when(seconds <= -SECONDS_PER_CYCLE, -1)
        .otherwise(0)
    )
    near = seconds % SECONDS_PER_CYCLE + cycles * SECONDS_PER_CYCLE
    offset = unix_seconds(from_utc_timestamp(timestamp_seconds(near), zone)) - near
    return pmod(seconds, SECONDS_PER_DAY) + offset


def epoch_day(seconds: Column | str, zone: str = "UTC") -> Column:
    """The calendar day in ``zone``, counted from 1970."""
    seconds = _to_column(seconds)
    utc_day = call_function("div", seconds, lit(SECONDS_PER_DAY)) - (
        seconds % SECONDS_PER_DAY < 0
    ).cast("int")
    return (
        utc_day
        if zone == "UTC"
        else utc_day
        + floor(_local_seconds_since_utc_midnight(seconds, zone) / SECONDS_PER_DAY)
    )


def _date_parts(day: Column) -> tuple[Column, Column, Column]:
    in_first_cycle = date_from_unix_date(pmod(day, DAYS_PER_CYCLE).cast("int"))
    year = 400 * floor(day / DAYS_PER_CYCLE) + F.year(in_first_cycle)
    return year, F.month(in_first_cycle), dayofmonth(in_first_cycle)


def _time_parts(seconds: Column | str, zone: str) -> tuple[Column, Column, Column]:
    clock = pmod(
        _local_seconds_since_utc_midnight(_to_column(seconds), zone), SECONDS_PER_DAY
    )
    return floor(clock / 3600), floor(clock / 60) % 60, clock % 60


def epoch_month(day: Column) -> Column:
    """The month of a ``day_number``, counted from January 1970."""
    year, month, _ = _date_parts(day)
    return 12 * (year - 1970) + month - 1


def is_in_date_range(seconds: Column | str) -> Column:
    """Whether a date can hold the time, in any zone. The condition can be pushed down to files."""
    return _to_column(seconds).between(-MAX_DATE_SECONDS, MAX_DATE_SECONDS)


def local_date(seconds: Column | str, zone: str = "UTC") -> Column:
    """The calendar date in ``zone``; null unless ``has_date``."""
    return when(
        is_in_date_range(seconds),
        date_from_unix_date(epoch_day(seconds, zone).try_cast("int")),
    )


def month_start(seconds: Column | str, zone: str = "UTC") -> Column:
    """The first day of the calendar month in ``zone``; null unless ``has_date``."""
    return trunc(local_date(seconds, zone), "month")


def _format_date_parts(year: Column, separators: str, *parts: Column) -> Column:
    """The year with at least four digits, then each part with two after its separator."""
    padded = when(year < 0, format_string("%05d", year)).when(
        year < 1000, format_string("%04d", year)
    )
    rest = (
        concat(lit(mark), lpad(part.cast("string"), 2, "0"))
        for mark, part in zip(separators, parts)
    )
    return concat(padded.otherwise(year.cast("string")), *rest)


def format_month(month: Column) -> Column:
    """A ``month_number``, written like ``2024-02``."""
    return _format_date_parts(1970 + floor(month / 12), "-", pmod(month, 12) + 1)


def local_text(seconds: Column | str, zone: str = "UTC") -> Column:
    """The wall-clock time in ``zone``, written like ``2024-02-09 07:05:00``."""
    year, month, day = _date_parts(epoch_day(seconds, zone))
    return _format_date_parts(year, "-- ::", month, day, *_time_parts(seconds, zone))


def calendar_parts(seconds: Column | str, zone: str = "UTC") -> dict[str, Column]:
    """The parts of the wall-clock time by name, as 32-bit integers; a year beyond two billion is null.

    The weekday runs from 0 (Monday) to 6.
    """
    day = epoch_day(seconds, zone)
    parts = (
        *_date_parts(day),
        pmod(day + EPOCH_WEEKDAY, 7),
        *_time_parts(seconds, zone),
    )
    names = ("year", "month", "day", "weekday", "hour", "minute", "second")
    return {name: part.try_cast("int") for name, part in zip(names, parts)}
