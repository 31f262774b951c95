"""Calendar parts of epoch seconds and of zone-less timestamps, without session time-zone effects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from tallyframe.functions.text import col_of

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
# The calendar repeats every 400 years.
CYCLE_YEARS, CYCLE_DAYS = 400, 146_097


def epoch_day(seconds: str | Column) -> Column:
    """Days since 1970-01-01 (UTC) of Unix seconds.

    Grouping by the day first and turning days into calendar parts afterwards converts each
    distinct day once instead of every row.
    """
    return F.floor(col_of(seconds) / SECONDS_PER_DAY)


def year_of_epoch_day(day: str | Column) -> Column:
    """Calendar year of a day number from ``epoch_day``, however far from now; NULL if it does not fit an INT."""
    day = col_of(day)
    in_cycle = F.date_from_unix_date(F.pmod(day, F.lit(CYCLE_DAYS)).cast("int"))
    return (F.floor(day / CYCLE_DAYS) * CYCLE_YEARS + F.year(in_cycle)).try_cast("int")


def epoch_utc_year(seconds: str | Column) -> Column:
    """UTC calendar year of Unix seconds, whatever the session time zone is."""
    return year_of_epoch_day(epoch_day(seconds))


def year_start(year: int, dtype: DataType = TimestampNTZType()) -> Column:
    """Literal of the first instant of ``year`` in the given timestamp type."""
    return F.lit(dt.datetime(year, 1, 1).strftime("%Y-%m-%d %H:%M:%S")).cast(dtype)


def in_year(c: str | Column, year: int, dtype: DataType = TimestampNTZType()) -> Column:
    """Half-open range test ``[year-01-01, year+1-01-01)``; unlike ``year(c) = y`` it reaches the scan."""
    c = col_of(c)
    return (c >= year_start(year, dtype)) & (c < year_start(year + 1, dtype))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from one zone-less timestamp to another, negative when ``end`` is earlier."""
    span = col_of(end) - col_of(start)
    whole = F.extract(F.lit("DAY"), span) * 24 + F.extract(F.lit("HOUR"), span)
    minutes = whole.cast("long") * 60 + F.extract(F.lit("MINUTE"), span)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), span) * 1_000_000).cast("long")
