"""Helpers for dates and Monday-to-Sunday weeks, independent of the session time zone.

Internally, a week is also identified by its *week number*: the number of weeks since the week containing
1970-01-01. Unlike ISO week numbers, these never wrap, so they can index bitmaps and be subtracted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    expr,
    extract,
    floor,
    lit,
    make_date,
    month,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    weekofyear,
    when,
)
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, TimestampType

# Supported timestamp range (years 1 to 9999) in epoch milliseconds, inclusive.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# 1970-01-01 was a Thursday (Monday = 0).
EPOCH_WEEKDAY = 3


def utc_timestamp(value: Column, source_type: DataType) -> Column:
    """Convert epoch milliseconds, a timestamp, a date or a string to UTC ``timestamp_ntz``; null if out of range."""
    if isinstance(source_type, TimestampNTZType):
        return value
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    if isinstance(source_type, NumericType):
        milliseconds = when(
            value.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), value.cast("bigint")
        )
        return timestamp_add("MILLISECOND", milliseconds, epoch)
    if isinstance(source_type, TimestampType):
        return timestamp_add("MICROSECOND", unix_micros(value), epoch)
    return value.try_cast("timestamp_ntz")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(to_date(timestamp), "week")


def next_week_window(timestamp: Column | str) -> dict[str, Column]:
    """Return ``week_start`` (Monday) and ``week_end`` (Sunday) for the week after the one containing ``timestamp``."""
    monday = week_start(timestamp)
    return {"week_start": date_add(monday, 7), "week_end": date_add(monday, 13)}


def iso_year(timestamp: Column | str) -> Column:
    """Return the ISO week-numbering year, e.g. 2025 for 2024-12-30."""
    return extract(lit("YEAROFWEEK"), to_date(timestamp))


def iso_year_week(timestamp: Column | str) -> dict[str, Column]:
    """Return the ISO ``year`` and ``week`` columns."""
    return {"year": iso_year(timestamp), "week": weekofyear(to_date(timestamp))}


def iso_week_monday(year: Column, week: Column) -> Column:
    """Return the Monday of an ISO week, using the fact that 4 January is always in week 1."""
    return date_add(
        week_start(make_date(year, lit(1), lit(4))), ((week - 1) * 7).cast("int")
    )


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the ISO year, ISO week, month and day of week (Monday = 0) columns."""
    date = to_date(timestamp)
    return iso_year_week(date) | {"month": month(date), "dayofweek": weekday(date)}


def week_number(timestamp: Column | str) -> Column:
    return floor((unix_date(to_date(timestamp)) + EPOCH_WEEKDAY) / 7).cast("int")


def week_start_date(week: Column | int | None) -> Column:
    """Convert a week number to the date of its Monday."""
    return date_from_unix_date(lit(week).cast("int") * 7 - EPOCH_WEEKDAY)


def week_to_epoch_day(week: int) -> int:
    """Convert a week number to its Monday, in days since 1970-01-01."""
    return week * 7 - EPOCH_WEEKDAY


def epoch_day_to_week(epoch_day: int) -> int:
    """Convert days since 1970-01-01 to a week number."""
    return (epoch_day + EPOCH_WEEKDAY) // 7


def format_epoch_day(epoch_day: int) -> str:
    """Format days since 1970-01-01 as ``yyyy-MM-dd``."""
    return str(np.datetime64(epoch_day, "D"))
