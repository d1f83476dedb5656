"""Test column expressions against Python's date handling and string formatting."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col
from pyspark.sql.types import LongType

from basketcast.functions import dates, weekbits
from basketcast.functions.text import parse_id, format_two_decimals
from basketcast.operators.splits import TimeSplit
from basketcast.runtime import create_small_df
from tests.folders import millis


def evaluate_expressions(spark, values, data_type, *expressions):
    """Evaluate expressions on a ``value`` column, returning a tuple per row, or a scalar for a single expression."""
    df = create_small_df(
        spark, [{"value": value} for value in values], f"value {data_type}"
    ).select(*expressions)
    return [row[0] if len(row) == 1 else tuple(row) for row in df.collect()]


def test_week_functions_match_iso_calendar(spark):
    days = [
        date(year, 12, 20) + timedelta(days=n)
        for year in (1969, 2015, 2020, 2024)
        for n in range(25)
    ]
    parts = dates.calendar_parts("value")
    actual = evaluate_expressions(
        spark,
        map(str, days),
        "date",
        *parts.values(),
        dates.week_start("value"),
        dates.iso_week_monday(parts["year"], parts["week"]),
        dates.week_start_date(dates.week_number("value")),
        *dates.next_week_window("value").values(),
    )
    for day, row in zip(days, actual):
        monday = day - timedelta(days=day.weekday())
        assert row[:4] == (*day.isocalendar()[:2], day.month, day.weekday())
        assert row[4:] == (
            monday,
            monday,
            monday,
            monday + timedelta(days=7),
            monday + timedelta(days=13),
        )


def test_epoch_millis_convert_to_utc_during_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(2024, 9, 8, 0, 30),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_000),
    ]
    values = [
        *map(millis, timestamps),
        millis(timestamps[1]) - 1,
        millis(timestamps[2]) + 1,
        2**63 - 1,
        None,
    ]
    converted = evaluate_expressions(
        spark, values, "bigint", dates.utc_timestamp(col("value"), LongType())
    )
    assert converted == [*timestamps, None, None, None, None]


@pytest.mark.parametrize(
    "period",
    [range(-200, 200), range(-64, 64), range(-1, 1), range(63, 65), range(5, 5)],
)
def test_mask_weeks_keeps_only_weeks_in_period(spark, period):
    weeks = {-129, -65, -64, -1, 0, 1, 62, 63, 64, 127, 128}
    packed = [
        {"block": block, "weeks": bitmap}
        for block, bitmap in weekbits.pack_weeks(weeks).items()
    ]
    masked_df = create_small_df(spark, packed, "block int, weeks bigint").withColumn(
        "weeks", weekbits.mask_weeks("weeks", period)
    )
    assert {
        row.week_no for row in weekbits.explode_weeks(masked_df, "weeks").collect()
    } == weeks & set(period)
    assert masked_df.agg(F.sum(bit_count("weeks"))).first()[0] == len(
        weeks & set(period)
    )


def test_format_two_decimals_matches_python_formatting(spark):
    rng = random.Random(3)
    sizes = [n / 1000 for n in range(-50, 4000, 5)] + [
        0.0,
        -0.0,
        1e-9,
        5e-4,
        0.995,
        999.995,
        1e15 + 0.125,
        1e22,
    ]
    sizes += [rng.uniform(-1, 1) * 10.0**power for power in range(-4, 308, 3)] + [
        2.0**53,
        2.0**63,
        1e23,
    ]
    sizes += [math.inf, -math.inf, math.nan]
    assert evaluate_expressions(
        spark, sizes, "double", format_two_decimals(col("value"))
    ) == [f"{size:.2f}" for size in sizes]


def test_parse_id_accepts_only_ascii_digits(spark):
    valid_ids = {"7": 7, " 007 ": 7, "9" * 18: int("9" * 18)}
    invalid_ids = dict.fromkeys(
        ["", " ", "7.0", "+7", "-7", "7 7", "7\n", "\t7", "７", "0" * 19, None]
    )
    assert evaluate_expressions(
        spark, valid_ids | invalid_ids, "string", parse_id("value")
    ) == list((valid_ids | invalid_ids).values())


def test_time_split_labels_arbitrary_dataframe(spark):
    days = [str(date(2024, 1, 1) + timedelta(days=n)) for n in (0, 6, 7, 8, 9, 10)] + [
        None
    ]
    df = create_small_df(spark, [{"day": day} for day in days], "day date")
    labels = [
        row[0] for row in df.select(TimeSplit.of_rows(df, "day").label("day")).collect()
    ]
    assert labels == ["train", "train", "valid", "valid", "test", "test", None]
    with pytest.raises(ValueError, match="ascend"):
        TimeSplit.of_span(0, 10, (0.9, 0.5))
