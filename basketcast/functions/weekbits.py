"""Bitmap encoding for sets of weeks.

Weeks are grouped into blocks of 64, and a set of weeks is stored as one ``bigint`` per block. Map-side
aggregation therefore reduces a year of a customer-product pair's purchases to one or two fixed-width rows,
regardless of the number of order lines. Weeks are counted with ``bit_count`` and filtered with a bitmask.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    lit,
    sequence,
    shiftright,
    when,
)

BLOCK_BITS = 6
BLOCK_WEEKS = 1 << BLOCK_BITS


def block_index(week: Column) -> Column:
    return shiftright(week, BLOCK_BITS)


def week_bitmask(week: Column) -> Column:
    """Return a mask with only the bit for ``week`` set, relative to its block."""
    return _shift_left(1, week.bitwiseAND(BLOCK_WEEKS - 1))


def mask_weeks(bitmap_col: str, weeks: range) -> Column:
    """Mask the bitmap to the range ``weeks``. Requires the row's block index in the ``block`` column."""
    return between(bitmap_col, lit(weeks.start), lit(weeks.stop))


def between(bitmap_col: str, start: Column, stop: Column) -> Column:
    """Mask the bitmap like ``mask_weeks``, but with per-row bounds. ``stop`` is exclusive."""
    return (
        col(bitmap_col)
        .bitwiseAND(_before(stop))
        .bitwiseAND(bitwise_not(_before(start)))
    )


def get_week_bit(bitmap_col: str, week: Column) -> Column:
    """Return 1 if the bit for ``week`` is set, else 0. ``week`` must belong to the bitmap's block."""
    return getbit(bitmap_col, week.bitwiseAND(BLOCK_WEEKS - 1)).cast("int")


def explode_weeks(df: DataFrame, bitmap_col: str) -> DataFrame:
    """Explode each row into one row per week set in its bitmap, with the week number in ``week_no``."""
    offsets_df = df.withColumn(
        "week_no", explode(sequence(lit(0), lit(BLOCK_WEEKS - 1)))
    )
    set_bits_df = offsets_df.where(get_week_bit(bitmap_col, col("week_no")) == 1)
    return set_bits_df.withColumn(
        "week_no", col("block") * BLOCK_WEEKS + col("week_no")
    )


def pack_weeks(weeks: Iterable[int]) -> dict[int, int]:
    """Pack week numbers into signed 64-bit bitmaps, keyed by block index."""
    bitmaps: dict[int, int] = {}
    for week in weeks:
        block, offset = divmod(week, BLOCK_WEEKS)
        bit = -(1 << offset) if offset == BLOCK_WEEKS - 1 else 1 << offset
        bitmaps[block] = bitmaps.get(block, 0) | bit
    return bitmaps


def _shift_left(value: int, n_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("bigint"), n_bits)


def _before(week: Column) -> Column:
    """Return a mask of all weeks in the row's block that precede ``week``."""
    offset = week - col("block") * BLOCK_WEEKS
    return (
        when(offset <= 0, 0)
        .when(offset >= BLOCK_WEEKS, -1)
        .otherwise(bitwise_not(_shift_left(-1, offset)))
    )
