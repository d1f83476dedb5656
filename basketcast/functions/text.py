"""String ID parsing and product display name formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    get,
    isnan,
    lit,
    log2,
    lpad,
    ltrim,
    sequence,
    transform,
    when,
)

# Up to 18 ASCII digits always fit in a bigint.
ID_PATTERN = "[0-9]{1,18}"


def parse_id(col_name: str) -> Column:
    """Parse a string ID as a bigint, ignoring surrounding spaces and leading zeros. Return null if it is invalid."""
    raw_id = col(col_name)
    return when(raw_id.rlike(rf"\A *+{ID_PATTERN} *+\z"), raw_id.try_cast("bigint"))


def format_two_decimals(number: Column) -> Column:
    """Format a double with two decimals and no thousands separator, rounding its binary value half to even.

    ``format_string`` would round the shortest decimal representation half up, turning 0.125 into 0.13.
    ``format_number`` rounds correctly but has only 17 digits of precision, so it is applied to the fractional part.
    """
    magnitude = F.abs(number)
    fraction = call_function("format_number", magnitude % 1, lit("0.00"))
    int_part = when(
        magnitude < 2.0**62,
        (floor(magnitude) + fraction.substr(1, 1).cast("int")).cast("string"),
    )
    digits = concat(
        int_part.otherwise(_format_large_double(magnitude)), fraction.substr(2, 3)
    )
    sign = when(number.cast("string").startswith("-"), "-").otherwise("")
    signed = concat(sign, when(magnitude == math.inf, "inf").otherwise(digits))
    return when(number.isNull() | isnan(number), "nan").otherwise(signed)


def product_name() -> Column:
    """Build the display name for a catalogue row, e.g. ``Drimzo | CITRUS SODA RESERVE | CAN 0.35L``."""
    name_parts = [
        coalesce(name, lit("None"))
        for name in ("brand", "sub_category", "segment", "package")
    ]
    return format_string(
        "%s | %s %s | %s %sL", *name_parts, format_two_decimals(col("size"))
    )


def _format_large_double(magnitude: Column) -> Column:
    """Format a large double exactly: halve it to fit a bigint, then double it back in 18 limbs of 18 digits each."""
    base = 10**18
    exponent = floor(log2(magnitude)) - 55

    def double_limbs(limbs: Column, _: Column) -> Column:
        def carry(index: Column) -> Column:
            return when(get(limbs, index + 1) >= base // 2, 1).otherwise(0)

        return transform(limbs, lambda limb, index: limb * 2 % base + carry(index))

    initial = array_append(
        array_repeat(lit(0).cast("bigint"), 17),
        (magnitude / F.pow(2, exponent)).cast("bigint"),
    )
    limbs = aggregate(sequence(lit(1), exponent), initial, double_limbs)
    digits = array_join(
        transform(limbs, lambda limb: lpad(limb.cast("string"), 18, "0")), ""
    )
    return ltrim(digits, lit("0"))
