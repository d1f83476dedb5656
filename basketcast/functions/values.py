"""Numeric guards. Spark orders NaN above infinity, so a plain ``> 0`` filter would accept both."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, try_divide, when


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinite values, and null for null."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check that a value is finite and positive, in a form that supports Parquet predicate pushdown."""
    return (value > 0) & (value < math.inf)


def finite_or_null(column: Column | str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = (col(column) if isinstance(column, str) else column).cast("double")
    return when(is_finite(value), value)


def nan_to_null(col_name: str) -> Column:
    return when(~isnan(col_name), col(col_name))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(column: Column | str) -> Column:
    """Sum an integer column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def bigint_literal(value: int) -> Column:
    """Return a literal typed as bigint regardless of its magnitude."""
    return lit(value).cast("bigint")
