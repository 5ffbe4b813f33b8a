"""Arithmetic helpers that return null for invalid values instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither infinite nor NaN, which Spark orders above infinity. Null stays null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Return the column's value, or null if it is NaN or infinite."""
    return F.when(is_finite(col_name), F.col(col_name))


def truncate_to_long(value: Column) -> Column:
    """Truncate the value toward zero to a 64-bit integer, returning null on overflow."""
    return value.try_cast("long")


def truncating_divide(value: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_divide(value: Column, divisor: int) -> Column:
    """Return the exact integer quotient, rounded down. The divisor must be positive."""
    return truncating_divide(value, divisor) - (value % divisor < 0).cast("long")


def clipped(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Null stays null."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_significant(value: Column) -> Column:
    """Round to twelve significant digits so that mathematically equal results compare as equal."""
    return F.format_string("%.11e", value).try_cast("double")
