"""Column expressions for months stored as yyyyMM integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentloom.functions.numeric import truncating_divide


def is_valid_month(yyyymm: Column) -> Column:
    """Check whether the value is a positive six-digit number ending in 01 to 12. Returns null for null."""
    return yyyymm.between(100_000, 999_999) & (yyyymm % 100).between(1, 12)


def month_start(yyyymm: Column) -> Column:
    """Return the first day of the month, or null if the value is not a valid month."""
    return F.when(
        is_valid_month(yyyymm),
        F.make_date(truncating_divide(yyyymm, 100), yyyymm % 100, F.lit(1)),
    )
