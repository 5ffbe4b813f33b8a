"""Single-pass aggregates for weighted variance and correlation.

These build on Spark's online covariance, which avoids the catastrophic cancellation of sum-of-squares
formulas. For constant input they return exactly 0 or null rather than floating-point noise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Check whether the group has more than one distinct value. Returns null if it has no non-null values."""
    return F.min(value) < F.max(value)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean, ``sum(weight * value) / sum(weight)``."""
    return F.try_divide(F.sum(weight * value), F.sum(weight))


def weighted_variance_about_unweighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean squared deviation from the unweighted mean."""
    moment = F.covar_pop(weight * value, value) - F.avg(value) * F.covar_pop(
        weight, value
    )
    return F.try_divide(
        F.when(has_multiple_values(value), F.greatest(moment, F.lit(0.0))).otherwise(
            0.0
        ),
        F.avg(weight),
    )


def weighted_variance(value: Column, weight: Column) -> Column:
    """Return the weighted mean squared deviation from the weighted mean."""
    mean_diff = F.try_divide(F.covar_pop(weight, value), F.avg(weight))
    variance = (
        weighted_variance_about_unweighted_mean(value, weight) - mean_diff * mean_diff
    )
    return F.when(variance < 0, 0.0).otherwise(variance)


def frequency_weighted_variance(value: Column, frequency: Column) -> Column:
    """Return the sample variance, counting each row ``frequency`` times. Null if the total count is below two."""
    n = F.sum(frequency)
    return weighted_variance(value, frequency) * F.try_divide(n, n - 1)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), coefficient)


def root_mean_square(value: Column) -> Column:
    """Return the root mean square of a column, typically of errors."""
    return F.sqrt(F.avg(F.pow(value, 2)))
