"""Per-group quantiles: exact computation for groups of any size, and a cheaper approximation."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.operators.joins import join_null_safe
from rentloom.operators.ordering import SLICE, split_into_sorted_slices
from rentloom.storage.scratch import is_broadcastable, materialize, with_size_statistics


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has a non-null value, with one column per named quantile.

    Quantile q is the linearly interpolated value at position q * (n - 1). Duplicate values are
    pre-aggregated into counts before the shuffle. Spark's built-in ``percentile`` holds all distinct values
    of a group in one task's memory, so it is used only if the counts are small enough to broadcast.
    """
    values_df = df.select(*keys, value.cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    value_counts = with_size_statistics(
        values_df.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    )
    if is_broadcastable(value_counts):
        return value_counts.groupBy(*keys).agg(
            *[
                F.percentile("value", q, F.col("n")).alias(name)
                for name, q in quantiles.items()
            ]
        )
    return materialize(_quantiles_by_slices(value_counts, keys, quantiles))


def _quantiles_by_slices(
    value_counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Range-partition the values into sorted slices and search only the slices that contain a quantile."""
    positions = {name: (F.col("total") - 1) * q for name, q in quantiles.items()}

    def contains(position: Column) -> Column:
        return (F.col("end") - F.col("n") <= position) & (position < F.col("end"))

    contains_quantile = reduce(
        operator.or_,
        [contains(F.floor(p)) | contains(F.ceil(p)) for p in positions.values()],
    )
    group_window = Window.partitionBy(*keys)
    sliced_df = split_into_sorted_slices(value_counts, [*keys, "value"])
    target_slices = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "total": F.sum("n").over(group_window),
                "end": F.sum("n").over(group_window.orderBy(SLICE)),
            }
        )
        .filter(contains_quantile)
        .select(*keys, SLICE, "total", (F.col("end") - F.col("n")).alias("start"))
    )
    cumulative_count = F.col("start") + F.sum("n").over(
        Window.partitionBy(*keys, SLICE).orderBy("value")
    )
    bounds_df = (
        join_null_safe(sliced_df, target_slices, [*keys, SLICE])
        .withColumn("end", cumulative_count)
        .filter(contains_quantile)
    )

    def interpolate(position: Column) -> Column:
        lower_index = F.floor(position)
        upper_index = F.ceil(position)
        low, high = (
            F.max(F.when(contains(index), F.col("value")))
            for index in (lower_index, upper_index)
        )
        return F.when(low == high, low).otherwise(
            (upper_index - position) * low + (position - lower_index) * high
        )

    quantile_columns = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return bounds_df.groupBy(*keys, "total").agg(*quantile_columns).drop("total")


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the named quantiles in one pass with a mergeable sketch; ``n_values`` is exact.

    Each estimate is an input value whose rank is off by at most ``rank_error`` times the group size.
    """
    estimates = F.percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return df.groupBy(*keys).agg(F.count(value).alias("n_values"), *quantile_columns)
