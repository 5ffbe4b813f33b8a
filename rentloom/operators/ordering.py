"""Distributed row numbering, ranking and prefix sums that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.operators.joins import attach
from rentloom.storage.scratch import materialize, with_size_statistics

SLICE = "_slice"

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(SLICE, F.spark_partition_id())


def split_into_sorted_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding the ascending partition id as the ``SLICE`` column.

    The number of slices is at most the number of shuffle partitions. Spark resamples the range boundaries
    on every execution, so the result is materialized to ensure all consumers see the same slices.
    """
    return materialize(_partition_by_range(df, order_by))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The ``order_by`` columns must uniquely identify rows."""
    local_row_number = F.monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS) + 1
    partitioned = materialize(
        _partition_by_range(df, order_by).withColumn(output_col, local_row_number)
    )
    partition_sizes = dict(partitioned.groupBy(SLICE).count().collect())
    partition_offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        partition_offsets.append(
            partition_offsets[-1] + partition_sizes.get(partition_id, 0)
        )
    offset = F.expr(f"array({', '.join(f'{n}L' for n in partition_offsets)})[{SLICE}]")
    return partitioned.withColumn(output_col, F.col(output_col) + offset).drop(SLICE)


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add per-group row numbers like a windowed ``row_number``, but distribute large groups across tasks."""
    numbered = with_global_row_number(df, [*keys, *order_by], output_col)
    groups = with_size_statistics(
        numbered.groupBy(*keys).agg(
            F.min(output_col).alias("_start"), F.count("*").alias("n_rows")
        )
    )
    joined = attach(
        numbered, groups.drop("n_rows"), keys, spread_by=[output_col], key_sizes=groups
    )
    return joined.withColumn(output_col, F.col(output_col) - F.col("_start") + 1).drop(
        "_start"
    )


def with_exclusive_prefix_sum(
    df: DataFrame, value: Column, output_col: str, *, group: str, block: str, place: str
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, ordered by ``block`` and then ``place``.

    Rows are sorted only within a block; the group-level window processes just one total per block.
    """

    def sum_preceding(column: Column, keys: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(window) - column

    block_totals = df.groupBy(group, block).agg(F.sum(value).alias(output_col))
    offsets = block_totals.withColumn(
        output_col, sum_preceding(F.col(output_col), [group], block)
    )
    return df.join(offsets, [group, block]).withColumn(
        output_col, F.col(output_col) + sum_preceding(value, [group, block], place)
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows with their 1-based rank. Only these rows are ranked in a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )
