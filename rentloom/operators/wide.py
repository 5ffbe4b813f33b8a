"""Helpers for processing wide listing tables efficiently."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from rentloom.functions.sql import quoted
from rentloom.storage.scratch import planned_bytes

# Default Parquet row group size. A row group is the smallest unit that a task reads.
ROW_GROUP_BYTES = 128 * 2**20
# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 2**19
# Spark scans this many columns with vectorized reads and codegen. Wider scans fall back to row-based reads.
COLUMNS_PER_SCAN = 40


def repartition_small_scan(
    df: DataFrame, partition_key: str = "listing_id"
) -> DataFrame:
    """Repartition a scan that may have too few row groups to use all cores. Large scans are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = planned_bytes(df)
    n_partitions = min(n_cores, size_bytes // MIN_TASK_BYTES)
    if size_bytes >= n_cores * ROW_GROUP_BYTES or len(df.inputFiles()) >= n_partitions:
        return df
    return df.repartition(n_partitions, quoted(partition_key))


def transform_wide(
    listings: DataFrame,
    required_columns: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transformation that reads only ``required_columns``, and pass all other columns through.

    Every join and projection copies a row field by field. Temporarily packing the passthrough columns
    into one struct lets Spark copy them as a single block of bytes.
    """
    passthrough_columns = [
        name for name in listings.columns if name not in required_columns
    ]
    input_columns = [name for name in listings.columns if name in required_columns]
    source_df = listings if listings.isStreaming else repartition_small_scan(listings)
    result_df = transform(
        source_df.selectExpr(
            *input_columns, f"struct({', '.join(passthrough_columns)}) AS _carried"
        )
    )
    select_exprs = {
        name: quoted(name) for name in result_df.columns if name != "_carried"
    }
    select_exprs.update({name: f"_carried.{name}" for name in passthrough_columns})
    column_order = dict.fromkeys([*listings.columns, *select_exprs])
    return result_df.selectExpr(
        [select_exprs[name] for name in column_order if name in select_exprs]
    )
