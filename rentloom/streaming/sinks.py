"""Restartable sinks. Each call processes the data that arrived since the previous call and returns the stored result.

The checkpoint is stored in ``<folder>/checkpoint`` and the result in ``<folder>/table``. Spark replays the
unfinished micro-batch after a restart, so every sink here is idempotent.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rentloom.functions.sql import create_literal_df
from rentloom.operators.incremental import DELIVERY_COLUMNS, merge_totals
from rentloom.session import apply_codegen_limits
from rentloom.storage import files
from rentloom.storage.keyed_table import KeyedTable
from rentloom.storage.scratch import scratch_scope


def _run_to_completion(writer: DataStreamWriter, folder: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _empty_like(stream_df: DataFrame) -> DataFrame:
    return create_literal_df(stream_df.sparkSession, [], stream_df.schema)


def append_rows(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append a stateless stream to a Parquet table. The file sink's metadata log hides files from failed batches."""
    table_path = f"{folder}/table"
    with apply_codegen_limits(stream_df.sparkSession):
        _run_to_completion(
            stream_df.writeStream.format("parquet").option("path", table_path), folder
        )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(table_path)


def append_batches(
    stream_df: DataFrame, transform_fn: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    """Apply ``transform_fn`` to each micro-batch and append the result, for operations unsupported on streams.

    Each batch is written to its own partition, which is overwritten if the batch is replayed.
    """
    table_path = f"{folder}/table"

    @scratch_scope()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transform_fn(batch_df).write.mode("overwrite").parquet(
            f"{table_path}/batch_id={batch_id}"
        )

    _run_to_completion(stream_df.writeStream.foreachBatch(write_batch), folder)
    if not files.exists(stream_df.sparkSession, table_path):
        return transform_fn(_empty_like(stream_df))
    return stream_df.sparkSession.read.parquet(table_path).drop("batch_id")


def accumulate_batch_totals(
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    derived_columns: Mapping[str, Column],
    folder: str,
) -> DataFrame:
    """Add each micro-batch's per-key totals to a stored table, for aggregations that need batch-only operations.

    The batch ID is committed atomically with its rows, so a replayed batch is detected and skipped.
    """
    table = KeyedTable(stream_df.sparkSession, f"{folder}/table", keys)

    @scratch_scope()
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_totals(
            table, aggregate_fn(batch_df), derived_columns, f"batch_{batch_id}"
        )

    _run_to_completion(stream_df.writeStream.foreachBatch(merge_batch), folder)
    return (
        table.read().drop(*DELIVERY_COLUMNS)
        if table.exists()
        else aggregate_fn(_empty_like(stream_df)).withColumns(derived_columns)
    )


def upsert_totals(totals_df: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Upsert a streaming aggregate into a stored table, writing only the groups that each micro-batch changed.

    Update mode emits full totals rather than increments, so a replayed batch is not double-counted.
    """
    table = KeyedTable(totals_df.sparkSession, f"{folder}/table", keys)
    _run_to_completion(
        totals_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        ),
        folder,
    )
    return table.read() if table.exists() else _empty_like(totals_df)
