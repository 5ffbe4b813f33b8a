"""Helpers for running NumPy code on Arrow batches, in chunks sized independently of the session config."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rentloom.llm.arrays import lengths_to_offsets, find_run_boundaries

# Worker memory use is tens of times the chunk size. Texts are never split, so a long one can exceed this limit.
CHUNK_BYTES = 1 << 20

Columns = Mapping[str, Any]


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``texts_to_buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def build_list_array(values: pa.Array, row_ids: np.ndarray, n_rows: int) -> pa.Array:
    """Group values into one list per row. The values must be sorted by row ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(n_rows + 1)), values
    )


def build_span_list_array(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Group spans into one list of (start, end) structs per row. The spans must be sorted by row ID."""
    return build_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), row_ids, n_rows
    )


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of parent row IDs, followed by one array per struct field."""
    row_ids = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_ids, *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def _row_sizes(batch: pa.Array | pa.RecordBatch) -> np.ndarray:
    if isinstance(batch, pa.RecordBatch):
        return _row_sizes(batch.column(0))
    if pa.types.is_struct(batch.type):
        return _row_sizes(batch.field(0))
    lengths = (
        batch.value_lengths()
        if pa.types.is_list(batch.type)
        else pc.binary_length(batch)
    )
    return lengths.fill_null(0).to_numpy()


def iter_chunks(batches: Iterable, limit: int = CHUNK_BYTES) -> Iterator:
    """Split arrays or record batches into chunks of about ``limit`` bytes, measured on the first column."""
    for batch in batches:
        for start, end in pairwise(
            find_run_boundaries(lengths_to_offsets(_row_sizes(batch))[:-1] // limit)
        ):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_boundaries(batch[key].to_numpy())[-2]
        if last_group_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def broadcast[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size with its class definition. Return a function that loads it in a task."""
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast_var.value)


def _build_struct_array(columns: Columns, arrow_type: pa.StructType) -> pa.StructArray:
    def cast_column(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    provided = {
        field.name: cast_column(field) for field in arrow_type if field.name in columns
    }
    n_rows = len(next(iter(provided.values())))
    arrays = [
        provided[field.name] if field.name in provided else pa.nulls(n_rows, field.type)
        for field in arrow_type
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))


def make_chunked_udf(
    make_processor: Callable[[], Callable[[pa.Array], Columns]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps a column to a struct, one chunk at a time.

    ``make_processor`` runs once per task and returns the function applied to each chunk. The UDF is marked
    non-deterministic only to stop Spark from evaluating it again for a filter on its result.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = make_processor()
        for chunk in iter_chunks(batches, limit):
            yield _build_struct_array(process_chunk(chunk), arrow_type)

    return F.arrow_udf(process_batches, spark_schema).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns. Omitted columns are filled with nulls."""
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(result := _build_struct_array(columns, arrow_type)):
                yield pa.RecordBatch.from_struct_array(result)

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to chunks of complete groups. With many small groups, this is much cheaper than one call each."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in align_batches_to_groups(iter_chunks(batches), key):
            yield from func(chunk)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups. Both must fit in task memory."""
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        batches = [
            pa.RecordBatch.from_struct_array(_build_struct_array(columns, arrow_type))
            for columns in func(left_group, right_group)
        ]
        return pa.Table.from_batches(batches, pa.schema(list(arrow_type)))

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, spark_schema)
    )
