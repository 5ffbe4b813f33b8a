"""Distributed lookups in hash arrays too large for one machine. Each text batch receives only the rows it needs.

A batch sends its distinct keys to the tasks that hold their shards, and the matching rows come back as its excerpt.
Even a hot key is requested only once per batch, and no task holds more than one shard group or one batch at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.arrays import find_run_boundaries
from rentloom.llm.batches import (
    Columns,
    make_chunked_udf,
    iter_chunks,
    map_batches,
    map_cogroups,
)
from rentloom.llm.frames import materialize_large_stage
from rentloom.llm.hash_arrays import (
    RemoteTableReader,
    InMemoryTableReader,
    Lookup,
    TableSpec,
    TableReader,
)
from rentloom.llm.packed import unpack_blocks, pack_by_shard, sum_by_key

# Target text size per batch. A longer text is never split; its batch exceeds the target instead.
BATCH_BYTES = 1 << 20
# Maximum number of shards per table that a task holds at a time while serving lookups.
SHARDS_PER_GROUP = 16

# Each row in a block starts with three fields: catalog index, shard and key. Responses append the values.
_ADDRESS = 3
_QUESTIONS = "block binary, shard_group long, batch long"


class _Excerpt(InMemoryTableReader):
    """An in-memory reader over the table rows fetched for one batch."""

    def __init__(self, catalog: Sequence[TableSpec], blocks: pa.ChunkedArray):
        super().__init__()
        rows = (
            unpack_blocks(blocks) if len(blocks) else np.zeros((_ADDRESS, 0), np.uint64)
        )
        rows = rows.take(np.lexsort(rows[:_ADDRESS][::-1]), axis=1)
        for start, end in pairwise(find_run_boundaries(*rows[:2]).tolist()):
            table = catalog[rows[0, start]]
            self.held[table, int(rows[1, start])] = rows[
                2 : 2 + len(table.types), start:end
            ]


def _build_lookup_requests(
    catalog: Sequence[TableSpec], n_groups: int, batch: int, lookups: Iterable[Lookup]
) -> Columns:
    requests = np.hstack(
        [
            sum_by_key(
                np.array([np.full_like(keys, catalog.index(table)), shards, keys]),
                _ADDRESS,
            )
            for table, shards, keys in lookups
        ]
    )
    packed = pack_by_shard(requests, requests[1] % n_groups)
    return {
        "block": packed["block"],
        "shard_group": packed["shard"],
        "batch": [batch] * len(packed["shard"]),
    }


def _serve_lookup_requests(
    catalog: Sequence[TableSpec], tables: TableReader, request_batch: pa.RecordBatch
) -> Columns:
    blocks = [unpack_blocks([block]) for block in request_batch["block"]]
    requests = np.hstack(blocks)
    block_idx = np.repeat(
        np.arange(len(blocks), dtype=np.uint64), [block.shape[1] for block in blocks]
    )
    values = np.zeros(
        (max(len(table.types) for table in catalog) - 1, len(block_idx)), np.uint64
    )
    for table_idx, table in enumerate(catalog):
        request_idx = np.flatnonzero(requests[0] == table_idx)
        values[: len(table.types) - 1, request_idx] = tables.find(
            table, *requests[1:, request_idx]
        )
    is_found = values.any(axis=0)
    packed = pack_by_shard(
        np.vstack([requests, values])[:, is_found], block_idx[is_found]
    )
    return {
        "batch": request_batch["batch"].to_numpy()[packed["shard"]],
        "block": packed["block"],
    }


def _iter_key_runs(
    record_batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (key, rows) for each run of consecutive rows with the same key. Runs never span record batches."""
    for record_batch in record_batches:
        keys = record_batch[key].to_numpy()
        for start, end in pairwise(find_run_boundaries(keys).tolist()):
            yield int(keys[start]), record_batch.slice(start, end - start)


def assign_batches(df: DataFrame, text: Column) -> DataFrame:
    """Add a unique ``row_no`` and a ``batch`` id shared by adjacent rows, and materialize the result."""

    def assign_batch_id(chunk: pa.StructArray) -> Columns:
        return {"batch": np.full(len(chunk), chunk.field("row_no")[0].as_py())}

    batch = make_chunked_udf(lambda: assign_batch_id, "batch long", BATCH_BYTES)(
        F.struct(text.alias("text"), "row_no")
    )
    return materialize_large_stage(
        df.withColumn("row_no", F.monotonically_increasing_id()).withColumn(
            "batch", batch["batch"]
        )
    )


def map_with_excerpts(
    batches_df: DataFrame,
    catalog: Sequence[TableSpec],
    excerpts_df: DataFrame,
    func: Callable[[pa.RecordBatch, TableReader], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each batch, passing the batch's excerpt instead of the full tables."""

    def process_batch(rows: pa.Table, responses: pa.Table) -> Iterable[Columns]:
        return func(
            pa.concat_batches(rows.to_batches()), _Excerpt(catalog, responses["block"])
        )

    return map_cogroups(batches_df, excerpts_df, "batch", process_batch, schema)


def fetch_excerpts(
    batches_df: DataFrame,
    catalog: Sequence[TableSpec],
    n_shards: int,
    get_lookups: Callable[..., Iterable[Lookup]],
    previous_excerpts_df: DataFrame | None = None,
) -> DataFrame:
    """Fetch and materialize the table rows that ``get_lookups`` requests for each batch's ``text``.

    If the keys depend on ``previous_excerpts_df``, ``get_lookups`` receives the batch's excerpt as a second argument.
    """
    min_groups = min(n_shards, batches_df.sparkSession.sparkContext.defaultParallelism)
    n_groups = max(min_groups, -(-n_shards // SHARDS_PER_GROUP))

    def build_requests(rows: pa.RecordBatch, *readers: TableReader) -> Columns:
        return _build_lookup_requests(
            catalog,
            n_groups,
            rows["batch"][0].as_py(),
            get_lookups(rows["text"], *readers),
        )

    def serve_requests(request_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        reader_cache: dict[int, TableReader] = {}
        for group, rows in _iter_key_runs(iter_chunks(request_batches), "shard_group"):
            if group not in reader_cache:
                reader_cache = {group: RemoteTableReader()}
            yield _serve_lookup_requests(catalog, reader_cache[group], rows)

    if previous_excerpts_df is None:
        requests_df = map_batches(
            batches_df,
            lambda batches: (
                build_requests(rows) for _, rows in _iter_key_runs(batches, "batch")
            ),
            _QUESTIONS,
        )
    else:
        requests_df = map_with_excerpts(
            batches_df,
            catalog,
            previous_excerpts_df,
            lambda rows, reader: [build_requests(rows, reader)],
            _QUESTIONS,
        )
    partitioned_df = requests_df.repartition("shard_group").sortWithinPartitions(
        "shard_group"
    )
    return materialize_large_stage(
        map_batches(partitioned_df, serve_requests, "batch long, block binary")
    )
