"""Pack rows of small integers into compressed blocks so that large shuffles cost only a few bytes per row."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from rentloom.llm.arrays import hash_rows, find_run_boundaries, stable_argsort


def _pack_block(columns: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane of each column separately, since the high bytes are mostly zero."""
    byte_width = int(columns.max()).bit_length() // 8 + 1
    planes = (
        np.ascontiguousarray(columns, "<u8")
        .view(np.uint8)
        .reshape(*columns.shape, 8)[:, :, :byte_width]
    )
    stream = compressor.compressobj(planes.size)
    parts = [bytes([len(columns), planes.shape[2]])]
    for plane in planes.transpose(0, 2, 1).reshape(-1, columns.shape[1]):
        parts += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def _unpack_block(block: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block[2:]), np.uint8).reshape(
        block[0], block[1], -1
    )
    columns = np.zeros((block[0], planes.shape[2], 8), np.uint8)
    for byte_index in range(block[1]):
        columns[:, :, byte_index] = planes[:, byte_index]
    return columns.view("<u8")[:, :, 0]


def pack_by_shard(columns: np.ndarray, shards: np.ndarray) -> dict[str, list]:
    """Partition rows, given as a matrix of uint64 columns, into one compressed ``block`` per ``shard``."""
    order = stable_argsort(shards << 32 | np.minimum(columns[0], 0xFFFFFFFF))
    columns, shards = columns.take(order, axis=1), shards[order]
    bounds = find_run_boundaries(shards)
    compressor = zstandard.ZstdCompressor(level=1)
    return {
        "shard": shards[bounds[:-1]].tolist(),
        "block": [
            _pack_block(columns[:, start:end], compressor)
            for start, end in pairwise(bounds)
        ],
    }


def unpack_blocks(blocks: Iterable[pa.Scalar]) -> np.ndarray:
    """Decompress the blocks and concatenate their rows into a single matrix of columns."""
    return np.concatenate([_unpack_block(block.as_py()) for block in blocks], axis=1)


def sum_by_key(columns: np.ndarray, n_keys: int) -> np.ndarray:
    """Group by the first ``n_keys`` columns and sum the remaining columns."""
    columns = columns.take(
        stable_argsort(hash_rows(columns[:n_keys], columns.shape[1])), axis=1
    )
    group_starts = find_run_boundaries(*columns[:n_keys])[:-1]
    result = columns.take(group_starts, axis=1)
    result[n_keys:] = np.add.reduceat(columns[n_keys:], group_starts, axis=1)
    return result
