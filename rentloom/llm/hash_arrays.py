"""Lookup tables too large to broadcast, stored as shards of sorted hashes that workers memory-map.

A shard consists of equal-length little-endian arrays, the first of which holds the sorted keys. Adjacent shards
share a file, whose footer index records each shard's row count and the byte offset of each of its arrays. The
operating system loads only the pages that searches touch, and all workers on a machine share those pages.
"""

import pickle
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import SparkSession

from rentloom.llm.arrays import lengths_to_offsets, find_run_boundaries, stable_argsort
from rentloom.storage.files import locate

# Byte alignment of arrays within a file.
_ALIGNMENT = 64


class TableSpec(NamedTuple):
    """A table's directory and name, and the NumPy dtypes of its key and value columns."""

    folder: str
    name: str
    types: tuple[str, ...]
    shards_per_file: int = 1

    @property
    def index_bytes(self) -> int:
        """The size in bytes of each file's footer index."""
        return 8 * self.shards_per_file * (1 + len(self.types))

    def file_of(self, shard: int) -> str:
        """Return the name of the file that holds a shard. The file does not exist if all its shards are empty."""
        return f"{self.name}-{shard // self.shards_per_file}"


# A lookup request: the table, and the shard and key of each requested row.
Lookup = tuple[TableSpec, np.ndarray, np.ndarray]
# Writes one shard of a table, given its keys (in any order) followed by its value arrays.
ShardWriter = Callable[[TableSpec, int, Sequence[np.ndarray]], None]


def _mounted_path(folder: str) -> str | None:
    """Return the local path for a ``file:`` URI, or None for any other file system."""
    return (
        "/" + folder.removeprefix("file:").lstrip("/")
        if folder.startswith("file:")
        else None
    )


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the directory's fully qualified URI, which executors need to resolve it."""
    file_system, path = locate(spark, folder)
    return file_system.makeQualified(path).toString()


def create_directory(spark: SparkSession, folder: str) -> None:
    """Create the directory that tasks will write shards to."""
    file_system, path = locate(spark, folder)
    file_system.mkdirs(path)


def distribute_directories(
    spark: SparkSession, folders: Sequence[str], max_bytes: int
) -> bool:
    """Make fully written directories available for executors to memory-map, or return False if over ``max_bytes``.

    Spark copies each directory to every executor unless it is already mounted there.
    """
    locations = [locate(spark, folder) for folder in folders]
    if (
        sum(
            file_system.getContentSummary(path).getLength()
            for file_system, path in locations
        )
        > max_bytes
    ):
        return False
    for folder in folders:
        if not _mounted_path(folder):
            spark.sparkContext.addFile(folder, recursive=True)
    return True


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    local_path = _mounted_path(folder)
    return (
        (fs.LocalFileSystem(), local_path)
        if local_path
        else fs.FileSystem.from_uri(folder)
    )


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a task that runs twice leaves one complete file."""
    file_system, path = _resolve_file_system(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def _append_array(stream: pa.NativeFile, array: np.ndarray | memoryview) -> int:
    """Write an array followed by alignment padding, and return its byte offset."""
    offset = stream.tell()
    stream.write(array)
    stream.write(bytes(-array.nbytes % _ALIGNMENT))
    return offset


@contextmanager
def shard_writer() -> Iterator[ShardWriter]:
    """Yield a writer that streams shards without buffering. Write all shards of a file in one ``with`` block."""
    streams: dict[tuple[str, str], tuple[pa.NativeFile, np.ndarray]] = {}

    def write_shard(table: TableSpec, shard: int, arrays: Sequence[np.ndarray]) -> None:
        if (file_key := (table.folder, table.file_of(shard))) not in streams:
            streams[file_key] = stack.enter_context(
                _open_atomic_output(*file_key)
            ), np.zeros(table.index_bytes, np.uint8)
        stream, index = streams[file_key]
        order = stable_argsort(arrays[0])
        sorted_arrays = (
            values[order].astype(dtype, copy=False)
            for values, dtype in zip(arrays, table.types, strict=True)
        )
        _read_shard_index(table, index)[shard % table.shards_per_file] = len(order), *(
            _append_array(stream, array) for array in sorted_arrays
        )

    with ExitStack() as stack:
        yield write_shard
        for stream, index in streams.values():
            stream.write(index)


def _read_shard_index(table: TableSpec, file_bytes: np.ndarray) -> np.ndarray:
    """Return a view of a file's footer index, with one row per shard."""
    return (
        file_bytes[-table.index_bytes :].view("<i8").reshape(table.shards_per_file, -1)
    )


def write_object(folder: str, name: str, value: Any) -> None:
    """Serialize an object for ``mmap_object``, writing its NumPy and Arrow buffers out-of-band to a separate file."""
    buffers: list[pickle.PickleBuffer] = []
    pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    arrays = [buffer.raw() for buffer in buffers]
    with _open_atomic_output(folder, f"{name}.arrays") as stream:
        for array in arrays:
            _append_array(stream, array)
        # Always pad the file, because an empty file cannot be memory-mapped.
        stream.write(bytes(_ALIGNMENT))
    with _open_atomic_output(folder, name) as stream:
        stream.write(pickle.dumps((pickled, [len(array) for array in arrays])))


def _mmap_file(folder: str, name: str) -> np.ndarray:
    """Memory-map a file as bytes (empty if missing). No file descriptor stays open, so thousands can be mapped."""
    path = Path(_mounted_path(folder) or SparkFiles.get(folder.rpartition("/")[2]))
    if not path.is_dir():
        raise FileNotFoundError(f"this executor cannot see the folder {folder}")
    if not (path / name).exists():
        return np.zeros(0, np.uint8)
    with pa.memory_map(str(path / name)) as file:
        return np.frombuffer(file.read_buffer(), np.uint8)


def mmap_object(folder: str, name: str) -> Any:
    """Load an object from a distributed directory. Its arrays are zero-copy and shared by all workers on a machine."""
    pickled, sizes = pickle.loads(_mmap_file(folder, name))
    file_bytes = _mmap_file(folder, f"{name}.arrays")
    offsets = lengths_to_offsets([size + -size % _ALIGNMENT for size in sizes])
    return pickle.loads(
        pickled,
        buffers=[
            file_bytes[offset : offset + size] for offset, size in zip(offsets, sizes)
        ],
    )


def _fetch_shard(table: TableSpec, shard: int) -> list[np.ndarray]:
    """Read one shard's arrays with range reads, without loading the whole file."""
    file_system, path = _resolve_file_system(table.folder)
    dir_info, file_info = file_system.get_file_info(
        [path, f"{path}/{table.file_of(shard)}"]
    )
    if dir_info.type != fs.FileType.Directory:
        raise FileNotFoundError(f"this executor cannot see the folder {table.folder}")
    if not file_info.is_file:
        return []
    with file_system.open_input_file(file_info.path) as stream:

        def read_array(dtype: str, offset: int, length: int) -> np.ndarray:
            return np.frombuffer(
                stream.read_at(length * np.dtype(dtype).itemsize, offset), dtype
            )

        index = _read_shard_index(
            table,
            read_array("u1", file_info.size - table.index_bytes, table.index_bytes),
        )
        n_rows, *offsets = index[shard % table.shards_per_file].tolist()
        return (
            [
                read_array(dtype, offset, n_rows)
                for dtype, offset in zip(table.types, offsets)
            ]
            if n_rows
            else []
        )


def _order_keys_for_search(shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return indices that sort the keys by shard, then by their high bits. The order affects only search speed.

    Sorting integers with their index packed into the low bits is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    shard_bits = int(shards.max(initial=1)).bit_length()
    sort_keys = (
        shards << (64 - shard_bits)
        | keys.astype(np.uint64) << (64 - 8 * keys.itemsize) >> shard_bits
    )
    packed = sort_keys >> index_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return (packed & (1 << index_bits) - 1).view(np.int64)


def _batch_binary_search(
    stored_keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's position within its own sorted range, if present, using a vectorized binary search."""
    positions, lengths = starts.copy(), lengths.copy()
    for _ in range(int(lengths.max()).bit_length()):
        halves = lengths >> 1
        positions += halves * (stored_keys.take(positions + halves) <= keys)
        lengths -= halves
    return positions - starts


def _search_shard(arrays: Sequence[np.ndarray], keys: np.ndarray) -> list[np.ndarray]:
    if not len(arrays) or not len(arrays[0]):
        return []
    stored_keys, *values = arrays
    positions = stored_keys.searchsorted(keys)
    is_found = stored_keys.take(positions, mode="clip") == keys
    return [array.take(positions, mode="clip") * is_found for array in values]


class TableReader(ABC):
    """Base class for looking up keys in sharded tables from within a task."""

    def shards_per_search(self, table: TableSpec) -> int:
        """Return the number of adjacent shards that one ``search`` call covers."""
        return 1

    @abstractmethod
    def search(
        self, table: TableSpec, shards: np.ndarray, keys: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Return one array per value column, with zeros for missing keys, or no arrays if the shards are empty."""

    def find(
        self, table: TableSpec, shards: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return the values stored for each key, with zeros for missing keys."""
        keys = keys.astype(table.types[0], copy=False)
        order = _order_keys_for_search(shards, keys)
        shards, keys = shards[order], keys[order]
        run_bounds = find_run_boundaries(shards, keys)
        shards = shards[run_bounds[:-1]]
        keys = keys[run_bounds[:-1]]
        results = np.zeros((len(table.types) - 1, len(keys)), np.uint64)
        for start, end in pairwise(
            find_run_boundaries(shards // self.shards_per_search(table)).tolist()
        ):
            for values, result in zip(
                self.search(table, shards[start:end], keys[start:end]), results
            ):
                result[start:end] = values
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.repeat(np.arange(len(keys)), np.diff(run_bounds))
        return results.take(inverse, axis=1)


class InMemoryTableReader(TableReader):
    """Reads shards held in task memory, each stored as its sorted keys followed by its value arrays."""

    def __init__(self) -> None:
        self.held: dict[tuple[TableSpec, int], Sequence[np.ndarray]] = {}

    def search(
        self, table: TableSpec, shards: np.ndarray, keys: np.ndarray
    ) -> Sequence[np.ndarray]:
        return _search_shard(self.held.get((table, int(shards[0])), ()), keys)


class RemoteTableReader(InMemoryTableReader):
    """Reads tables from directories that were not distributed. Shards are loaded lazily and cached."""

    def search(
        self, table: TableSpec, shards: np.ndarray, keys: np.ndarray
    ) -> Sequence[np.ndarray]:
        if (shard_key := (table, int(shards[0]))) not in self.held:
            self.held[shard_key] = _fetch_shard(*shard_key)
        return super().search(table, shards, keys)


class MmapTableReader(TableReader):
    """Reads tables from distributed directories. Each file is mapped once per task and its shards searched together."""

    def __init__(self) -> None:
        self.mapped: dict[tuple[str, str], np.ndarray] = {}

    def shards_per_search(self, table: TableSpec) -> int:
        return table.shards_per_file

    def search(
        self, table: TableSpec, shards: np.ndarray, keys: np.ndarray
    ) -> Sequence[np.ndarray]:
        if (
            file_key := (table.folder, table.file_of(int(shards[0])))
        ) not in self.mapped:
            self.mapped[file_key] = _mmap_file(*file_key)
        if not len(file_bytes := self.mapped[file_key]):
            return []
        index = _read_shard_index(table, file_bytes)
        views = [file_bytes.view(dtype) for dtype in table.types]
        if shards[0] == shards[-1]:
            n_rows, *offsets = index[shards[0] % table.shards_per_file].tolist()
            return _search_shard(
                [
                    view[offset // view.itemsize :][:n_rows]
                    for view, offset in zip(views, offsets)
                ],
                keys,
            )
        n_rows, *offsets = index[shards % table.shards_per_file].T
        offsets = [offset // view.itemsize for view, offset in zip(views, offsets)]
        positions = _batch_binary_search(views[0], offsets[0], n_rows, keys)
        stored_keys, *values = (
            view.take(offset + positions) for view, offset in zip(views, offsets)
        )
        is_found = (stored_keys == keys) & (n_rows > 0)
        return [array * is_found for array in values]
