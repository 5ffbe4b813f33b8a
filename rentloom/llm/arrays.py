"""NumPy helpers for runs, ranges, spans and 64-bit hashes."""

from collections.abc import Iterable, Iterator

import numpy as np

# The constants of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    Packing each key's index into the low bits and sorting the packed values is much faster than ``np.argsort``.
    """
    if (keys[:-1] <= keys[1:]).all():
        return np.arange(len(keys))
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max()).bit_length() + index_bits - 64, 0)
    packed = keys.astype(np.uint64, copy=False) >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    # Keys that differ only in the dropped bits may be out of order. A merge sort fixes those few in linear time.
    if dropped_bits and ((sorted_keys := keys[order])[:-1] > sorted_keys[1:]).any():
        return order[np.argsort(sorted_keys, kind="stable")]
    return order


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_length: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays along the last axis until they reach ``min_length``. The last may be shorter."""
    buffer, buffered_length = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_length += array.shape[-1]
        if buffered_length >= min_length:
            combined = np.concatenate(buffer, axis=-1)
            buffer = []
            buffered_length = 0
            yield combined
    if buffer:
        yield np.concatenate(buffer, axis=-1)


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row ID, then start."""
    if not len(row_ids):
        return row_ids, starts, ends
    stride = int(ends.max()) + 1
    order = np.argsort(row_ids * stride + starts)
    row_ids, starts, row_offsets = (
        row_ids[order],
        starts[order],
        row_ids[order] * stride,
    )
    running_max_end = np.maximum.accumulate(row_offsets + ends[order])
    is_new_span = np.concatenate(
        [[True], (row_offsets + starts)[1:] > running_max_end[:-1]]
    )
    return (
        row_ids[is_new_span],
        starts[is_new_span],
        (running_max_end - row_offsets)[np.roll(is_new_span, -1)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_rows(columns: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
    """Hash each row across any number of uint64 columns. Inputs may be small integers rather than hashes."""
    hashes = np.zeros(n_rows, np.uint64)
    for values in columns:
        hashes = mix64(hashes + values + _STEP)
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined *= _STEP
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)
