"""Multi-pattern substring search.

Spark's ``contains`` scans a text once per substring. With a few hundred tag IDs, that dominates the feature
job's runtime, so this module uses one vectorised scan over the bytes of an Arrow batch instead.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa


def make_substring_matcher(patterns: Sequence[str]) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps texts to a boolean (text, pattern) matrix of substring matches.

    Null texts match no pattern. The function is self-contained, so executors do not need this package installed.
    """
    encoded = [pattern.encode() for pattern in patterns]
    indices_by_length = {
        n: [i for i, p in enumerate(encoded) if len(p) == n]
        for n in set(map(len, encoded))
    }

    def hash_byte_windows(windows: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(windows), np.uint16)
        for byte in windows.T:
            hashes = hashes * 31 + byte
        return hashes

    def match_patterns(texts: pa.Array) -> np.ndarray:
        match_matrix = np.zeros((len(texts), len(encoded)), bool)
        binary = texts.fill_null("").cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        ends = offsets[1:] - offsets[0]
        for length, indices in indices_by_length.items():
            if length == 0:
                match_matrix[:, indices] = np.asarray(texts.is_valid())[:, None]
            elif length <= len(data):
                unique_patterns, inverse = np.unique(
                    [encoded[i] for i in indices], return_inverse=True
                )
                windows = np.lib.stride_tricks.sliding_window_view(data, length)
                # Prefilter positions with a cheap hash, then compare the remaining candidates byte for byte.
                hash_filter = np.zeros(1 << 16, bool)
                hash_filter[
                    hash_byte_windows(
                        unique_patterns.view(np.uint8).reshape(-1, length)
                    )
                ] = True
                starts = np.flatnonzero(hash_filter[hash_byte_windows(windows)])
                candidates = windows[starts].view(unique_patterns.dtype).ravel()
                pattern_ids = np.searchsorted(unique_patterns, candidates) % len(
                    unique_patterns
                )
                row_ids = np.searchsorted(ends, starts, side="right")
                is_match = (unique_patterns[pattern_ids] == candidates) & (
                    starts + length <= ends[row_ids]
                )
                matches = np.zeros((len(texts), len(unique_patterns)), bool)
                matches[row_ids[is_match], pattern_ids[is_match]] = True
                match_matrix[:, indices] = matches[:, inverse]
        return match_matrix

    return match_patterns
