"""Wu-Manber multi-pattern search for equal-length sequences of integer-encoded words."""

from dataclasses import dataclass

import numpy as np

from rentloom.llm.arrays import hash_rows

# The text is split into lanes of this many positions. Each has a cursor, and all advance in one vectorised step.
WORDS_PER_LANE = 128


def _block_hashes(
    words: np.ndarray, end_positions: np.ndarray, block_size: int
) -> np.ndarray:
    """Return 31-bit hashes of the word blocks ending at ``end_positions`` (inclusive)."""
    columns = (
        words[end_positions - offset].astype(np.uint64) for offset in range(block_size)
    )
    return (hash_rows(columns, len(end_positions)) >> 33).astype(np.int64)


def _bucket_keys(
    words: np.ndarray, end_positions: np.ndarray, pattern_length: int, block_size: int
) -> np.ndarray:
    """Return sort keys: the suffix block's hash selects the bucket, and the prefix block's hash sorts within it."""
    return _block_hashes(words, end_positions, block_size) << 31 | _block_hashes(
        words, end_positions - pattern_length + block_size, block_size
    )


@dataclass(frozen=True)
class PatternTable:
    """Distinct patterns with their shift table and suffix buckets."""

    patterns: np.ndarray
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    by_key: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> "PatternTable":
        """Build the search tables from a matrix with one pattern per row. Rows must be distinct."""
        n_patterns, pattern_length = patterns.shape
        block_size = min(3, (pattern_length + 1) // 2)
        words = patterns.ravel()
        end_positions = np.arange(1, n_patterns + 1) * pattern_length - 1
        max_shift = pattern_length - block_size + 1
        shifts = np.full(
            max(8 * n_patterns, 1 << 16), max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            shifts[
                _block_hashes(words, end_positions - shift, block_size) % len(shifts)
            ] = shift
        keys = _bucket_keys(words, end_positions, pattern_length, block_size)
        key_order = np.argsort(keys)
        return cls(patterns, block_size, shifts, keys[key_order], key_order)

    def _possible_ends(self, words: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions, which the shift table cannot skip."""
        cursors = np.arange(self.patterns.shape[1] - 1, len(words), WORDS_PER_LANE)
        lane_ends = np.minimum(cursors + WORDS_PER_LANE, len(words))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _block_hashes(words, cursors, self.block) % len(self.shifts)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps, in no particular order."""
        pattern_length = self.patterns.shape[1]
        end_positions = self._possible_ends(words)
        keys = _bucket_keys(words, end_positions, pattern_length, self.block)
        entry_idx = np.searchsorted(self.keys, keys)
        entry_end = np.searchsorted(self.keys, keys, "right")
        starts = end_positions - pattern_length + 1
        matched_ids = np.full(len(end_positions), -1)
        while len(
            pending := np.flatnonzero((entry_idx < entry_end) & (matched_ids < 0))
        ):
            pattern_ids = self.by_key[entry_idx[pending]]
            is_match = (
                words[starts[pending, None] + np.arange(pattern_length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            entry_idx += 1
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]
