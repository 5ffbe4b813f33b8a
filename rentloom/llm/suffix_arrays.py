"""Per-task steps of duplicate passage detection: minimisers, suffix sorting and match extension.

A window is ``min_words`` consecutive words, and a seed is ``seed_words`` consecutive words. A window's anchor is
its minimiser, the seed with the lowest hash. It depends only on the window's words, so identical windows have
their anchors at the same offset. An anchor's context is the text covered by all windows that selected it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from rentloom.llm.arrays import merge_spans, find_run_boundaries, hash_windows
from rentloom.llm.batches import (
    Columns,
    flatten_struct_lists,
    build_span_list_array,
    texts_to_buffers,
)
from rentloom.llm.packed import unpack_blocks, pack_by_shard
from rentloom.llm.words import Words

_POSITION_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class PassageRule:
    """Minimum length of a duplicate passage, in words. ``seed_words`` only affects performance."""

    min_words: int = 50
    seed_words: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError(
                "a seed must have at least one word, and no more than the shortest passage"
            )


def _find_anchors(words: Words, rule: PassageRule) -> tuple[np.ndarray, ...]:
    """Return each anchor's text index, seed hash, word position, and context start and exclusive end."""
    seeds = hash_windows(words.hashes(), rule.seed_words)
    minimisers = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    seeds_per_window = rule.min_words - rule.seed_words + 1
    while step := min(covered, seeds_per_window - covered):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        covered = covered + step
    text_idx = words.owners()
    windows = np.flatnonzero(
        text_idx[: len(minimisers)] == text_idx[rule.min_words - 1 :]
    )
    window_anchors = (minimisers[windows] & _POSITION_MASK).astype(np.int64)
    bounds = find_run_boundaries(window_anchors)
    positions = window_anchors[bounds[:-1]]
    first_windows = windows[bounds[:-1]]
    last_windows = windows[bounds[1:] - 1]
    return (
        text_idx[positions],
        seeds[positions].view(np.int64),
        positions,
        first_windows,
        last_windows + rule.min_words,
    )


def count_seeds(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Count the anchors per seed for each (text, id) row."""
    text_idx, seeds, *_ = _find_anchors(Words.of(batch["text"]), rule)
    order = np.lexsort((seeds, text_idx))
    bounds = find_run_boundaries(text_idx[order], seeds[order])
    first_idx = order[bounds[:-1]]
    return {
        "id": batch["id"].take(text_idx[first_idx]),
        "seed": seeds[first_idx],
        "n": np.diff(bounds),
    }


def contexts(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Extract the contexts of anchors whose seed is in the text's ``seeds``, a list of (seed, number of slices).

    A context that repeats within a text yields one row with multiple ``starts``. A seed with multiple slices is
    salted across that many buckets.
    """
    words = Words.of(batch["text"])
    raw = texts_to_buffers(batch["text"])[0].tobytes()
    listed_text_idx, listed_seeds, slice_counts = (
        values.tolist() for values in flatten_struct_lists(batch["seeds"])
    )
    slice_count_lookup = dict(zip(zip(listed_text_idx, listed_seeds), slice_counts))
    text_idx, seeds, positions, context_starts, context_ends = _find_anchors(
        words, rule
    )
    byte_ends = words.starts[context_ends - 1] + words.lengths[context_ends - 1]
    anchors = np.column_stack(
        [
            text_idx,
            seeds,
            positions - context_starts,
            context_starts - words.bounds[text_idx],
            words.starts[context_starts],
            byte_ends,
        ]
    )
    starts_by_context: dict[tuple, list[int]] = {}
    for row, seed, anchor_offset, start, start_byte, end_byte in anchors.tolist():
        if n_slices := slice_count_lookup.get((row, seed)):
            starts_by_context.setdefault(
                (raw[start_byte:end_byte], row, seed, anchor_offset, n_slices), []
            ).append(start)
    text_idx, seeds, anchor_offsets, slice_counts = (
        np.array([key[1:] for key in starts_by_context], np.int64).reshape(-1, 4).T
    )
    text_hashes = batch["text_hash"].to_numpy()[text_idx]
    return {
        "context": [key[0] for key in starts_by_context],
        "bucket": seeds
        + (
            text_hashes
            + np.array([starts[0] for starts in starts_by_context.values()], np.int64)
        )
        % slice_counts,
        "is_sliced": slice_counts > 1,
        "id": batch["id"].take(text_idx),
        "text_hash": text_hashes,
        "lead": anchor_offsets,
        "starts": list(starts_by_context.values()),
    }


class _SortedSuffixes:
    """Sorted word sequences, with the longest common prefix (LCP) length of each and its predecessor."""

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ):
        padded = np.zeros((len(starts), len(offsets) + 1), ">u4")
        in_bounds = np.arange(len(offsets)) < lengths[:, None]
        padded[:, :-1] = (
            codes.take(starts[:, None] + offsets, mode="clip") + 1
        ) * in_bounds
        self.order = np.argsort(padded.view(f"S{4 * padded.shape[1]}")[:, 0])
        mismatches = padded[self.order] != padded[np.roll(self.order, 1)]
        mismatches[:, -1] = True
        self.matched = mismatches.argmax(axis=1)

    def classes(self, n_words: int) -> np.ndarray:
        """Return an equivalence class ID per sequence, shared by sequences with the same first ``n_words`` words."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.matched < n_words)
        return class_ids


def _merge_duplicate_spans(
    ids: np.ndarray,
    text_hashes: np.ndarray,
    is_later: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    """Merge duplicate spans per document and ``is_later`` flag, which marks spans with an earlier occurrence."""
    order = np.lexsort((is_later, text_hashes, ids))
    bounds = find_run_boundaries(ids[order], text_hashes[order], is_later[order])
    rows, starts, ends = merge_spans(
        np.repeat(order[bounds[:-1]], np.diff(bounds)), starts[order], ends[order]
    )
    return {
        "id": ids[rows],
        "text_hash": text_hashes[rows],
        "start": starts,
        "end": ends,
        "later": is_later[rows],
    }


def compare_contexts(
    batch: pa.RecordBatch, rule: PassageRule, n_shards: int
) -> Iterator[Columns]:
    """Find duplicate windows in a batch of complete context buckets.

    Sorts the suffixes starting at the anchors and the reversed prefixes before them. Comparing adjacent entries
    in the two orders extends every match to the right and to the left. Two anchors share the window starting
    ``left`` words before them if they match that far to the left, and for the rest of the window to the right.

    For sliced (salted) seeds, also emits a fingerprint of each window's first occurrence in this slice, in
    packed blocks, for comparison across slices.
    """
    rows = batch["starts"].value_parent_indices().to_numpy()
    starts = batch["starts"].flatten().to_numpy()
    first_starts = starts[find_run_boundaries(rows)[:-1]]
    ids, text_hashes, anchor_offsets = (
        batch[name].to_numpy() for name in ("id", "text_hash", "lead")
    )
    is_sliced = batch["is_sliced"].to_numpy(zero_copy_only=False)
    words = Words.of(batch["context"])
    window_size = rule.min_words
    anchors = words.bounds[:-1] + anchor_offsets
    suffix_lengths = words.counts() - anchor_offsets
    suffixes = _SortedSuffixes(
        words.codes, anchors, np.arange(window_size), suffix_lengths
    )
    reversed_prefixes = _SortedSuffixes(
        words.codes,
        anchors,
        -1 - np.arange(window_size - rule.seed_words),
        anchor_offsets,
    )

    repeats_within_text = np.bincount(rows)[rows] > 1
    rows = rows[repeats_within_text]
    starts = starts[repeats_within_text]
    duplicates = [
        (rows, starts > first_starts[rows], starts, starts + words.counts()[rows])
    ]
    candidates = []
    order = np.lexsort((first_starts, text_hashes, ids))
    # Deduplicate so that a document appearing in multiple rows is counted once.
    corpus_order = order[
        find_run_boundaries(first_starts[order], text_hashes[order], ids[order])[:-1]
    ]
    for left in range(window_size - rule.seed_words + 1):
        rows = corpus_order[
            ((anchor_offsets >= left) & (suffix_lengths >= window_size - left))[
                corpus_order
            ]
        ]
        class_ids = (
            suffixes.classes(window_size - left) << 32 | reversed_prefixes.classes(left)
        )[rows]
        _, first_idx, inverse, counts = np.unique(
            class_ids, return_index=True, return_inverse=True, return_counts=True
        )
        is_duplicate = counts[inverse] > 1
        starts = first_starts[rows] + anchor_offsets[rows] - left
        is_later = rows != rows[first_idx[inverse]]
        duplicates.append(
            (
                rows[is_duplicate],
                is_later[is_duplicate],
                starts[is_duplicate],
                starts[is_duplicate] + window_size,
            )
        )
        is_candidate = ~is_later & is_sliced[rows]
        candidates.append(
            (
                rows[is_candidate],
                starts[is_candidate],
                anchors[rows[is_candidate]] - left,
            )
        )

    rows, is_later, starts, ends = map(np.concatenate, zip(*duplicates))
    yield _merge_duplicate_spans(ids[rows], text_hashes[rows], is_later, starts, ends)
    rows, starts, positions = map(np.concatenate, zip(*candidates))
    if len(rows):
        hashes = words.hashes()
        digests = b"".join(
            xxhash.xxh3_128_digest(hashes[pos : pos + window_size])
            for pos in positions.tolist()
        )
        fingerprints = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        windows = np.vstack([fingerprints, ids[rows], text_hashes[rows], starts]).view(
            np.uint64
        )
        yield pack_by_shard(windows, windows[0] % n_shards)


def compare_slices(batch: pa.RecordBatch, rule: PassageRule) -> Iterator[Columns]:
    """Find duplicate windows across the slices of a seed by comparing their fingerprints."""
    windows = unpack_blocks(batch["block"]).view(np.int64)
    hash_high, hash_low, ids, text_hashes, starts = windows[
        :, np.lexsort(windows[::-1])
    ]
    bounds = find_run_boundaries(hash_high, hash_low)
    is_later = np.ones(len(ids), bool)
    is_later[bounds[:-1]] = False
    rows = np.flatnonzero(np.repeat(np.diff(bounds) > 1, np.diff(bounds)))
    yield _merge_duplicate_spans(
        ids[rows],
        text_hashes[rows],
        is_later[rows],
        starts[rows],
        starts[rows] + rule.min_words,
    )


def cut_passages(chunk: pa.StructArray, rule: PassageRule) -> Columns:
    """Merge the marked spans of each (text, marks) row and remove those that have an earlier occurrence."""
    words, (data, offsets) = Words.of(chunk.field("text")), texts_to_buffers(
        chunk.field("text")
    )
    mark_text_idx, starts, ends, is_later = flatten_struct_lists(chunk.field("marks"))
    ends = np.minimum(ends, words.counts()[mark_text_idx])
    is_long_enough = ends - starts >= rule.min_words
    result = {"n_words": words.counts()}
    for name, mask in (
        ("repeated", is_long_enough),
        ("removed", is_long_enough & is_later),
    ):
        text_idx, span_starts, span_ends = merge_spans(
            mark_text_idx[mask], starts[mask], ends[mask]
        )
        result[f"n_{name}_words"] = np.bincount(
            text_idx, span_ends - span_starts, len(chunk)
        ).astype(np.int64)
        result[f"{name}_spans"] = build_span_list_array(
            text_idx, span_starts, span_ends, len(chunk)
        )

    text_idx, span_starts, span_ends = flatten_struct_lists(result["removed_spans"])
    word_starts = np.append(words.starts, len(data))
    keep_mask = np.ones(len(data), bool)
    for row, start_word, end_word in zip(
        text_idx,
        span_starts + words.bounds[text_idx],
        span_ends + words.bounds[text_idx],
    ):
        keep_mask[
            word_starts[start_word] : min(word_starts[end_word], offsets[row + 1])
        ] = False
    deduplicated = [
        data[start:end][keep_mask[start:end]].tobytes()
        for start, end in zip(offsets, offsets[1:])
    ]
    return {**result, "deduplicated": deduplicated}
