"""Executor-side routines of the Jaccard join: shingling, bitmap signatures, prefixes and per-tile comparisons."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from rentloom.llm.arrays import concat_ranges, find_run_boundaries, hash_windows
from rentloom.llm.batches import Columns, iter_chunks
from rentloom.llm.packed import unpack_blocks, pack_by_shard
from rentloom.llm.words import Words

# Bits per shingle: narrow for signatures shuffled to the tiles, wide for those computed locally during verification.
NARROW_BITS, WIDE_BITS = 1, 4
_MIN_BITMAP_SHINGLES = 128
# Prefixes are extended beyond the minimum length by SPARE_SHINGLES, plus one per SHINGLES_PER_SPARE in the set.
SPARE_SHINGLES, SHINGLES_PER_SPARE = 2, 64
_SPARE, _NEEDED, _LEADING = range(3)
TILE_COLUMNS = ("tile", "id", "leads", "side", "label")


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard similarity of their word shingle sets is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be 1 to 100 percent"
            )

    def reached(self, overlap, size_sum):
        """Return whether two sets with this overlap and combined size meet the threshold. Accepts scalars or arrays."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. A text of 1 to ``width`` words is one shingle."""
    for chunk in iter_chunks([texts]):
        words = Words.of(chunk, lower=True)
        hashes = words.hashes()
        shingles = hash_windows(hashes, width).view(np.int64)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                yield hash_windows(hashes[start:end], max(end - start, 1)).view(
                    np.int64
                )
            else:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                yield doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]


def bitmap(shingles: np.ndarray, bits_per_shingle: int = WIDE_BITS) -> np.ndarray:
    """Build a bitmap signature with at least ``bits_per_shingle`` bits per shingle, where each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance of two signatures is a lower bound on the size of the sets'
    symmetric difference. Widths are powers of two, so a wide signature can be XOR-folded into a narrower one.
    """
    width = (
        1 << (bits_per_shingle * max(len(shingles), _MIN_BITMAP_SHINGLES)).bit_length()
    )
    return np.packbits(
        np.bincount(shingles & (width - 1), minlength=width).astype(np.uint8) & 1
    ).view(np.uint64)


def signatures(
    batch: pa.RecordBatch,
    similarity: Similarity,
    common_shingles: np.ndarray,
    levels: np.ndarray,
) -> Columns:
    """Compute the size, digest, bitmap and prefix of each (text, id) row.

    ``common_shingles`` must be sorted; they rank last in the prefix order, by ``levels``. A set shares one of its
    first ``n_needed`` shingles with any similar set, and one of its first ``n_leading`` if that set is no smaller.
    """
    result = {
        name: []
        for name in (
            "size",
            "digest",
            "bitmap",
            "n_needed",
            "n_leading",
            "n_rare",
            "rare",
            "common",
        )
    }
    for shingles in iter_shingle_sets(batch["text"], similarity.shingle_words):
        shingle_levels = np.zeros(len(shingles), levels.dtype)
        if len(common_shingles):
            positions = np.minimum(
                np.searchsorted(common_shingles, shingles), len(common_shingles) - 1
            )
            shingle_levels = levels[positions] * (
                common_shingles[positions] == shingles
            )
        n_spare = SPARE_SHINGLES + len(shingles) // SHINGLES_PER_SPARE
        n_needed = len(shingles) * (100 - similarity.percent) // 100 + 1
        prefix = np.argsort(shingle_levels, kind="stable")[: n_needed + n_spare]
        n_rare = np.count_nonzero(shingle_levels[prefix] == 0)
        result["size"].append(len(shingles))
        result["digest"].append(xxhash.xxh3_128_digest(shingles))
        result["bitmap"].append(bitmap(shingles, NARROW_BITS).tobytes())
        result["n_needed"].append(n_needed)
        result["n_leading"].append(
            len(shingles) * (100 - similarity.percent) // (100 + similarity.percent) + 1
        )
        result["n_rare"].append(n_rare)
        result["rare"].append(shingles[prefix[:n_rare]])
        result["common"].append(shingles[prefix[n_rare:]])
    return {"id": batch["id"], **result}


def partition_postings(batch: pa.RecordBatch, n_shards: int) -> Columns:
    """Pack the rare prefix shingles of a signature batch into per-shard blocks of (shingle, id, size, role)."""
    lengths = batch["rare"].value_lengths().to_numpy()
    ids, sizes, n_needed, n_leading = (
        np.repeat(batch[name].to_numpy(), lengths)
        for name in ("id", "size", "n_needed", "n_leading")
    )
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    roles = np.select(
        [positions < n_leading, positions < n_needed], [_LEADING, _NEEDED], _SPARE
    )
    postings = np.array([batch["rare"].flatten().to_numpy(), ids, sizes, roles]).view(
        np.uint64
    )
    return pack_by_shard(postings, postings[0] % n_shards)


def shared_postings(blocks: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the postings of shingles found in multiple sets, with each shingle's minimum leading id as ``pivot``."""
    postings = unpack_blocks(blocks["block"]).view(np.int64)
    order = np.argsort(postings[0])
    counts = np.diff(find_run_boundaries(postings[0][order]))
    shingles, ids, sizes, roles = postings[:, order[np.repeat(counts > 1, counts)]]
    bounds = find_run_boundaries(shingles)
    pivot_indices = np.repeat(
        np.lexsort((ids, roles != _LEADING, shingles))[bounds[:-1]], np.diff(bounds)
    )
    yield {
        "pivot": pa.array(ids[pivot_indices], mask=roles[pivot_indices] != _LEADING),
        "id": ids,
        "size": sizes,
        "leads": pa.array(roles == _LEADING, mask=roles == _SPARE),
    }


def _intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    return np.count_nonzero(
        larger.take(larger.searchsorted(smaller), mode="clip") == smaller
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
    sizes: np.ndarray,
    bitmaps: Sequence[np.ndarray],
    labels: np.ndarray,
    similarity: Similarity,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leading row with the equal-sized or larger rows of its tile that pass the size and bitmap filters.

    Each pair is yielded once, skipping rows with the same side or label. The caller may merge labels while iterating.
    """
    leads = tiles["leads"].to_numpy(zero_copy_only=False)
    sides = tiles["side"].to_numpy()
    for start, end in pairwise(find_run_boundaries(tiles["tile"].to_numpy()).tolist()):
        tile = slice(start, end)
        width = min(map(len, bitmaps[tile]))
        folded = np.array(
            [np.bitwise_xor.reduce(bits.reshape(-1, width)) for bits in bitmaps[tile]]
        )
        leading_rows = start + np.flatnonzero(leads[tile])
        unvisited = np.ones(end - start, bool)
        for row in leading_rows[np.argsort(sizes[leading_rows], kind="stable")]:
            unvisited[row - start] = False
            in_range = (
                unvisited
                & (sizes[tile] >= sizes[row])
                & (sizes[tile] <= 100 * sizes[row] // similarity.percent)
            )
            candidates = np.flatnonzero(
                in_range & (sides[tile] != sides[row]) & (labels[tile] != labels[row])
            )
            size_sums = sizes[start + candidates] + sizes[row]
            hamming_distances = np.bitwise_count(
                folded.take(candidates, axis=0) ^ folded[row - start]
            ).sum(axis=1, dtype=np.int64)
            if len(
                candidates := candidates[
                    similarity.reached((size_sums - hamming_distances) // 2, size_sums)
                ]
            ):
                yield row, start + candidates


def screen(tiles: pa.RecordBatch, similarity: Similarity) -> Iterator[Columns]:
    """Keep the rows that belong to a candidate pair in their tile, based on the ``size`` and ``bitmap`` columns."""
    bitmaps = [np.frombuffer(bits, np.uint64) for bits in tiles["bitmap"].to_pylist()]
    is_candidate = np.zeros(len(tiles), bool)
    for row, candidates in _iter_candidate_pairs(
        tiles, tiles["size"].to_numpy(), bitmaps, tiles["label"].to_numpy(), similarity
    ):
        is_candidate[row] = is_candidate[candidates] = True
    yield {name: tiles[name].filter(is_candidate) for name in TILE_COLUMNS}


def _iter_verified_pairs(
    tiles: pa.RecordBatch, labels: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, other row, intersection size, union size) for rows with similar ``text`` and different labels."""
    shingle_sets = list(iter_shingle_sets(tiles["text"], similarity.shingle_words))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for row, candidates in _iter_candidate_pairs(
        tiles,
        sizes,
        [bitmap(shingles) for shingles in shingle_sets],
        labels,
        similarity,
    ):
        for other in candidates:
            if labels[other] != labels[row]:
                overlap = _intersection_size(shingle_sets[row], shingle_sets[other])
                size_sum = sizes[row] + sizes[other]
                if similarity.reached(overlap, size_sum):
                    yield row, other, overlap, size_sum - overlap


def spanning_links(tiles: pa.RecordBatch, similarity: Similarity) -> Iterator[Columns]:
    """Merge the labels of similar rows, and yield edges from each replaced label (``id``) to the minimum ``label``."""
    original_labels = tiles["label"].to_numpy()
    labels = original_labels.copy()
    for row, other, _, _ in _iter_verified_pairs(tiles, labels, similarity):
        low, high = sorted((labels[row], labels[other]))
        labels[labels == high] = low
    yield {
        "id": original_labels[labels != original_labels],
        "label": labels[labels != original_labels],
    }


def all_links(tiles: pa.RecordBatch, similarity: Similarity) -> Iterator[Columns]:
    """Yield every similar pair in the tiles, with the smaller id first."""
    ids = tiles["id"].to_numpy()
    rows, other_rows, n_shared, n_union = np.fromiter(
        _iter_verified_pairs(tiles, ids, similarity), (np.int64, 4)
    ).T
    yield {
        "doc_id": np.minimum(ids[rows], ids[other_rows]),
        "other_id": np.maximum(ids[rows], ids[other_rows]),
        "n_shared": n_shared,
        "n_union": n_union,
    }
