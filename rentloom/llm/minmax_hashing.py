"""Min-max hash signatures (Ji et al., 2013) and exact verification of the candidate pairs found by LSH banding."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from rentloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    coalesce_arrays,
    concat_ranges,
    hash_rows,
    find_run_boundaries,
)
from rentloom.llm.batches import Columns, iter_chunks
from rentloom.llm.jaccard_tiles import Similarity, iter_shingle_sets

# Number of shingles a task pre-aggregates at a time before the shuffle.
COUNT_BATCH_SIZE = 1_000_000


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Each of the ``n_bands`` bands holds the minimum and maximum hash per permutation."""

    n_bands: int = 48
    band_permutations: int = 4
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.n_bands, self.band_permutations) < 1 or self.seed < 0:
            raise ValueError(f"banding out of range: {self}")

    def miss_chance(self, similarity: float) -> float:
        """Estimate the probability that two sets with this Jaccard similarity do not match in any band."""
        return (1 - similarity ** (2 * self.band_permutations)) ** self.n_bands

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the minimum and maximum of each set of 64-bit hashes under each permutation. Empty sets get zeros.

        Each value matches between two sets with probability equal to their Jaccard similarity. Since the minimum and
        maximum are different elements, the match rate has slightly lower variance than with twice as many
        independent minima.
        """
        n_permutations = self.n_bands * self.band_permutations
        coefficients = mix64(
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
            + np.uint64(self.seed)
        )
        sizes = np.array(list(map(len, sets)))
        elements = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        permuted = np.empty_like(elements)
        extrema = np.empty((n_permutations, 2, len(starts)), np.uint32)
        for (multiplier, increment), (minima, maxima) in zip(
            coefficients.view(np.uint32).reshape(-1, 2), extrema
        ):
            # An odd multiplier makes this a permutation of the 32-bit integers.
            np.multiply(elements, multiplier | 1, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        signatures = np.zeros((len(sets), n_permutations, 2), np.uint32)
        signatures[sizes > 0] = extrema.transpose(2, 0, 1)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per signature and band."""
        pairs = signatures.view(np.uint64).reshape(-1, self.band_permutations)
        bands = np.tile(np.arange(self.n_bands, dtype=np.uint64), len(signatures))
        return (
            hash_rows([bands, *pairs.T], len(bands))
            .view(np.int64)
            .reshape(-1, self.n_bands)
        )


def compute_set_signatures(
    batch: pa.RecordBatch, width: int, banding: Banding
) -> Columns:
    """Compute the ``size``, ``digest`` and LSH ``buckets`` of the shingle set for each (text, id) row."""
    sets = list(iter_shingle_sets(batch["text"], width))
    return {
        "id": batch["id"],
        "size": list(map(len, sets)),
        "digest": list(map(xxhash.xxh3_128_digest, sets)),
        "buckets": list(banding.buckets(banding.signatures(sets))),
    }


def shingle_holders(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Columns]:
    """Pre-aggregate (text, id) rows to (shingle, id), with a null ``id`` if several buffered rows share the shingle."""

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        sets = list(iter_shingle_sets(batch["text"], width))
        return np.array(
            [
                np.concatenate(sets),
                np.repeat(batch["id"].to_numpy(), list(map(len, sets))),
            ]
        )

    for shingles, ids in coalesce_arrays(
        map(build_postings, iter_chunks(batches)), COUNT_BATCH_SIZE
    ):
        order = np.argsort(shingles)
        bounds = find_run_boundaries(shingles[order])
        first_indices = order[bounds[:-1]]
        yield {
            "shingle": shingles[first_indices],
            "id": pa.array(ids[first_indices], mask=np.diff(bounds) > 1),
        }


class _DeltaEncodedSets:
    """Sets stored as deltas from the majority set. Two sets differ on the shingles found in exactly one delta.

    Near-duplicates have small deltas, so exact distances are much cheaper to compute than full set intersections.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        set_indices = np.repeat(np.arange(len(sets)), self.sizes)
        _, codes, doc_frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_majority = 2 * doc_frequencies > len(sets)
        in_majority = is_majority[codes]
        is_missing = np.ones((len(sets), np.count_nonzero(is_majority)), bool)
        is_missing[
            set_indices[in_majority], (np.cumsum(is_majority) - 1)[codes[in_majority]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_indices = np.concatenate([set_indices[~in_majority], missing_rows])
        codes = np.concatenate(
            [codes[~in_majority], np.flatnonzero(is_majority)[missing_cols]]
        )
        self.n_departures = np.bincount(set_indices, minlength=len(sets))
        self.codes, self.set_bounds = codes[
            np.argsort(set_indices, kind="stable")
        ], lengths_to_offsets(self.n_departures)
        self.owners = set_indices[np.argsort(codes)]
        self.code_bounds = lengths_to_offsets(np.bincount(codes))

    def overlaps(self, row: int) -> np.ndarray:
        """Return the intersection size between the set at index ``row`` and every set."""
        codes = self.codes[self.set_bounds[row] : self.set_bounds[row + 1]]
        starts = self.code_bounds[codes]
        n_shared_deltas = np.bincount(
            self.owners[concat_ranges(starts, self.code_bounds[codes + 1] - starts)],
            None,
            len(self.sizes),
        )
        distances = self.n_departures[row] + self.n_departures - 2 * n_shared_deltas
        return (self.sizes[row] + self.sizes - distances) // 2


def _union_similar_sets(
    sets: Sequence[np.ndarray],
    blocks: np.ndarray,
    labels: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Return labels after merging similar sets, comparing across a tile's two blocks or within its only block."""
    encoded_sets = _DeltaEncodedSets(sets)
    labels = labels.copy()
    in_first_block = blocks == blocks[0]
    probe_mask, target_mask = (
        (in_first_block, in_first_block)
        if in_first_block.all()
        else sorted((in_first_block, ~in_first_block), key=np.count_nonzero)
    )
    for row in np.flatnonzero(probe_mask):
        if (is_candidate := target_mask & (labels != labels[row])).any():
            size_sums = encoded_sets.sizes[row] + encoded_sets.sizes
            if (
                is_match := is_candidate
                & similarity.reached(encoded_sets.overlaps(row), size_sums)
            ).any():
                is_match[row] = True
                labels[np.isin(labels, labels[is_match])] = labels[is_match].min()
    return labels


def confirmed_links(tiles: pa.RecordBatch, similarity: Similarity) -> Iterator[Columns]:
    """Verify candidate pairs in complete tiles of (text, tile, block, label) rows.

    Each label linked to a smaller one is emitted as ``id``, with the minimum linked label as ``label``.
    """
    sets = list(iter_shingle_sets(tiles["text"], similarity.shingle_words))
    blocks = tiles["block"].to_numpy()
    old_labels = tiles["label"].to_numpy()
    tile_slices = [
        slice(*span)
        for span in pairwise(find_run_boundaries(tiles["tile"].to_numpy()).tolist())
    ]
    new_labels = np.concatenate(
        [
            _union_similar_sets(sets[tile], blocks[tile], old_labels[tile], similarity)
            for tile in tile_slices
        ]
    )
    yield {
        "id": old_labels[new_labels != old_labels],
        "label": new_labels[new_labels != old_labels],
    }
