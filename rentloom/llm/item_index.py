"""Per-task BM25 search: score documents against an inverted index of items and keep the top k in bounded heaps."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rentloom.llm.arrays import lengths_to_offsets, concat_ranges, find_run_boundaries
from rentloom.llm.batches import Columns, build_list_array
from rentloom.llm.separators import WHITESPACE_AND_PUNCTUATION
from rentloom.llm.words import Words

# Approximate size of each block of documents scored together, counted as visited postings plus score matrix cells.
BLOCK_CELLS = 1 << 18


@dataclass(frozen=True)
class Bm25:
    """Integer BM25: ``k1_tenths`` controls term frequency saturation and ``b_percent`` length normalisation."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"ranking settings out of range: {self}")

    def length_norms(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm in percent. Uses Python ints to avoid int64 overflow on large corpora."""
        scaled_lengths = [
            self.b_percent * length * n_docs // n_terms for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def saturated(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term weight."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


def count_terms(texts: pa.Array, term_bitset: np.ndarray | None = None) -> Columns:
    """Return each text's ``n_terms``, its distinct ``terms`` as 64-bit hashes, and their ``counts``.

    If ``term_bitset`` is given, only terms whose bit is set are included in ``terms`` and ``counts``.
    """
    words = Words.of(texts, WHITESPACE_AND_PUNCTUATION, lower=True)
    hashes = words.vocabulary_hashes().view(np.int64)
    stride = len(words.vocabulary) + 1
    doc_term_keys = words.owners() * stride + words.codes
    if term_bitset is not None:
        term_mask = term_bitset[(hashes >> 6) % len(term_bitset)] >> (hashes & 63) & 1
        doc_term_keys = doc_term_keys[term_mask.astype(bool)[words.codes]]
    doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
    doc_indices, codes = np.divmod(doc_term_keys, stride)
    return {
        "n_terms": words.counts(),
        "terms": build_list_array(pa.array(hashes[codes]), doc_indices, len(texts)),
        "counts": build_list_array(pa.array(counts), doc_indices, len(texts)),
    }


@dataclass(frozen=True)
class ItemIndex:
    """An inverted index of items. ``terms`` is sorted, and term ``n`` has postings ``bounds[n]:bounds[n + 1]``.

    Each posting holds an index into ``items`` and the term's weight multiplied by its frequency in that item.
    """

    items: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, postings: pa.Table) -> "ItemIndex":
        """Build the index from a non-empty table of (item, term, weight) rows."""
        sorted_postings = postings.sort_by("term")
        terms = sorted_postings["term"].to_numpy()
        items, item_indices = np.unique(
            sorted_postings["item"].to_numpy(), return_inverse=True
        )
        bounds = find_run_boundaries(terms)
        return cls(
            items,
            terms[bounds[:-1]],
            bounds,
            item_indices,
            sorted_postings["weight"].to_numpy(),
        )

    def scores(
        self, sizes: np.ndarray, terms: np.ndarray, tf_weights: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (document slice, document-by-item score matrix) per block. ``sizes`` is the terms per document."""
        term_indices = np.minimum(
            np.searchsorted(self.terms, terms), len(self.terms) - 1
        )
        n_postings = (self.bounds[term_indices + 1] - self.bounds[term_indices]) * (
            self.terms[term_indices] == terms
        )
        doc_offsets = lengths_to_offsets(sizes)
        n_items = len(self.items)
        posting_offsets = lengths_to_offsets(n_postings)[doc_offsets]
        for start, end in pairwise(
            find_run_boundaries(
                (posting_offsets[:-1] + np.arange(len(sizes)) * n_items) // BLOCK_CELLS
            )
        ):
            term_slice = slice(doc_offsets[start], doc_offsets[end])
            postings = concat_ranges(
                self.bounds[term_indices[term_slice]], n_postings[term_slice]
            )
            row_offsets = np.repeat(
                np.arange(end - start) * n_items,
                np.diff(posting_offsets[start : end + 1]),
            )
            contributions = self.weights[postings] * np.repeat(
                tf_weights[term_slice], n_postings[term_slice]
            )
            scores = np.zeros((end - start) * n_items, np.int64)
            np.add.at(scores, row_offsets + self.places[postings], contributions)
            yield slice(start, end), scores.reshape(-1, n_items)


class TopKDocuments:
    """Tracks the top ``k`` documents per item in min-heaps, ranked by descending score, then ascending id."""

    def __init__(self, items: np.ndarray, k: int):
        self.items, self.k = items, k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in items]
        # Threshold a document must exceed: the lowest-ranked entry of a full heap, otherwise a score of 0.
        self.worst_scores = np.zeros(len(items), np.int64)
        self.worst_ids = np.full(len(items), np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps from a score matrix, filtering by threshold in NumPy before looping in Python."""
        is_candidate = (scores > self.worst_scores) | (scores == self.worst_scores) & (
            doc_ids[:, None] < self.worst_ids
        )
        if np.count_nonzero(is_candidate) > self.k * len(self.items):
            is_candidate &= scores >= np.partition(scores, -self.k, axis=0)[-self.k]
        rows, cols = np.nonzero(is_candidate)
        for item_index, score, doc_id in zip(
            cols.tolist(), scores[rows, cols].tolist(), doc_ids[rows].tolist()
        ):
            heap = self.heaps[item_index]
            (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
            if len(heap) == self.k:
                self.worst_scores[item_index], self.worst_ids[item_index] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def rows(self) -> Columns:
        """Return the heap entries as ``item``, ``doc_id`` and ``score`` columns."""
        return {
            "item": np.repeat(self.items, list(map(len, self.heaps))),
            "doc_id": [-negated_id for heap in self.heaps for _, negated_id in heap],
            "score": [score for heap in self.heaps for score, _ in heap],
        }
