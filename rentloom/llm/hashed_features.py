"""Feature hashing of word n-grams, using the byte offsets reported by an untrained pre-tokenizer."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from rentloom.llm.batches import Columns, build_list_array
from rentloom.llm.separators import WHITESPACE_AND_PUNCTUATION

# The pre-tokenizer needs about 100x its input size in memory, so texts are split into segments at word boundaries.
SEGMENT_BYTES = 2048
# Capped because the gains of all buckets are broadcast, at eight bytes each.
MAX_BUCKETS = 1 << 22

HISTOGRAMS = "n_words long, n_features long, buckets array<int>, counts array<int>"
_SEPARATOR = re.compile(WHITESPACE_AND_PUNCTUATION.encode())


def _iter_segment_words(text: bytes, splitter: Split) -> Iterator[list[bytes]]:
    """Yield the words of each segment of a text, sliced by byte offset."""
    offset = 0
    while offset < len(text):
        boundary = _SEPARATOR.search(text, offset + SEGMENT_BYTES)
        segment = text[offset : boundary.end() if boundary else None]
        pretokenized = PreTokenizedString(segment.decode())
        splitter.pre_tokenize(pretokenized)
        yield [
            segment[start:end]
            for _, (start, end), _ in pretokenized.get_splits("original", "byte")
        ]
        offset += len(segment)


@dataclass(frozen=True)
class HashedFeatures:
    """Hashes space-joined n-grams of ``shortest`` to ``longest`` words into ``n_buckets`` buckets using CRC-32."""

    shortest: int = 1
    longest: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shortest <= self.longest
            or not 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(f"features out of range: {self}")

    def histograms(self, texts: pa.Array) -> Columns:
        """Return the ``HISTOGRAMS`` columns: each text's non-empty buckets in ascending order, and their counts."""
        splitter = Split(Regex(f"{WHITESPACE_AND_PUNCTUATION}+"), "removed")
        n_words, checksums = zip(
            *[
                self._checksums(text.lower(), splitter)
                for text in texts.cast("binary").tolist()
            ]
        )
        n_features = list(map(len, checksums))
        flat_idx = np.repeat(np.arange(len(texts)) * self.n_buckets, n_features)
        flat_idx, counts = np.unique(
            flat_idx + np.concatenate(checksums) % self.n_buckets, return_counts=True
        )
        row_idx, buckets = np.divmod(flat_idx, self.n_buckets)
        return {
            "n_words": n_words,
            "n_features": n_features,
            "buckets": build_list_array(pa.array(buckets), row_idx, len(texts)),
            "counts": build_list_array(pa.array(counts), row_idx, len(texts)),
        }

    def _checksums(self, text: bytes, splitter: Split) -> tuple[int, np.ndarray]:
        """Return the word count and the CRC-32 of every n-gram, computed incrementally from its (n-1)-gram prefix."""
        n_words = 0
        overlap = []
        checksums = [np.zeros(0, np.uint32)]
        for segment_words in _iter_segment_words(text, splitter):
            words = overlap + segment_words
            crcs = list(map(crc32, words))
            for n in range(1, self.longest + 1):
                if n > 1:
                    crcs = [
                        crc32(b" " + word, prefix_crc)
                        for word, prefix_crc in zip(words[n - 1 :], crcs)
                    ]
                if n >= self.shortest:
                    # Skip n-grams entirely within the overlap; they were counted with the previous segment.
                    checksums.append(
                        np.array(crcs[max(len(overlap) - n + 1, 0) :], np.uint32)
                    )
            n_words += len(segment_words)
            overlap = words[max(len(words) - self.longest + 1, 0) :]
        return n_words, np.concatenate(checksums)
