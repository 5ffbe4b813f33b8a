"""Vectorised word tokenisation for a batch of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from rentloom.llm.arrays import lengths_to_offsets
from rentloom.llm.batches import buffers_to_binary_array, texts_to_buffers
from rentloom.llm.separators import WHITESPACE


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. Text ``n`` spans words ``bounds[n]`` to ``bounds[n + 1]``.

    ``codes`` index into ``vocabulary``, so equal codes mean equal words. ``starts`` are byte offsets in the batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: str = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split the texts into words, lowercasing ASCII letters first if ``lower`` is set."""
        data, offsets = texts_to_buffers(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        separator_bytes = b"".join(re.findall(separators.encode(), bytes(range(256))))
        is_word_byte = np.frombuffer(
            raw.translate(bytes(byte not in separator_bytes for byte in range(256))),
            bool,
        )
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        lengths = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - starts
        word_bytes = np.frombuffer(raw.translate(None, separator_bytes), np.uint8)
        encoded = buffers_to_binary_array(
            word_bytes, lengths_to_offsets(lengths)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            lengths,
            np.searchsorted(starts, offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct()),
            np.uint64,
            len(self.vocabulary),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes()[self.codes]

    def distinct(self) -> list[bytes]:
        """Return the vocabulary as a list."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()
