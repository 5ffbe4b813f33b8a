"""SentencePiece normalisation for a chunk of texts, tracking the source offset of every output byte."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentloom.llm.arrays import lengths_to_offsets, concat_ranges
from rentloom.llm.batches import texts_to_buffers

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class Aligned(NamedTuple):
    """Concatenated texts and their ``offsets``. ``origins`` maps each byte to the start of its source character."""

    data: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    def repeated(self, counts: np.ndarray) -> "Aligned":
        """Repeat each byte by its count: zero drops it, and more than one makes room for a longer replacement."""
        return Aligned(
            np.repeat(self.data, counts),
            np.repeat(self.origins, counts),
            lengths_to_offsets(counts)[self.offsets],
        )


class PrecompiledCharsMap:
    """A model's normalisation rules: a double-array trie of source strings, then their null-terminated replacements."""

    def __init__(self, blob: bytes):
        trie_bytes = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self.replacements = np.frombuffer(blob, np.uint8, offset=4 + trie_bytes)
        self.terminators = np.flatnonzero(self.replacements == 0)

    def _children(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's base index. XORing the base with a byte gives the child node for that byte."""
        units = self.units[nodes]
        return nodes ^ (units >> 10 << (units >> 6 & 8))

    def _longest_rules(self, text: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest rule that matches at each byte."""
        lengths = np.zeros(len(text.data), np.int64)
        replacement_offsets = np.zeros(len(text.data), np.int64)
        text_ends = np.repeat(text.offsets[1:], np.diff(text.offsets))
        starts = np.flatnonzero(text.data & 0xC0 != 0x80)
        bases = self._children(np.zeros(len(starts), np.int64))
        depth = 0
        while len(starts):
            byte = text.data[starts + depth]
            nodes = bases ^ byte
            has_child = self.units[nodes] & 0x800000FF == byte
            starts = starts[has_child]
            nodes = nodes[has_child]
            depth = depth + 1
            bases = self._children(nodes)
            is_match = self.units[nodes] & 0x100 != 0
            lengths[starts[is_match]], replacement_offsets[starts[is_match]] = (
                depth,
                self.units[bases[is_match]] & 0x7FFFFFFF,
            )
            in_bounds = starts + depth < text_ends[starts]
            starts = starts[in_bounds]
            bases = bases[in_bounds]
        return lengths, replacement_offsets

    def apply(self, text: Aligned) -> tuple[Aligned, np.ndarray]:
        """Apply the leftmost-longest rules. Return the result and a mask of the source bytes that map to a space."""
        lengths, replacement_offsets = self._longest_rules(text)
        match_starts, prev_end = [], 0
        for start, length in zip(
            np.flatnonzero(lengths).tolist(), lengths[lengths > 0].tolist()
        ):
            if start >= prev_end:
                match_starts.append(start)
                prev_end = start + length
        starts = np.array(match_starts, np.int64)
        replacement_offsets = replacement_offsets[starts]
        sizes = (
            self.terminators[np.searchsorted(self.terminators, replacement_offsets)]
            - replacement_offsets
        )
        counts = np.ones(len(text.data), np.int64)
        counts[concat_ranges(starts, lengths[starts])] = 0
        counts[starts] = sizes
        result = text.repeated(counts)
        result.data[concat_ranges(lengths_to_offsets(counts)[starts], sizes)] = (
            self.replacements[concat_ranges(replacement_offsets, sizes)]
        )
        is_space = text.data == _SPACE
        maps_to_space = (sizes == 1) & (
            self.replacements[replacement_offsets] == _SPACE
        )
        is_space[concat_ranges(starts, lengths[starts])] = np.repeat(
            maps_to_space, lengths[starts]
        )
        return result, is_space


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's normalisation settings. Without a character map, the identity mapping is used."""

    character_map: PrecompiledCharsMap | None
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def normalise(self, texts: pa.Array) -> tuple[Aligned, np.ndarray]:
        """Return the normalised texts, with spaces escaped as ``SPACE_MARK``, and each text's source end offset."""
        data, offsets = texts_to_buffers(texts)
        ends = np.diff(offsets)
        char_starts = np.arange(len(data), dtype=np.int32)
        char_starts[data & 0xC0 == 0x80] = 0
        text = Aligned(
            data,
            np.maximum.accumulate(char_starts)
            - np.repeat(offsets[:-1].astype(np.int32), ends),
            offsets,
        )
        text, is_space = (
            self.character_map.apply(text)
            if self.character_map
            else (text, data == _SPACE)
        )
        n_skipped = np.zeros_like(ends)
        if self.remove_extra_spaces:
            non_spaces = np.flatnonzero(np.append(~is_space, True))
            text = _collapse_repeated_spaces(text)
            n_skipped = (
                non_spaces[np.searchsorted(non_spaces, offsets[:-1])] - offsets[:-1]
            )
        if self.add_dummy_prefix:
            text = _add_leading_space(text, n_skipped < ends, n_skipped)
        text = _escape_spaces(text)
        return (
            _strip_trailing_space_marks(text, ends)
            if self.remove_extra_spaces
            else (text, ends)
        )


def _collapse_repeated_spaces(text: Aligned) -> Aligned:
    is_space = text.data == _SPACE
    follows_space = np.concatenate([[True], is_space])
    follows_space[text.offsets] = True
    return text.repeated(~(is_space & follows_space[:-1]))


def _add_leading_space(
    text: Aligned, needs_prefix: np.ndarray, origins: np.ndarray
) -> Aligned:
    positions = text.offsets[:-1][needs_prefix]
    origins = origins[needs_prefix]
    return Aligned(
        np.insert(text.data, positions, _SPACE),
        np.insert(text.origins, positions, origins),
        text.offsets + lengths_to_offsets(needs_prefix),
    )


def _escape_spaces(text: Aligned) -> Aligned:
    is_space = text.data == _SPACE
    data = np.frombuffer(text.data.tobytes().replace(b" ", SPACE_MARK), np.uint8)
    added_bytes = (len(SPACE_MARK) - 1) * np.searchsorted(
        np.flatnonzero(is_space), text.offsets
    )
    return Aligned(
        data,
        np.repeat(text.origins, np.where(is_space, len(SPACE_MARK), 1)),
        text.offsets + added_bytes,
    )


def _strip_trailing_space_marks(
    text: Aligned, ends: np.ndarray
) -> tuple[Aligned, np.ndarray]:
    raw = text.data.tobytes()
    keep_mask = np.ones(len(text.data), bool)
    ends = ends.copy()
    for text_index, (start, end) in enumerate(pairwise(text.offsets.tolist())):
        while raw.endswith(SPACE_MARK, start, end):
            end -= len(SPACE_MARK)
            keep_mask[end : end + len(SPACE_MARK)] = False
            ends[text_index] = text.origins[end]
    return text.repeated(keep_mask), ends
