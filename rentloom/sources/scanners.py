"""Find record boundaries in one block of a file, given the parser state at the start of the block.

A scanner's ``cut`` takes the block's next chunk and splits it like ``bytes.split``: the first part continues the
open record, every part but the last completes a record, and the last part starts the next one.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate size of the chunks in which a block is scanned.
CHUNK_BYTES = 1 << 20

Block = dict[str, Any]


def _json_string_pattern(word: str) -> bytes:
    """Build a regex that matches ``word`` as a JSON string, allowing any character to be Unicode-escaped."""
    return (
        '"' + "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in word) + '"'
    ).encode()


_FEATURES_PATTERN = re.compile(_json_string_pattern("features") + rb"\s*:\s*\[")
_TYPE_PATTERN = re.compile(
    _json_string_pattern("type")
    + rb"\s*:\s*("
    + _json_string_pattern("FeatureCollection")
    + rb")?"
)
_IS_STRUCTURAL_CHAR = bytes(byte in b'"{}[],\n' for byte in range(256))
_DEPTH_DELTA = np.array(
    [(byte in b"{[") - (byte in b"}]") for byte in range(256)], np.int8
)


def blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Block, Iterator[bytes]]]:
    """Group consecutive rows by ``file_name`` and ``block``, yielding each block's metadata and ``piece`` chunks."""

    def iter_chunks() -> Iterator[tuple[Block, bytes]]:
        for batch in filter(len, batches):
            is_boundary = (
                np.diff(np.cumsum(pc.binary_length(batch["piece"])) // CHUNK_BYTES) > 0
            )
            for key in (batch["file_name"], batch["block"]):
                is_boundary |= pc.not_equal(key[1:], key[:-1]).to_numpy(
                    zero_copy_only=False
                )
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            ):
                (block,) = batch.drop_columns("piece").slice(start, 1).to_pylist()
                yield block, b"".join(
                    batch["piece"][start:end].to_numpy(zero_copy_only=False)
                )

    for block, group in groupby(iter_chunks(), key=lambda chunk: chunk[0]):
        yield block, (data for _, data in group)


@dataclass
class CsvScanner:
    """Split CSV records on unquoted line feeds, skipping empty lines. Chunks must consist of whole lines."""

    is_open: bool

    def cut(self, data: bytes) -> list[bytes]:
        """Split the next chunk at record boundaries."""
        records, lines = [], []
        for line in data.split(b"\n")[:-1]:
            if self.is_open or line not in (b"", b"\r"):
                lines += (line, b"\n")
                self.is_open ^= line.count(b'"') % 2 == 1
                if not self.is_open:
                    records.append(b"".join(lines))
                    lines = []
        return [*records, b"".join(lines)]


@dataclass
class LineScanner:
    """Treat each non-blank line as a record. Chunks must end inside such a line, except at the end of the file."""

    is_open: bool

    def cut(self, data: bytes) -> list[bytes]:
        """Split the next chunk at record boundaries."""
        *lines, remainder = data.split(b"\n")
        was_open, self.is_open = self.is_open, True
        return [
            *(
                line
                for i, line in enumerate(lines)
                if line.strip() or was_open and i == 0
            ),
            remainder,
        ]


def _find_structural_chars(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets and byte values of JSON structural characters, and whether the quote count is odd at each."""
    masked = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(np.frombuffer(masked.translate(_IS_STRUCTURAL_CHAR), bool))
    chars = np.frombuffer(masked, np.uint8)[offsets]
    return offsets, chars, np.logical_xor.accumulate(chars == ord('"'))


@dataclass
class FeatureArrayScanner:
    """Treat each element of the top-level ``features`` array as a record. Chunks must end in a structural character.

    ``under_features`` is true if the most recently opened top-level array or object is the ``features`` array.
    ``is_collection`` is determined by the first top-level ``type`` key. It is false if the first JSON value ends,
    or has a line feed inside a string, before such a key is found.
    """

    in_string: bool
    depth: int
    under_features: bool
    is_collection: bool | None = None

    @property
    def is_open(self) -> bool:
        return self.under_features and self.depth >= 2

    def cut(self, data: bytes) -> list[bytes]:
        """Split the next chunk at record boundaries."""
        offsets, chars, quote_parity = _find_structural_chars(data)
        is_quoted = quote_parity ^ self.in_string
        depth_deltas = _DEPTH_DELTA[chars] * ~is_quoted
        depths = self.depth + np.cumsum(depth_deltas, dtype=np.int64)
        key_offsets = offsets[(chars == ord('"')) & is_quoted & (depths == 1)].tolist()
        if self.is_collection is None:
            self._settle_kind(
                data,
                key_offsets,
                offsets[
                    (depth_deltas < 0) & (depths == 0)
                    | is_quoted & (chars == ord("\n"))
                ],
            )

        is_value_start = (depth_deltas > 0) & (depths == 2)
        array_offsets = [
            match.end() - 1
            for offset in key_offsets
            if (match := _FEATURES_PATTERN.match(data, offset))
        ]
        in_features = np.append(
            self.under_features, np.isin(offsets[is_value_start], array_offsets)
        )[np.cumsum(is_value_start)]
        is_separator = (chars == ord(",")) & ~is_quoted & (depths == 2)
        starts = [0] * self.is_open + (
            offsets[in_features & (is_value_start | is_separator)] + 1
        ).tolist()
        ends = offsets[
            in_features & (is_separator | (depth_deltas < 0) & (depths == 1))
        ].tolist()
        self.in_string, self.depth, self.under_features = (
            bool(is_quoted[-1]),
            int(depths[-1]),
            bool(in_features[-1]),
        )
        return [
            data[start:end]
            for start, end in zip([*starts, len(data)], [*ends, len(data)])
        ]

    def _settle_kind(
        self, data: bytes, key_offsets: list[int], stop_offsets: np.ndarray
    ) -> None:
        matches = (
            _TYPE_PATTERN.match(data, offset)
            for offset in key_offsets
            if not len(stop_offsets) or offset < stop_offsets[0]
        )
        if type_match := next(filter(None, matches), None):
            self.is_collection = bool(type_match[1])
        elif len(stop_offsets):
            self.is_collection = False


def survey_csv(block: Block, chunks: Iterator[bytes]) -> Block:
    """Count a block's bytes, quotes and completed records.

    ``n_ended`` holds one record count per initial state: outside quotes, then inside quotes.
    """
    n_bytes, n_quotes, n_ended = 0, 0, [0, 0]
    for data in chunks:
        n_bytes += len(data)
        for line in data.split(b"\n"):
            n_quotes += line.count(b'"')
            n_ended[n_quotes % 2] += line not in (b"", b"\r")
    return {"n_bytes": n_bytes, "n_quotes": n_quotes, "n_ended": n_ended}


def survey_json(block: Block, chunks: Iterator[bytes]) -> Block:
    """Count a block's bytes, lines and quotes, and compute its net change in nesting depth.

    ``rises`` holds one depth change per initial state: outside a string, then inside a string.
    """
    n_bytes = 0
    n_lines = 0
    n_quotes = 0
    depth_deltas = [0, 0]
    scanner = LineScanner(block["block"] > 0)
    for data in chunks:
        _, chars, quote_parity = _find_structural_chars(data)
        depth_deltas[n_quotes % 2] += int(_DEPTH_DELTA[chars[~quote_parity]].sum())
        depth_deltas[1 - n_quotes % 2] += int(_DEPTH_DELTA[chars[quote_parity]].sum())
        n_bytes = n_bytes + len(data)
        n_lines = n_lines + len(scanner.cut(data)) - 1
        n_quotes = n_quotes + int(quote_parity[-1])
    return {
        "n_bytes": n_bytes,
        "n_lines": n_lines,
        "n_quotes": n_quotes,
        "rises": depth_deltas,
    }


def survey_members(block: Block, chunks: Iterator[bytes]) -> Block:
    """Count the ``features`` elements that end in a block whose initial ``in_string`` and ``depth`` are known.

    ``n_members`` holds one count per initial state: under another key, then under ``features``.
    ``ends_under_features`` is null if the block opens no top-level value, so its initial state carries over.
    """
    scanners = [
        FeatureArrayScanner(block["in_string"], block["depth"], under_features)
        for under_features in (False, True)
    ]
    n_members = [0, 0]
    for data in chunks:
        converged = (
            scanners[0] == scanners[1]
            or not scanners[1].is_open
            and not scanners[0].is_open
        )
        n_ended = [
            len(scanner.cut(data)) - 1 for scanner in scanners[: 1 if converged else 2]
        ]
        n_members = [n_members[0] + n_ended[0], n_members[1] + n_ended[-1]]
        if converged:
            scanners[1] = scanners[0]
    ends_under_features = (
        scanners[0].under_features if scanners[0] == scanners[1] else None
    )
    return {
        "n_members": n_members,
        "ends_under_features": ends_under_features,
        "is_collection": scanners[0].is_collection,
    }


def _split_block(
    block: Block,
    chunks: Iterator[bytes],
    scanner: CsvScanner | LineScanner | FeatureArrayScanner,
) -> Iterator[Block]:
    """Yield column batches of ``record_no`` with the full ``text``, or a ``fragment`` if the record spans blocks."""
    record_no = block["first_no"]
    spans_blocks = scanner.is_open
    buffer = []
    remaining_bytes = block["n_bytes"]
    for data in chunks:
        remaining_bytes -= len(data)
        # The reader also appends a separator to the last piece of a file, so replace it with a line feed.
        *records, remainder = scanner.cut(
            data[:-1] + b"\n" if block["is_last"] and not remaining_bytes else data
        )
        if records:
            records[0], buffer = b"".join([*buffer, records[0]]), []
            if spans_blocks:
                yield {
                    "record_no": [record_no],
                    "text": [None],
                    "fragment": [records.pop(0)],
                }
                record_no, spans_blocks = record_no + 1, False
            yield {
                "record_no": range(record_no, record_no + len(records)),
                "text": records,
                "fragment": [None] * len(records),
            }
            record_no += len(records)
        buffer.append(remainder)
    if remaining_bytes:
        raise RuntimeError(f"{block['file_name']} changed while it was read")
    if any(buffer):
        yield {"record_no": [record_no], "text": [None], "fragment": [b"".join(buffer)]}


def cut_csv(block: Block, chunks: Iterator[bytes]) -> Iterator[Block]:
    """Split a block of a CSV file into records."""
    return _split_block(block, chunks, CsvScanner(block["in_string"]))


def cut_geojson(block: Block, chunks: Iterator[bytes]) -> Iterator[Block]:
    """Split a block of a FeatureCollection or newline-delimited GeoJSON file into features."""
    if block["is_collection"]:
        return _split_block(
            block,
            chunks,
            FeatureArrayScanner(
                block["in_string"], block["depth"], block["under_features"]
            ),
        )
    return _split_block(block, chunks, LineScanner(block["block"] > 0))
