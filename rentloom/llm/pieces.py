"""SentencePiece encoding and decoding, with source byte offsets for each encoded piece.

Texts are normalised here to preserve their alignment with the source. The sentencepiece library then
encodes each distinct normalised word, and the piece boundaries are mapped back to source offsets.
"""

import os
from collections.abc import Callable
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from rentloom.functions.sql import column
from rentloom.llm.arrays import lengths_to_offsets, concat_ranges
from rentloom.llm.batches import (
    Columns,
    buffers_to_binary_array,
    broadcast,
    make_chunked_udf,
    texts_to_buffers,
)
from rentloom.llm.frames import sanitize_text, with_struct_fields
from rentloom.llm.piece_normaliser import (
    SPACE_MARK,
    Aligned,
    PrecompiledCharsMap,
    Normaliser,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# Approximate memory limit for a task's cache of encoded words. The cache is cleared once it is exceeded.
CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 130

# Protobuf field numbers in the model file, for the model, trainer spec and normaliser spec respectively.
_TRAINER, _NORMALISER = 2, 3
_SPACE_AS_SUFFIX, _USER_SYMBOLS, _BYTE_FALLBACK = 24, 31, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
# Later protobuf fields override earlier ones, so appending these bytes to a model disables its normalisation.
_NO_NORMALISATION = bytes(
    [
        _NORMALISER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _REMOVE_EXTRA_SPACES << 3,
        0,
    ]
)


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message and return the last value of each field, keyed by field number."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    fields: dict[int, int | bytes] = {}
    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number], pos = message[pos : pos + size], pos + size
    return fields


class PieceCodec:
    """Encodes and decodes chunks of texts with a SentencePiece model, which must have byte fallback enabled."""

    def __init__(self, model: bytes):
        self.decoder = SentencePieceProcessor(model_proto=model)
        self.merger = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        model_fields = _fields(model)
        trainer_spec = _fields(model_fields.get(_TRAINER, b""))
        normaliser_spec = _fields(model_fields.get(_NORMALISER, b""))
        character_map = normaliser_spec.get(_CHARACTER_MAP)
        if (
            not trainer_spec.get(_BYTE_FALLBACK)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normaliser_spec.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "the model must have byte fallback, and mark spaces at the start of words"
            )
        if character_map and _USER_SYMBOLS in trainer_spec:
            raise ValueError(
                "a model with both a character map and user-defined symbols is not supported"
            )
        self.normaliser = Normaliser(
            PrecompiledCharsMap(character_map) if character_map else None,
            bool(normaliser_spec.get(_DUMMY_PREFIX, 1)),
            bool(normaliser_spec.get(_REMOVE_EXTRA_SPACES, 1)),
        )
        ids = list(range(self.decoder.vocab_size()))
        pieces = self.decoder.id_to_piece(ids)
        self.piece_bytes = np.where(
            self.decoder.is_byte(ids), 1, [len(piece.encode()) for piece in pieces]
        )
        space_mark = SPACE_MARK.decode()
        self.words_are_apart = not any(
            space_mark in piece.lstrip(space_mark) for piece in pieces
        )
        self.cache: dict[bytes, bytes] = {}
        self.cached_bytes = 0

    def _word_offsets(self, text: Aligned) -> np.ndarray:
        """Return the offsets that no piece can cross.

        These are the text boundaries and, if the model's pieces never span words, the start of each run of spaces.
        """
        is_boundary = np.zeros(len(text.data) + 1, bool)
        if self.words_are_apart:
            space_starts = np.flatnonzero(text.data == SPACE_MARK[0])
            space_starts = space_starts[
                (text.data[space_starts + 1] == SPACE_MARK[1])
                & (text.data[space_starts + 2] == SPACE_MARK[2])
            ]
            is_boundary[space_starts] = True
            is_boundary[space_starts + len(SPACE_MARK)] = False
        is_boundary[text.offsets] = True
        return np.flatnonzero(is_boundary)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words using the cache. Return their concatenated ids and the number of ids per word."""
        if self.cached_bytes > CACHE_BYTES:
            self.cache, self.cached_bytes = {}, 0
        if uncached := [word for word in words if word not in self.cache]:
            encoded = self.merger.encode(uncached, num_threads=1)
            packed = np.fromiter(chain.from_iterable(encoded), np.int32).tobytes()
            ends = list(accumulate(4 * len(ids) for ids in encoded))
            self.cache.update(
                zip(
                    uncached,
                    [packed[start:end] for start, end in zip([0, *ends], ends)],
                )
            )
            self.cached_bytes += (
                len(packed)
                + sum(map(len, uncached))
                + _CACHE_ENTRY_BYTES * len(uncached)
            )
        cached_ids = list(map(self.cache.__getitem__, words))
        return (
            np.frombuffer(b"".join(cached_ids), np.int32),
            np.fromiter(map(len, cached_ids), np.int64, len(cached_ids)) // 4,
        )

    def encode(self, texts: pa.Array) -> Columns:
        """Return ``ids``, ``starts`` and ``ends`` for each text, as described in ``with_pieces``."""
        text, source_ends = self.normaliser.normalise(texts)
        word_offsets = self._word_offsets(text)
        words = buffers_to_binary_array(text.data, word_offsets).dictionary_encode()
        distinct_ids, n_ids = self._merge(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        codes = words.indices.to_numpy()
        ids = distinct_ids[
            concat_ranges(lengths_to_offsets(n_ids)[codes], n_ids[codes])
        ]
        bounds = lengths_to_offsets(n_ids[codes])[
            np.searchsorted(word_offsets, text.offsets)
        ]

        starts = text.origins[lengths_to_offsets(self.piece_bytes[ids])[:-1]]
        ends = np.roll(starts, -1)
        has_pieces = np.diff(bounds) > 0
        ends[bounds[1:][has_pieces] - 1] = source_ends[has_pieces]

        output_bounds = bounds + 2 * np.arange(len(bounds))
        is_content = np.ones(output_bounds[-1], bool)
        is_content[output_bounds[:-1]] = is_content[output_bounds[1:] - 1] = False

        def add_bos_eos(
            bos_value: int, values: np.ndarray, eos_value: int | np.ndarray
        ) -> pa.Array:
            result = np.empty(len(is_content), np.int32)
            (
                result[output_bounds[:-1]],
                result[is_content],
                result[output_bounds[1:] - 1],
            ) = (bos_value, values, eos_value)
            return pa.ListArray.from_arrays(output_bounds, result)

        source_lengths = np.diff(texts_to_buffers(texts)[1])
        return {
            "ids": add_bos_eos(self.decoder.bos_id(), ids, self.decoder.eos_id()),
            "starts": add_bos_eos(0, starts, source_lengths),
            "ends": add_bos_eos(0, ends, source_lengths),
        }

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of ids to text, skipping null ids."""
        id_lists = [
            row.values.drop_null().to_numpy().tolist() if row.is_valid else []
            for row in ids
        ]
        return [self.decoder.decode(row) if row else "" for row in id_lists]


class Tokenizer:
    """Exposes a SentencePiece model as Spark column functions.

    The model file is read on the driver and broadcast. By default it is loaded from the directory given by the
    ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        model = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self.codec: Callable[[], PieceCodec] = broadcast(spark, PieceCodec(model))

    def encode(self, text: Column) -> Column:
        """Encode a text column into a struct of ``ids``, ``starts`` and ``ends``."""
        get_codec = self.codec
        return make_chunked_udf(
            lambda: get_codec().encode,
            "ids array<int>, starts array<int>, ends array<int>",
        )(text)

    def decode(self, ids: Column) -> Column:
        """Decode a column of token id arrays into text."""
        get_codec = self.codec

        def make_decode_fn() -> Callable[[pa.Array], Columns]:
            decode = get_codec().decode
            return lambda chunk: {"text": decode(chunk)}

        return make_chunked_udf(make_decode_fn, "text string")(ids)["text"]


def with_pieces(
    docs: DataFrame, tokenizer: Tokenizer, *, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text and add ``ids`` (the sentencepiece output, including BOS and EOS), ``starts`` and ``ends``.

    Piece ``n`` covers the UTF-8 bytes from ``starts[n]`` to ``ends[n]`` of the text. If one source character yields
    several pieces, the last covers its bytes and the others have empty spans. BOS and EOS also have empty spans.

    Null text is treated as empty and yields only BOS and EOS. Long texts are not truncated. Rows are encoded
    independently, so duplicates are preserved and empty input yields empty output. The new columns replace any
    existing columns of the same name.
    """
    return with_struct_fields(docs, tokenizer.encode(sanitize_text(text_col)))


def with_decoded_text(
    df: DataFrame, tokenizer: Tokenizer, *, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from the ids.

    A null array is treated as empty. An out-of-vocabulary id raises an error.
    """
    return df.withColumn("decoded", tokenizer.decode(column(ids_col)))
