"""PII detection and redaction using regex patterns and a conditional random field (CRF) over word shapes."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.sql import column
from rentloom.llm.batches import Columns, broadcast, make_chunked_udf, texts_to_buffers
from rentloom.llm.crf import Crf
from rentloom.llm.frames import sanitize_text, with_struct_fields
from rentloom.llm.pii_patterns import find_pattern_spans
from rentloom.llm.word_shapes import build_line_sequences
from rentloom.llm.words import Words

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LEADING_PUNCTUATION = string.punctuation.replace("+", "").replace("(", "")


class PiiSpan(NamedTuple):
    """A detected PII span. Offsets are zero-based code point indices, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _get_character_offsets(
    texts: pa.Array, words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and the start and end code point offsets of each selected word."""
    data, offsets = texts_to_buffers(texts)
    text_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    byte_offsets = np.array(
        [
            offsets[text_indices],
            words.starts[word_indices],
            words.starts[word_indices] + words.lengths[word_indices],
        ]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    return text_indices, start - text_start, end - text_start


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF tagger with BIO labels: 0 is non-PII, 2k + 1 begins kind ``k``, and 2k + 2 continues it.

    A predicted span is kept only if at least one of its words has a probability of ``min_confidence`` or more.
    """

    kinds: tuple[str, ...]
    field: Crf
    min_confidence: float = 0.9

    def _tagged(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, kind index, start, end) for each CRF span that meets the confidence threshold."""
        words = Words.of(texts)
        lines = build_line_sequences(texts, words)
        labels, confidence = self.field.decode(lines)
        kind_indices = (labels - 1) // 2
        continues_span = np.append(
            (labels % 2 == 0) & (kind_indices == np.roll(kind_indices, 1)), False
        )
        continues_span[lines.bounds] = False
        first_words = np.flatnonzero((labels > 0) & ~continues_span[:-1])
        last_words = np.flatnonzero((labels > 0) & ~continues_span[1:])
        is_confident = (
            np.maximum.reduceat(confidence * (labels > 0), first_words)
            >= self.min_confidence
        )
        first_words = first_words[is_confident]
        last_words = last_words[is_confident]
        text_indices, starts, ends = _get_character_offsets(
            texts, words, np.array([first_words, last_words])
        )
        return zip(
            text_indices[0].tolist(),
            kind_indices[first_words].tolist(),
            starts[0].tolist(),
            ends[1].tolist(),
        )

    def _spans(self, texts: pa.Array) -> Iterator[tuple[str, list[PiiSpan]]]:
        strings = texts.to_pylist()
        spans_by_text = [
            [PiiSpan(*span, True) for span in find_pattern_spans(text)]
            for text in strings
        ]
        pattern_masks = [bytearray(len(text)) for text in strings]
        for mask, spans in zip(pattern_masks, spans_by_text):
            for span in spans:
                mask[span.start : span.end] = b"\1" * (span.end - span.start)
        for text_index, kind_index, start, end in self._tagged(texts):
            start = end - len(
                strings[text_index][start:end].lstrip(_LEADING_PUNCTUATION)
            )
            end = start + len(strings[text_index][start:end].rstrip(string.punctuation))
            if 0 in pattern_masks[text_index][start:end]:
                spans_by_text[text_index].append(
                    PiiSpan(self.kinds[kind_index], start, end, False)
                )
        for text, spans in zip(strings, spans_by_text):
            yield text, sorted(
                spans,
                key=lambda span: (self.kinds.index(span.kind), span.start, span.end),
            )

    def find(self, texts: pa.Array) -> Columns:
        """Return the PII spans in each text."""
        return {"pii_spans": [spans for _, spans in self._spans(texts)]}

    def redact(self, texts: pa.Array) -> Columns:
        """Return each text with its PII spans replaced by placeholders."""
        return {
            "text": [_redact_spans(text, spans) for text, spans in self._spans(texts)]
        }


def _redact_spans(text: str, spans: list[PiiSpan]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def train_tagger(
    labelled_df: DataFrame, max_rows: int = 5_000, max_row_chars: int = 2_000
) -> PiiTagger:
    """Train the CRF on a DataFrame of ``text`` and ``spans``, an array of (kind, start, end) in code points.

    Training runs on the driver, on a hash-based sample of up to ``max_rows`` rows with at most ``max_row_chars``
    characters each. Null texts and null spans contribute no labels. If no words are labelled, the tagger returns
    only pattern matches.
    """
    eligible_df = labelled_df.select(
        sanitize_text("text").alias("text"), "spans"
    ).filter(F.length("text") <= max_row_chars)
    return _fit_tagger(
        eligible_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).toArrow()
    )


def _fit_tagger(sample: pa.Table) -> PiiTagger:
    spans = [
        (text_index, span)
        for text_index, row_spans in enumerate(sample["spans"].to_pylist())
        for span in row_spans or []
        if span and None not in span.values()
    ]
    kinds = (
        *PATTERN_KINDS,
        *sorted({span["kind"] for _, span in spans}.difference(PATTERN_KINDS)),
    )
    texts = sample["text"].combine_chunks()
    words = Words.of(texts)
    _, starts, ends = _get_character_offsets(texts, words, np.arange(len(words.codes)))
    labels = np.zeros(len(words.codes), np.int64)
    for text_index, span in spans:
        word_indices = np.arange(words.bounds[text_index], words.bounds[text_index + 1])
        overlapping_words = word_indices[
            (starts[word_indices] < span["end"]) & (ends[word_indices] > span["start"])
        ]
        labels[overlapping_words] = 2 * kinds.index(span["kind"]) + 2
        labels[overlapping_words[:1]] -= 1
    return PiiTagger(
        kinds, Crf.fit(build_line_sequences(texts, words), labels, 2 * len(kinds) + 1)
    )


def with_pii_spans(
    docs: DataFrame, tagger: PiiTagger, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``pii_spans``, an array of (kind, start, end, by_pattern) ordered by kind, then start.

    All pattern matches are included. CRF spans that meet the confidence threshold are added with surrounding
    punctuation stripped, unless pattern matches already cover them. Ties resolve to the lowest label, which favours
    non-PII. Null text is treated as empty and has no spans. Long texts are not truncated. Rows are processed
    independently, so duplicates are preserved and empty input yields empty output.
    """
    get_tagger = broadcast(docs.sparkSession, tagger)
    schema = "pii_spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    return with_struct_fields(
        docs,
        make_chunked_udf(lambda: get_tagger().find, schema)(sanitize_text(text_col)),
    )


def redact(docs: DataFrame, tagger: PiiTagger, *, text_col: str = "text") -> DataFrame:
    """Replace the spans detected by ``with_pii_spans`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's placeholder. Null text stays null, and all other columns
    are unchanged.
    """
    get_tagger = broadcast(docs.sparkSession, tagger)
    redacted = make_chunked_udf(lambda: get_tagger().redact, "text string")(
        sanitize_text(text_col)
    )["text"]
    return docs.withColumn(text_col, F.when(column(text_col).isNotNull(), redacted))
