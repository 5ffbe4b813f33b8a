import os
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import SentencePieceProcessor

from rentloom.llm import pieces, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

MODEL_BYTES = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()
# Ligatures, full- and half-width forms, combining marks, control characters, the whitespace marker and special tokens.
TEXT_FRAGMENTS = [
    *"ﬁ㍿Ａｶﾞe\u0301\u0323¨\x01\x00\t\n\u3000\u200b▁😀𠀋각1",
    " ",
    " ",
    "   ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "\u1100\u1161",
]


def with_character_map(model: bytes, remove_extra_spaces: bool) -> bytes:
    """Return the model with SentencePiece's precompiled NFKC normalization rules added and its vocabulary unchanged."""

    def encode_proto_field(field_number: int, payload: bytes) -> bytes:
        length_prefix = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
        return (
            bytes([field_number << 3 | 2, *length_prefix, len(payload) >> 21]) + payload
        )

    nfkc_rules = (
        Path(sentencepiece.__file__)
        .with_name("package_data")
        .joinpath("nmt_nfkc.bin")
        .read_bytes()
    )
    return model + encode_proto_field(
        3, encode_proto_field(2, nfkc_rules) + bytes([4 << 3, remove_extra_spaces])
    )


@pytest.mark.parametrize("variant", ["as given", "mapped", "mapped and trimmed"])
def test_token_ids_and_offsets_match_sentencepiece(variant):
    model = (
        MODEL_BYTES
        if variant == "as given"
        else with_character_map(MODEL_BYTES, variant != "mapped")
    )
    rng = Random(9)
    processor = SentencePieceProcessor(model_proto=model)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *[
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9)))
            for _ in range(3000)
        ],
    ]
    encoded = pieces.PieceCodec(model).encode(pa.array(texts))
    for text, ids, starts, ends in zip(
        texts, *(column.to_pylist() for column in encoded.values())
    ):
        assert ids == processor.encode(text, add_bos=True, add_eos=True)
        expected_offsets = processor.encode_as_offset_mapping(text.encode())["offsets"]
        assert list(zip(starts[1:-1], ends[1:-1])) == list(
            map(tuple, expected_offsets)
        ), repr(text)
        assert (starts[0], ends[0], starts[-1], ends[-1]) == (
            0,
            0,
            len(text.encode()),
            len(text.encode()),
        )


def test_spans_and_decoding_round_trip_edge_case_texts(spark):
    tokenizer = pieces.Tokenizer(spark)
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "ids", "decoded"
    )
    rows = pieces.with_decoded_text(
        pieces.with_pieces(docs, tokenizer), tokenizer
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        source = (row.text or "").encode()
        assert (
            b"".join(source[start:end] for start, end in zip(row.starts, row.ends))
            == source
            == row.decoded.encode()
        )
    empty_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(1, NULL, 2))) AS ids"
    )
    assert [
        row.decoded
        for row in pieces.with_decoded_text(empty_ids_df, tokenizer).collect()
    ] == ["", "", ""]


def test_report_digests_match_sentencepiece(spark, sample_dir):
    processor = SentencePieceProcessor(model_proto=MODEL_BYTES)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in docs.join(
        queries.piece_round_trip(spark, sample_dir), "doc_id", "left"
    ).collect():
        ids = processor.encode(row.text, add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
        )
        assert row.decoded_sha256 == sha256(processor.decode(ids).encode()).hexdigest()
