"""Checksums of token ids and decoded text, for comparing two runs or two tokenizers."""

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from rentloom.llm.batches import Columns, make_chunked_udf
from rentloom.llm.frames import sanitize_text, with_struct_fields
from rentloom.llm.pieces import Tokenizer


def with_round_trip(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    keep_ids: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Encode and decode each text, adding ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``spanned_bytes``.

    ``ids`` is also added if ``keep_ids`` is true. The digests are computed over the ids as little-endian 32-bit
    integers and over the decoded text as UTF-8. ``spanned_bytes`` is the total length of the pieces' source spans.
    Edge cases are handled as in ``with_pieces``.
    """
    get_codec = tokenizer.codec

    def make_digest_fn() -> Callable[[pa.StructArray], Columns]:
        decode = get_codec().decode

        def compute_digests(encoded: pa.StructArray) -> Columns:
            ids, starts, ends = (
                field.to_numpy(zero_copy_only=False) for field in encoded.flatten()
            )
            return {
                "n_tokens": list(map(len, ids)),
                "ids_sha256": [sha256(row.astype("<u4")).hexdigest() for row in ids],
                "decoded_sha256": [
                    sha256(text.encode()).hexdigest()
                    for text in decode(encoded.field("ids"))
                ],
                "spanned_bytes": [
                    (end - start).sum() for start, end in zip(starts, ends)
                ],
                "ids": encoded.field("ids"),
            }

        return compute_digests

    schema = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, spanned_bytes long"
    )
    digest_udf = make_chunked_udf(
        make_digest_fn, f"{schema}, ids array<int>" if keep_ids else schema
    )
    # Spark runs directly chained UDFs in one Python worker, so the encoded output does not pass through the JVM.
    return with_struct_fields(
        docs, digest_udf(tokenizer.encode(sanitize_text(text_col)))
    )
