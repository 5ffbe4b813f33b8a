"""Deduplicate repeated passages in a corpus using sparse suffix arrays, keeping the first occurrence.

Only suffixes that start at a minimiser (about one in sixteen) and whose leading words occur at least twice are kept.
They are bucketed by those words, and each bucket is sorted within one task. To handle skew, a passage shared by many
documents is split into slices of bounded size, and the per-slice results are then merged.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.sql import column
from rentloom.llm.batches import make_chunked_udf, iter_chunks, map_batches, map_groups
from rentloom.llm.components import find_exact_duplicates
from rentloom.llm.frames import (
    ORIGINAL_ROW_COL,
    prefiltered_join,
    restore_input_columns,
    nest_input_columns,
    sanitize_text,
)
from rentloom.llm.suffix_arrays import (
    PassageRule,
    compare_contexts,
    compare_slices,
    contexts,
    cut_passages,
    count_seeds,
)
from rentloom.operators.joins import attach
from rentloom.storage.scratch import materialize

# Approximate number of same-seed suffixes sorted per slice, and of slice windows merged per shard.
SLICE_SUFFIXES = 200
SHARD_WINDOWS = 500_000

RESULTS = (
    "n_words",
    "n_repeated_words",
    "n_removed_words",
    "repeated_spans",
    "removed_spans",
    "deduplicated",
)

_DOCUMENT = ["id", "text_hash"]
_SPANS = "array<struct<start: long, end: long>>"
_CONTEXTS = "context binary, bucket long, is_sliced boolean, id long, text_hash long, lead long, starts array<long>"
_MARKS = "id long, text_hash long, start long, end long, later boolean"
_CUT = (
    f"n_words long, n_repeated_words long, n_removed_words long, repeated_spans {_SPANS}, removed_spans {_SPANS}, "
    "deduplicated string"
)


def _compute_passage_marks(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Find the repeated spans in a DataFrame of (text, id, text_hash) and return them with the ``_MARKS`` schema."""
    seed_counts = materialize(
        map_batches(
            texts.select("text", "id"),
            lambda batches: (
                count_seeds(chunk, rule) for chunk in iter_chunks(batches)
            ),
            "id long, seed long, n long",
        )
    )
    repeated_seeds = materialize(
        seed_counts.groupBy("seed").agg(F.sum("n").alias("n_rows")).filter("n_rows > 1")
    )
    seeds_by_doc = materialize(
        attach(
            seed_counts,
            repeated_seeds,
            ["seed"],
            how="inner",
            spread_by=["id"],
            key_sizes=repeated_seeds,
        )
        .groupBy("id")
        .agg(
            F.collect_set(
                F.struct(
                    "seed", F.ceil(F.col("n_rows") / SLICE_SUFFIXES).alias("slices")
                )
            ).alias("seeds")
        )
    )
    suffixes = map_batches(
        prefiltered_join(texts, seeds_by_doc, ["id"], "inner").select(
            "text", *_DOCUMENT, "seeds"
        ),
        lambda batches: (contexts(chunk, rule) for chunk in iter_chunks(batches)),
        _CONTEXTS,
    )

    n_sliced = (
        repeated_seeds.filter(F.col("n_rows") > SLICE_SUFFIXES)
        .agg(F.sum("n_rows"))
        .first()[0]
        or 0
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compare = partial(
        compare_contexts,
        rule=rule,
        n_shards=max(n_partitions, n_sliced * rule.min_words // SHARD_WINDOWS),
    )
    bucket_results = materialize(
        map_groups(suffixes, "bucket", compare, f"{_MARKS}, shard int, block binary")
    )
    shard_blocks = bucket_results.filter("shard IS NOT NULL").select("block", "shard")
    cross_slice_marks = map_groups(
        shard_blocks, "shard", partial(compare_slices, rule=rule), _MARKS
    )
    return (
        bucket_results.filter("shard IS NULL")
        .drop("shard", "block")
        .union(cross_slice_marks)
    )


def with_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect repeated passages and add the ``RESULTS`` columns, replacing any existing columns of the same name.

    Words are split on whitespace and compared verbatim. A word is repeated if it is part of a run of
    ``rule.min_words`` consecutive words that also occurs elsewhere, in the same text or another. It is removed if
    that run occurs earlier, ordered by id and then by position. Spans are zero-based word offsets. ``deduplicated``
    is the text without the removed words and their trailing whitespace.

    Null text is treated as empty. Ids must be integers; rows with a null id are left intact and are excluded from
    matching. Rows with the same id and text count as one document and get the same result. Different texts with the
    same id are separate documents, ordered by text hash. Long texts are not truncated, and empty input yields empty
    output. ``docs`` is scanned several times, so it should be materialized.
    """
    text = sanitize_text(text_col)
    doc_id = column(id_col).cast("long")
    texts = docs.select(
        text.alias("text"), doc_id.alias("id"), F.xxhash64(text).alias("text_hash")
    ).dropna()
    duplicates = find_exact_duplicates(
        materialize(
            texts.select(*_DOCUMENT, F.unhex(F.sha2("text", 256)).alias("digest"))
        )
    )
    duplicate_marks = duplicates.selectExpr(
        *_DOCUMENT, "0L AS start", f"{2**31}L AS end", "id > first_id AS later"
    )
    distinct_texts = prefiltered_join(
        texts,
        duplicates.filter("id > first_id").select(*_DOCUMENT),
        _DOCUMENT,
        "left_anti",
    )
    marks = materialize(
        _compute_passage_marks(distinct_texts, rule)
        .union(duplicate_marks)
        .groupBy(*_DOCUMENT)
        .agg(F.collect_set(F.struct("start", "end", "later")).alias("marks"))
    )

    marked_docs = prefiltered_join(
        nest_input_columns(docs, id=doc_id, text_hash=F.xxhash64(text)),
        marks,
        _DOCUMENT,
        "left",
    )
    dedup_udf = make_chunked_udf(lambda: partial(cut_passages, rule=rule), _CUT)
    udf_input = F.struct(
        sanitize_text(F.col(ORIGINAL_ROW_COL)[text_col]).alias("text"), "marks"
    )
    return restore_input_columns(
        marked_docs.select(ORIGINAL_ROW_COL, dedup_udf(udf_input).alias("cut")).select(
            ORIGINAL_ROW_COL, "cut.*"
        ),
        *RESULTS,
    )
