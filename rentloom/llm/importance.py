"""Importance resampling of a corpus towards a target distribution, using hashed n-grams (Xie et al., 2023).

A document's weight is its log-likelihood ratio between the target and corpus bag-of-hashed-n-grams models. Adding
Gumbel noise and taking the top scores (Gumbel top-k) samples without replacement in proportion to the likelihood
ratio. Logarithms are stored as integer thousandths, so sums do not depend on partitioning.

Each text is tokenised once and never shuffled. Its materialised histogram is reused for the corpus counts and weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.sql import column
from rentloom.llm.arrays import lengths_to_offsets
from rentloom.llm.batches import Columns, broadcast, iter_chunks, map_batches
from rentloom.llm.frames import (
    prefiltered_join,
    restore_input_columns,
    nest_input_columns,
    materialize_large_stage,
    sanitize_text,
)
from rentloom.llm.hashed_features import HISTOGRAMS, HashedFeatures
from rentloom.operators.ordering import with_global_row_number
from rentloom.storage.scratch import materialize


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` percent of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("the share to draw must be 0 to 100 percent")

    def noise(self, doc_id: Column) -> Column:
        """Return Gumbel noise in thousandths. It depends only on the seed and id, so task retries are deterministic."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), doc_id.cast("string")), 256)
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / float(1 << 32)
        return F.floor(-1000 * F.ln(-F.ln(uniform)))


def _compute_histograms(
    df: DataFrame, features: HashedFeatures, text_col: str, doc_id: Column
) -> DataFrame:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"doc_id": chunk["doc_id"], **features.histograms(chunk["text"])}
            for chunk in iter_chunks(batches)
        )

    texts = df.select(
        sanitize_text(text_col).alias("text"), doc_id.cast("long").alias("doc_id")
    )
    return map_batches(texts, count_features, f"doc_id long, {HISTOGRAMS}")


def _sum_histograms(histograms: DataFrame, n_buckets: int) -> np.ndarray:
    """Sum all histograms, pre-aggregating each partition to one row per non-empty bucket."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(n_buckets, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(
                sums,
                chunk["buckets"].flatten().to_numpy(),
                chunk["counts"].flatten().cast("int64").to_numpy(),
            )
        yield {"bucket": np.flatnonzero(sums), "n": sums[sums > 0]}

    partial_sums = map_batches(
        histograms.select("buckets", "counts"), sum_partition, "bucket long, n long"
    )
    bucket_counts = partial_sums.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def compute_bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's add-one smoothed target-to-corpus log probability ratio, in thousandths rounded down."""
    ratios = (
        (target + 1.0)
        * (corpus.sum() + len(corpus))
        / ((corpus + 1.0) * (target.sum() + len(target)))
    )
    return np.floor(1000 * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of feature log ratios) per input row.

    ``target`` must have a ``text`` column. ASCII letters are lower-cased, and words are split on whitespace and ASCII
    punctuation. Null or empty text has no features and a weight of 0. Long texts are processed in full, in segments.
    Duplicate rows are counted each time in both inputs. An empty target is treated as a uniform distribution, and
    empty ``docs`` return an empty result. Ids must be integers or null. Other columns are ignored.
    """
    histograms = materialize_large_stage(
        _compute_histograms(docs, features, text_col, column(id_col))
    )
    target_counts = _sum_histograms(
        _compute_histograms(target, features, "text", F.lit(None)), features.n_buckets
    )
    get_log_ratios = broadcast(
        docs.sparkSession,
        compute_bucket_log_ratios(
            _sum_histograms(histograms, features.n_buckets), target_counts
        ),
    )
    passthrough_cols = ("doc_id", "n_words", "n_features")

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        log_ratios = get_log_ratios()
        for chunk in iter_chunks(batches):
            prefix_sums = lengths_to_offsets(
                log_ratios[chunk["buckets"].flatten().to_numpy()]
                * chunk["counts"].flatten().to_numpy()
            )
            offsets = lengths_to_offsets(chunk["buckets"].value_lengths().to_numpy())
            yield {
                "weight": np.diff(prefix_sums[offsets]),
                **{name: chunk[name] for name in passthrough_cols},
            }

    schema = "doc_id long, n_words long, n_features long, weight long"
    return map_batches(
        histograms.select("buckets", "counts", *passthrough_cols),
        compute_weights,
        schema,
    )


def with_sample_rank(
    weights: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Add ``score`` (weight plus noise) and ``rank`` to the output of ``compute_importance_weights``.

    Ranks start at 1 and are ordered by descending score, then ascending id. Unsampled rows have a null rank.
    Duplicate rows are ranked separately. Rows with a null id have a null score and are never sampled. The sort is
    range-partitioned to avoid moving all rows to a single task.
    """
    scored = materialize_large_stage(
        weights.withColumn("score", F.col("weight") + config.noise(F.col("doc_id")))
    )
    is_eligible = (F.col("n_words") >= config.min_words) & F.col("score").isNotNull()
    sample_size = config.percent * scored.filter(is_eligible).count() // 100
    ranked = with_global_row_number(
        scored.filter(is_eligible).withColumn("order", -F.col("score")),
        ["order", "doc_id"],
        "rank",
    )
    eligible = ranked.select(
        *scored.columns,
        F.when(F.col("rank") <= sample_size, F.col("rank")).alias("rank"),
    )
    return eligible.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    config: SamplingConfig = SamplingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose id was sampled, keeping their input columns and adding or replacing ``rank``.

    See ``compute_importance_weights`` and ``with_sample_rank`` for edge cases. Rows with the same id all get that
    id's best rank.
    """
    ranks = with_sample_rank(
        compute_importance_weights(
            docs, target, features, id_col=id_col, text_col=text_col
        ),
        config,
    )
    sampled_ids = (
        ranks.filter("rank IS NOT NULL")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.min("rank").alias("rank"))
    )
    nested_docs = nest_input_columns(docs, id=column(id_col).cast("long"))
    return restore_input_columns(
        prefiltered_join(nested_docs, materialize(sampled_ids), ["id"], "inner"), "rank"
    )
