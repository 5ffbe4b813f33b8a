"""One report per corpus operator. Each runs on a full table in a data directory and returns a summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.llm import (
    decontamination,
    html_extraction,
    importance,
    jaccard,
    kneser_ney,
    licenses,
    minhash,
    passages,
    pii,
    quality,
    search,
    sharding,
)
from rentloom.llm.inputs import read_benchmark, read_documents, read_pages
from rentloom.llm.piece_digests import with_round_trip
from rentloom.llm.pieces import Tokenizer
from rentloom.llm.pii_examples import generate_synthetic_examples


def _format_labels(labels: Column | str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _format_spans(spans: Column | str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the pattern matches, plus all detected ``spans``."""
    tagged_df = pii.with_pii_spans(
        read_documents(spark, data_dir),
        pii.train_tagger(generate_synthetic_examples(spark)),
    )
    pattern_matches = F.filter("pii_spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return tagged_df.select(
        "doc_id",
        *map(count_matches, pii.PATTERN_KINDS),
        F.sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans("pii_spans").alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    return with_round_trip(docs_df, Tokenizer(spark), keep_ids=False).drop("text")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of eight equal-sized shards stratified by source: position, size and checksum per document."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest_df = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.with_shards(manifest_df, n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard.find_similar_groups(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, matched by phrase (``base_labels``) and by phrase or notice (``labels``)."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.place").alias("first_word"),
        F.array_max("phrases.place").alias("last_word"),
        _format_labels("phrases.label").alias("base_labels"),
        _format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passages of 50+ words duplicated in the corpus, and a digest of each text with later copies removed."""
    deduplicated_df = passages.with_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id",
        (F.col("n_repeated_words") > 0).alias("has_repeat"),
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        "repeated_spans",
        "removed_spans",
        F.sha2("deduplicated", 256).alias("deduplicated_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality counts, its distances from the language reference and whether it is kept."""
    return quality.with_quality_metrics(read_documents(spark, data_dir)).select(
        "doc_id", *quality.RESULT_COLUMNS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus. The other 10% is ``held_out``."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    docs_df = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(0))
    model = kneser_ney.train(docs_df.filter("NOT held_out"))
    return kneser_ney.with_perplexity(docs_df, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page."""
    extracted_df = html_extraction.with_main_text(read_pages(spark, data_dir))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matched items."""
    contamination_df = decontamination.with_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hashed-word importance weight for the benchmark, and its ``rank`` if in the 10% sample."""
    weights_df = importance.compute_importance_weights(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return importance.with_sample_rank(weights_df).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item by BM25 score."""
    return search.search_top_documents(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at a similarity threshold of 0.85, and whether the document is kept."""
    return minhash.find_near_duplicate_groups(read_documents(spark, data_dir))
