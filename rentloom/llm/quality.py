"""Text quality rules: symbol and repetition counts, and each text's distance from its language's reference distribution.

All metrics are row-level Spark expressions, except for the aggregations that build the language references.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.sql import column
from rentloom.llm.frames import (
    with_columns_evaluated_once,
    restore_input_columns,
    nest_input_columns,
    sanitize_text,
)
from rentloom.llm.separators import WHITESPACE, split_words
from rentloom.operators.joins import attach, join_null_safe, split_by_bloom_filter
from rentloom.storage.scratch import materialize, with_size_statistics

# Character classes, in order: uppercase, digits and sentence punctuation, then symbols, whitespace and other letters.
_MINOR_CHAR_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:!?'"()\-¿¡…、。，！？\p{Pi}\p{Pf}\p{Pd}]""",
)
_OTHER_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
_N_CHAR_CLASSES = len(_MINOR_CHAR_CLASSES) + 3
_COUNTED_SYMBOLS = "[#*$%&|<>]"

REPEAT_WINDOW = 5
# Class shares are quantized to this many levels, which bounds the memory needed for an exact median.
_SHARE_RESOLUTION = 1000
# Number of hash buckets for each language's words, and how many of the largest buckets the first pass counts per
# requested common word. Both affect performance only.
WORD_BUCKETS, BUCKETS_PER_COMMON_WORD = 4096, 6
# Weight of one word occurrence in a non-repetitive text.
_FULL_WEIGHT = 1000

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "char_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances are base-2 Jensen-Shannon distances, from 0 (identical) to 1 (disjoint)."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.3
    max_word_distance: float = 0.27
    # The corresponding distance check is skipped for texts with fewer characters or words than this.
    min_histogram_chars: int = 200
    min_histogram_words: int = 30
    # Weight, in documents, of the pooled all-language prior used to smooth each language's class shares.
    pooled_weight: int = 10
    common_words: int = 20


def _count_matching_chars(text: Column | str, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _with_char_class_counts(df: DataFrame) -> DataFrame:
    """Add ``class_counts``. Whitespace and other letters are stripped first; the rest are counted in ``marked``."""
    df = with_columns_evaluated_once(df, rest=F.regexp_replace("text", "[ a-z]+", ""))
    df = with_columns_evaluated_once(
        df, no_letters=F.regexp_replace("rest", f"{_OTHER_LETTERS}+", "")
    ).drop("rest")
    df = with_columns_evaluated_once(
        df, marked=F.regexp_replace("no_letters", f"{WHITESPACE}+", "")
    )
    n_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    df = with_columns_evaluated_once(
        df,
        minor=F.array(
            *[
                _count_matching_chars("marked", char_class)
                for char_class in _MINOR_CHAR_CLASSES
            ]
        ),
        n_blanks=n_spaces + F.octet_length("no_letters") - F.octet_length("marked"),
        n_marked=F.length("marked"),
    )
    n_symbols = F.col("n_marked") - _array_sum(F.col("minor")).cast("int")
    n_letters = F.col("n_chars") - F.col("n_marked") - F.col("n_blanks")
    return with_columns_evaluated_once(
        df, class_counts=F.concat("minor", F.array(n_symbols, "n_blanks", n_letters))
    )


def _explode_bucketed_words(
    tokenized_df: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Return one row per word occurrence, with its ``lang`` and hash ``bucket``."""
    occurrences_df = tokenized_df.select(
        "lang", *extra_cols, F.explode("words").alias("word")
    )
    return occurrences_df.withColumn("bucket", F.pmod(F.hash("word"), WORD_BUCKETS))


def _word_occurrence_weight(words: Column) -> Column:
    """Return the weight of each word occurrence in a text, down-weighting repetitive texts.

    Ordinary text of n words has over 2 * sqrt(n) distinct words and gets the full weight. A prefix is usually enough
    to establish this, which avoids scanning the whole text.
    """
    n_words = F.greatest(F.size(words), F.lit(1))

    def weight_lower_bound(prefix: Column) -> Column:
        return F.ceil(
            _FULL_WEIGHT // 4 * F.pow(F.size(F.array_distinct(prefix)), 2) / n_words
        )

    has_full_weight = (
        weight_lower_bound(F.slice(words, 1, F.ceil(3 * F.sqrt(n_words)).cast("int")))
        >= _FULL_WEIGHT
    )
    return F.when(has_full_weight, _FULL_WEIGHT).otherwise(
        F.least(weight_lower_bound(words), F.lit(_FULL_WEIGHT))
    )


def _count_words_in_buckets(
    texts_df: DataFrame, selected_buckets_df: DataFrame, bucket_sizes_df: DataFrame
) -> DataFrame:
    """Return the weighted ``count`` of each ``word`` in the selected buckets. All other words are grouped under null."""
    weighted_df = with_columns_evaluated_once(
        with_columns_evaluated_once(texts_df, words=split_words(F.col("text"))),
        weight=_word_occurrence_weight(F.col("words")),
    )
    occurrences_df = _explode_bucketed_words(
        weighted_df, "weight", F.spark_partition_id().alias("task")
    )
    bucket_flags_df = with_size_statistics(
        selected_buckets_df.selectExpr("lang", "bucket", "true AS is_open")
    )
    flagged_df = attach(
        occurrences_df,
        bucket_flags_df,
        ["lang", "bucket"],
        spread_by=["task"],
        key_sizes=bucket_sizes_df,
    )
    by_word = flagged_df.groupBy("lang", F.expr("if(is_open, word, NULL) AS word"))
    return materialize(by_word.agg(F.sum("weight").alias("count")))


def _top_words_per_language(counts_df: DataFrame, n_common: int) -> DataFrame:
    """Return each language's top words with their ``rank``. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    return (
        counts_df.filter("word IS NOT NULL")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= n_common)
    )


def _find_common_words(texts_df: DataFrame, n_common: int) -> DataFrame:
    """Return, per ``lang``, the most frequent words with exact counts (``common``) and the total count (``n_words``).

    Avoids shuffling the full vocabulary. A bucket's size gives an upper bound on the count of every word in it, so the
    largest buckets are counted first. Any other bucket is counted only if its bound reaches the count of the
    lowest-ranked common word from that first pass.
    """
    occurrences_df = _explode_bucketed_words(
        with_columns_evaluated_once(texts_df, words=split_words(F.col("text")))
    )
    sizes_df = occurrences_df.groupBy("lang", "bucket").agg(
        F.count("*").alias("n_rows")
    )
    size_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n_rows"), "bucket")
    )
    buckets_df = materialize(
        sizes_df.withColumn("is_full", size_rank <= BUCKETS_PER_COMMON_WORD * n_common)
    )
    counts_df = _count_words_in_buckets(
        texts_df, buckets_df.filter("is_full"), buckets_df
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("n_words"))

    cutoff_df = _top_words_per_language(counts_df, n_common).filter(
        F.col("rank") == n_common
    )
    remaining_buckets_df = join_null_safe(
        buckets_df.filter("NOT is_full"), cutoff_df, ["lang"], "left"
    )
    candidate_buckets_df = remaining_buckets_df.filter(
        f"n_rows * {_FULL_WEIGHT} >= coalesce(count, 0)"
    )
    if not candidate_buckets_df.isEmpty():
        candidate_texts_df, _ = split_by_bloom_filter(
            texts_df, candidate_buckets_df, ["lang"]
        )
        counts_df = counts_df.union(
            _count_words_in_buckets(
                candidate_texts_df, candidate_buckets_df, buckets_df
            )
        )
    ranked_words = F.sort_array(
        F.collect_list(F.struct("rank", "word", "count"))
    ).alias("common")
    return join_null_safe(
        _top_words_per_language(counts_df, n_common).groupBy("lang").agg(ranked_words),
        totals_df,
        ["lang"],
    )


def build_language_references(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Build per-language reference distributions: ``lang``, ``class_shares``, ``common_words`` and ``word_shares``.

    Each character class's share is its median across documents, which is robust to junk. Every language is smoothed
    towards the pooled shares of all languages, so that a few junk texts in a rare language do not become their own
    reference.

    ``word_shares`` holds the share of each most frequent word (not normalized), followed by the combined share of all
    other words. Ties are broken in code point order. Words in repetitive texts are down-weighted so that such texts
    cannot make them look common. Null is treated as a separate language.
    """
    texts_df = docs_df.select(
        column(lang_col).alias("lang"), sanitize_text(text_col).alias("text")
    )
    eligible_df = with_columns_evaluated_once(
        texts_df, n_chars=F.length("text")
    ).filter(F.col("n_chars") >= rules.min_histogram_chars)
    quantized_shares = [
        F.round(F.try_divide(F.col("class_counts")[i], "n_chars") * _SHARE_RESOLUTION)
        for i in range(_N_CHAR_CLASSES)
    ]
    medians_df = materialize(
        _with_char_class_counts(eligible_df)
        .groupBy("lang")
        .agg(
            F.array(*[F.median(share) + 1 for share in quantized_shares]).alias(
                "steps"
            ),
            F.count("*").alias("n_docs"),
        )
    )
    pooled_shares = medians_df.selectExpr(
        [f"sum(n_docs * steps[{i}]) / sum(n_docs)" for i in range(_N_CHAR_CLASSES)]
    ).first()
    smoothed_shares = [
        F.col("n_docs") * F.col("steps")[i] + rules.pooled_weight * (share or 0)
        for i, share in enumerate(pooled_shares)
    ]
    class_shares_df = medians_df.select(
        "lang",
        F.array(*[share / sum(smoothed_shares) for share in smoothed_shares]).alias(
            "class_shares"
        ),
    )

    words_df = _find_common_words(texts_df, rules.common_words)
    histogram = _append_remainder_bin(F.col("common.count"), F.col("n_words"))
    word_shares = F.transform(histogram, lambda count: count / F.col("n_words"))
    words_df = words_df.select(
        "lang",
        F.col("common.word").alias("common_words"),
        word_shares.alias("word_shares"),
    )
    return materialize(join_null_safe(class_shares_df, words_df, ["lang"]))


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return F.concat(counts.cast("array<double>"), F.array(total - _array_sum(counts)))


def _jensen_shannon_distance(
    counts: Column, total: Column, reference_shares: Column
) -> Column:
    """Return the Jensen-Shannon distance between a histogram and a reference distribution."""

    def bin_divergence(count: Column, expected: Column) -> Column:
        observed = F.try_divide(count, total)
        return sum(
            F.when(
                share > 0, share * F.log2(2 * share / (observed + expected))
            ).otherwise(0)
            for share in (observed, expected)
        )

    return F.sqrt(
        F.greatest(
            _array_sum(F.zip_with(counts, reference_shares, bin_divergence)) / 2,
            F.lit(0.0),
        )
    )


def _exceeds_distance_limit(
    distance_col: str, limit: float, n_bins: Column, n_samples: Column
) -> Column:
    """Check whether a distance exceeds its limit after subtracting the divergence expected from sampling noise."""
    sampling_bias = F.try_divide(n_bins - 1, 8 * math.log(2) * n_samples)
    return F.coalesce(F.pow(distance_col, 2) - sampling_bias > limit**2, F.lit(False))


def _combine_window_hashes(window_hashes: Column, width: int = 1) -> Column:
    """Combine hashes of ``width``-word sliding windows into hashes of ``REPEAT_WINDOW`` words. The last few are null.

    Merging shorter windows pairwise is much cheaper than looking up every word of every window in a lambda.
    """
    if not (shift := min(width, REPEAT_WINDOW - width)):
        return window_hashes

    def merge_pairs(hashes: Column) -> Column:
        shifted = F.slice(hashes, shift + 1, F.size(hashes))
        return F.zip_with(
            hashes,
            shifted,
            lambda left, right: F.shiftleft(left, width).bitwiseXOR(right),
        )

    # Wrap the hashes in a single-element array so they are evaluated once despite being referenced three times.
    return _combine_window_hashes(
        F.transform(F.array(window_hashes), merge_pairs)[0], width + shift
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. If a text has duplicate windows, sorting by 64-bit hash makes them adjacent."""
    word_hashes = F.transform("words", lambda word: F.xxhash64(word))
    window_hashes = F.slice(
        _combine_window_hashes(word_hashes),
        1,
        F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0)),
    )
    # A lambda here would disable code generation for the whole step, including the sort.
    indexed_windows = F.arrays_zip(
        F.col("windows").alias("window"),
        F.sequence(F.lit(1), F.size("windows")).alias("start"),
    )
    sorted_windows = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(indexed_windows),
    )

    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_hash, next_hash = (F.get("in_order", j)["window"] for j in (i - 1, i + 1))
        return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

    def count_newly_covered_words(start: Column, i: Column) -> Column:
        return F.least(start - F.get("repeats", i - 1), F.lit(REPEAT_WINDOW))

    df = with_columns_evaluated_once(df, windows=window_hashes).drop("words")
    df = with_columns_evaluated_once(df, in_order=sorted_windows).drop("windows")
    df = with_columns_evaluated_once(
        df, repeats=F.sort_array(F.filter("in_order", is_duplicate)["start"])
    ).drop("in_order")
    n_covered = F.coalesce(
        _array_sum(F.transform("repeats", count_newly_covered_words)), F.lit(0)
    )
    return with_columns_evaluated_once(df, n_repeat_words=n_covered.cast("long"))


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _is_common_word_candidate(word: Column) -> Column:
    """Check whether a word may be common. In a lambda, substring search is several times faster than array search."""
    return (F.octet_length(word) <= F.col("longest_common")) & F.col(
        "common_listing"
    ).contains(word)


def _count_occurrences(word: Column) -> Column:
    without_word = F.replace("common", _pad_with_spaces(word))
    return (F.octet_length("common") - F.octet_length(without_word)) / (
        F.octet_length(word) + 2
    )


def _apply_quality_rules(
    docs_df: DataFrame,
    rules: QualityRules,
    references_df: DataFrame | None,
    text_col: str,
    lang_col: str,
) -> DataFrame:
    if references_df is None:
        references_df = build_language_references(
            docs_df, rules, text_col=text_col, lang_col=lang_col
        )
    df = nest_input_columns(
        docs_df, text=sanitize_text(text_col), lang=column(lang_col)
    )
    df = attach(df, references_df, ["lang"], spread_by=["text"])
    df = _with_char_class_counts(
        with_columns_evaluated_once(df, n_chars=F.length("text"))
    )
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    df = with_columns_evaluated_once(
        df,
        words=split_words(F.col("text")),
        lines=non_blank_lines,
        common_listing=F.concat_ws(" ", "common_words"),
        longest_common=F.array_max(
            F.transform("common_words", lambda word: F.octet_length(word))
        ),
    )
    df = with_columns_evaluated_once(
        df,
        n_words=F.size("words").cast("long"),
        word_chars=(F.col("n_chars") - F.col("n_blanks")).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        common=_pad_with_spaces(
            F.concat_ws("  ", F.filter("words", _is_common_word_candidate))
        ),
    )

    n_words = F.col("n_words")
    n_chars = F.col("n_chars")
    word_counts = F.transform("common_words", _count_occurrences)
    char_distance = _jensen_shannon_distance(
        F.col("class_counts"), n_chars, F.col("class_shares")
    )
    word_distance = _jensen_shannon_distance(
        _append_remainder_bin(F.col("word_counts"), n_words),
        n_words,
        F.col("word_shares"),
    )
    has_reference = F.col("class_shares").isNotNull()
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, word_counts=word_counts),
        n_symbols=_count_matching_chars("marked", _COUNTED_SYMBOLS).cast("long"),
        char_distance=F.when(
            has_reference & (n_chars >= rules.min_histogram_chars), char_distance
        ),
        word_distance=F.when(
            has_reference & (n_words >= rules.min_histogram_words), word_distance
        ),
    )

    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    # Characters within a word are not independent, so the word count is the sample size for both histograms.
    is_char_outlier = _exceeds_distance_limit(
        "char_distance", rules.max_char_distance, F.lit(_N_CHAR_CLASSES), n_words
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, F.size("word_shares"), n_words
    )
    return _with_repeated_word_count(df).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        }
    )


def with_quality_metrics(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    references_df: DataFrame | None = None,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``RESULT_COLUMNS``, replacing existing columns of the same name. Words are split on whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by any five-word window
    that occurs more than once. ``base_failed`` flags too few words or too many repeated words. A text is ``kept`` if
    that flag is false and both its character class and common word distributions are close to its language's.

    ``references_df`` is the output of ``build_language_references`` and is built from ``docs_df`` by default. A
    distance is null, and its check is skipped, if the text is too short or its language has no reference. A text
    exactly at a threshold is kept. A null text has no words and fails, and long texts are not truncated. Duplicate
    rows get identical results, and empty input gives empty output.
    """
    return restore_input_columns(
        _apply_quality_rules(docs_df, rules, references_df, text_col, lang_col),
        *RESULT_COLUMNS,
    )


def drop_low_quality(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    references_df: DataFrame | None = None,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the rows that ``with_quality_metrics`` marks as ``kept``, with the input columns unchanged."""
    return restore_input_columns(
        _apply_quality_rules(docs_df, rules, references_df, text_col, lang_col).filter(
            "kept"
        )
    )
