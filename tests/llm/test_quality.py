import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from rentloom.functions.sql import create_literal_df
from rentloom.llm import quality
from tests.llm.corpus import documents, generate_words, with_conflicting_columns


def distance(counts, reference_shares):
    observed_shares = [count / sum(counts) for count in counts]
    terms = [
        p * math.log2(2 * p / (p + q))
        for pair in zip(observed_shares, reference_shares)
        for p, q in (pair, pair[::-1])
        if p
    ]
    return math.sqrt(sum(terms) / 2)


def test_distances_match_known_values_and_are_null_for_short_texts(spark):
    class_shares = [0.1, 0.1, 0.1, 0.1, 0.2, 0.4]
    word_shares = [0.3, 0.2, 0.5]
    schema = "lang string, class_shares array<double>, common_words array<string>, word_shares array<double>"
    references_df = create_literal_df(
        spark, [("en", class_shares, ["the", "of"], word_shares)], schema
    )
    rules = quality.QualityRules(
        min_words=2, min_histogram_chars=10, min_histogram_words=4
    )
    scored_row, short_row = quality.with_quality_metrics(
        documents(spark, ["the Éé 12, the # 日", "## ##"]), rules, references_df
    ).collect()
    assert scored_row.char_distance == pytest.approx(
        distance([1, 2, 1, 1, 5, 8], class_shares)
    )
    assert scored_row.word_distance == pytest.approx(distance([2, 0, 4], word_shares))
    assert (short_row.char_distance, short_row.word_distance, short_row.kept) == (
        None,
        None,
        True,
    )


def test_drops_junk_that_passes_count_rules_even_in_single_document_language(spark):
    rng = Random(10)
    good_texts = [
        " ".join(generate_words(rng, rng.randint(12, 300))) for _ in range(40)
    ]
    junk_texts = [
        "### ".join(generate_words(rng, 90)),
        " ".join(generate_words(rng, 90)).upper(),
        " ".join(word for word in generate_words(rng, 200) if len(word) > 3),
    ]
    docs = documents(spark, [*good_texts, good_texts[0], *junk_texts, None]).selectExpr(
        "doc_id", "text", "string(NULL) AS lang"
    )
    unique_lang_df = documents(spark, [junk_texts[0], good_texts[1]]).selectExpr(
        "doc_id", "text", "string(doc_id) AS lang"
    )
    docs = with_conflicting_columns(docs.union(unique_lang_df), "kept", "rest")
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted((row.text, row.kept) for row in filtered_df.collect()) == sorted(
        (text, "mine") for text in [*good_texts, *good_texts[:2]]
    )


def test_repetitive_duplicates_do_not_skew_reference_distribution(spark):
    rng = Random(15)
    good_texts = [" ".join(generate_words(rng, 200)) for _ in range(20)]
    assert [
        row.text
        for row in quality.drop_low_quality(
            documents(spark, [*good_texts, *["buy now " * 500] * 10])
        ).collect()
    ] == good_texts


def test_quality_filter_agrees_with_labels(spark, sample_dir, as_on_cluster):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = (
        quality.with_quality_metrics(docs)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    good_kept_flags, bad_kept_flags = (
        [row.kept for row in rows if row.quality == label] for label in (1, 0)
    )
    assert sum(good_kept_flags) >= 0.99 * len(good_kept_flags) and sum(
        bad_kept_flags
    ) <= 0.1 * len(bad_kept_flags)


def test_language_references_match_python_implementation(spark):
    rng = Random(16)
    texts_by_lang = {
        "en": [" ".join(generate_words(rng, 100)) for _ in range(8)]
        + ["Buy now! " * 300],
        "xx": [" ".join(f"W{n}#" for n in range(90))],
    }
    docs = create_literal_df(
        spark,
        [(lang, text) for lang in texts_by_lang for text in texts_by_lang[lang]],
        "lang string, text string",
    )

    def quantize_class_shares(text):
        counts = [
            sum(map(predicate, text))
            for predicate in (
                str.isupper,
                str.isdigit,
                "!".count,
                "#".count,
                str.isspace,
            )
        ]
        return [
            math.floor(1000 * count / len(text) + 0.5)
            for count in (*counts, len(text) - sum(counts))
        ]

    weighted_medians = {
        lang: len(texts)
        * (np.median(list(map(quantize_class_shares, texts)), axis=0) + 1)
        for lang, texts in texts_by_lang.items()
    }
    references = quality.build_language_references(docs).collect()
    assert len(references) == 2
    for lang, class_shares, common_words, word_shares in references:
        smoothed, counts = (
            weighted_medians[lang] + 10 * sum(weighted_medians.values()) / docs.count(),
            Counter(),
        )
        for words in map(str.split, texts_by_lang[lang]):
            for word in words:
                counts[word] += min(
                    math.ceil(250 * len(set(words)) ** 2 / len(words)), 1000
                )
        assert class_shares == pytest.approx(smoothed / smoothed.sum())
        assert (
            common_words == sorted(counts, key=lambda word: (-counts[word], word))[:20]
        )
        assert word_shares[:20] == pytest.approx(
            [counts[word] / counts.total() for word in common_words]
        )


def test_finds_common_words_outside_largest_buckets(spark, either_path):
    # Forty spam words each have far higher raw counts than the two common words, but only in texts of negligible weight.
    rows = [("en", f"spam{n} " * 300) for n in range(40)] + [
        ("en", f"the of the own{n} word{n}") for n in range(5)
    ]
    rows += [(None, " ".join(f"tie{n:03}" for n in range(200))), ("xx", "alone " * 50)]
    docs = create_literal_df(spark, rows, "lang string, text string")
    references = quality.build_language_references(
        docs, quality.QualityRules(common_words=2)
    ).collect()
    assert {row.lang: (row.common_words, row.word_shares) for row in references} == {
        "en": (["the", "of"], pytest.approx([8 / 32, 4 / 32, 20 / 32])),
        None: (["tie000", "tie001"], pytest.approx([0.005, 0.005, 0.99])),
        "xx": (["alone"], [1, 0]),
    }
