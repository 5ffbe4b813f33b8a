"""Compare full reports with brute-force Python references that scan every position of every text."""

import hashlib
import math
import struct
import zlib
from collections import Counter

import pytest
import xxhash

from rentloom.llm import queries
from tests.llm.corpus import tokenize_words, write_data_folder, split

LICENSE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def table(spark, data_dir, name="documents"):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def collect_by_doc_id(report_df, *columns):
    rows = report_df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1:]) for row in rows}


def find_phrase_positions(phrase, words):
    return [
        pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
    ]


def test_license_scan_matches_reference(spark, odd_corpus):
    expected = {}
    for doc in table(spark, odd_corpus).collect():
        words = tokenize_words(doc.text)
        matches = {
            label: find_phrase_positions(tokenize_words(phrase), words)
            for label, phrase in LICENSE_PHRASES.items()
        }
        positions = sum(matches.values(), [])
        labels = ",".join(sorted(filter(matches.get, matches)))
        expected[doc.doc_id] = (
            len(words),
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
            labels,
        )
    report_df = queries.license_scan(spark, odd_corpus)
    assert (
        collect_by_doc_id(
            report_df, "n_words", "n_base", "first_word", "last_word", "base_labels"
        )
        == expected
    )


def test_quality_counts_match_reference(spark, odd_corpus):
    expected = {}
    for doc in table(spark, odd_corpus).collect():
        text, words = doc.text or "", split(doc.text)
        lines = list(filter(split, text.split("\n")))
        ngrams = [words[pos : pos + 5] for pos in range(len(words) - 4)]
        repeated_positions = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for n in range(5)
        }
        counts = (
            len(words),
            sum(map(len, words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        expected[doc.doc_id] = (
            *counts,
            len(repeated_positions),
            len(words) < 10 or 5 * len(repeated_positions) > len(words),
        )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert (
        collect_by_doc_id(queries.quality_rules(spark, odd_corpus), *columns)
        == expected
    )


def test_unigram_scores_match_reference(spark, odd_corpus):
    tokens_by_doc = {
        doc.doc_id: [*split(doc.text, lower=True), None]
        for doc in table(spark, odd_corpus).collect()
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in tokens_by_doc
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not held_out[doc_id]
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = {}
    for doc_id, tokens in tokens_by_doc.items():
        score = pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        expected[doc_id] = (
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            score,
        )
    report_df = queries.language_model_scores(spark, odd_corpus)
    assert (
        collect_by_doc_id(
            report_df, "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
        )
        == expected
    )


def test_benchmark_contamination_matches_reference(spark, odd_corpus):
    items = {
        str(item.item_id): tokenize_words(item.text)
        for item in table(spark, odd_corpus, "benchmark").collect()
    }
    ngrams = [
        (item_id, tokens[n : n + 13])
        for item_id, tokens in items.items()
        if tokens
        for n in range(max(len(tokens) - 12, 1))
    ]
    expected = {}
    for doc in table(spark, odd_corpus).collect():
        words = tokenize_words(doc.text)
        matches = [
            (item_id, pos, len(ngram))
            for item_id, ngram in ngrams
            for pos in find_phrase_positions(ngram, words)
        ]
        n_hit = len({pos + n for _, pos, length in matches for n in range(length)})
        item_ids = sorted({item_id for item_id, _, _ in matches})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected[doc.doc_id] = (
            len(words),
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= len(words),
        )
    report_df = queries.benchmark_contamination(spark, odd_corpus)
    assert (
        collect_by_doc_id(
            report_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )


def seeded_hash(value: bytes | None) -> int:
    """Reproduce Spark's ``xxhash64(0, value)``, where each argument's hash seeds the next and nulls are skipped."""
    state = xxhash.xxh64_intdigest(struct.pack("<i", 0), 42)
    state = state if value is None else xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def test_shard_manifest_matches_reference(spark, odd_corpus, tmp_path):
    source_expr = (
        "array('web', 'web', 'web', 'books', 'news', NULL)[int(doc_id % 6)] AS source"
    )
    data_dir = write_data_folder(
        tmp_path,
        documents=table(spark, odd_corpus).drop("source").selectExpr("*", source_expr),
    )
    docs = table(spark, data_dir).collect()
    keyed_docs = []
    for source in (None, "books", "news", "web"):
        source_docs = [doc for doc in docs if doc.source == source]
        source_docs.sort(key=lambda doc: seeded_hash(struct.pack("<q", doc.doc_id)))
        offset = seeded_hash(source and source.encode()) % 2**32 / 2**32
        keyed_docs += [
            ((rank + offset) / len(source_docs), doc)
            for rank, doc in enumerate(source_docs)
        ]
    expected, shard_sizes = {}, Counter()
    for pos, (_, doc) in enumerate(sorted(keyed_docs, key=lambda entry: entry[0])):
        shard = 8 * pos // len(docs)
        content = (doc.text or "").encode()
        expected[doc.doc_id] = (
            len(content) + 1,
            zlib.crc32(content),
            shard,
            shard_sizes[shard],
        )
        shard_sizes[shard] += 1
    assert (
        collect_by_doc_id(
            queries.stratified_shards(spark, data_dir),
            "size",
            "text_crc32",
            "shard",
            "slot",
        )
        == expected
    )
