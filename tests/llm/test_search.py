import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, strategies

from rentloom.functions.sql import create_literal_df
from rentloom.llm import item_index, search
from rentloom.llm.item_index import TopKDocuments, Bm25
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_words,
    documents,
    generate_words,
    with_conflicting_columns,
)


def reference_search(doc_ids, texts, items, k, ranking):
    docs = [
        (doc_id, counts)
        for doc_id, text in zip(doc_ids, texts)
        if (counts := Counter(tokenize_words(text)))
    ]
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)

    def bm25_score(counts, query):
        length_norm = (
            100
            - ranking.b_percent
            + ranking.b_percent * counts.total() * len(docs) // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (
                10**9
                * counts[term]
                // (1000 * counts[term] + ranking.k1_tenths * length_norm)
            )
            for term in tokenize_words(query)
            if term in counts
        )

    hits = Counter()
    for item_id, text in set(items):
        top_k = sorted(
            (-bm25_score(counts, text), doc_id)
            for doc_id, counts in docs
            if doc_id is not None
        )[:k]
        hits.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )
    return hits


def assert_matches_reference_search(spark, k, ranking):
    rng = Random(5)
    random_texts = [
        " ".join(generate_words(rng, rng.randint(1, 80), 200)) for _ in range(80)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *[random_texts[0]] * 30]
    doc_ids = [*rng.sample(range(-500, 500), len(texts) - 3), -900, -900, None]
    query_texts = [*EDGE_CASE_TEXTS, *random_texts[:12], "unheard of", "unheard"]
    items = [
        *[(f"q{n}", text) for n, text in enumerate(query_texts)],
        ("q3", "one"),
        ("q3", "two"),
        (None, "four"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "score", "item", "terms"
    )
    items_df = with_conflicting_columns(
        create_literal_df(spark, items, "item_id string, text string"), "item", "doc_id"
    )
    actual = search.search_top_documents(docs_df, items_df, k, ranking).collect()
    assert Counter(map(tuple, actual)) == reference_search(
        doc_ids, texts, items, k, ranking
    )


@pytest.mark.parametrize(
    ("k", "ranking"), [(10, Bm25()), (1, Bm25(12, 100)), (500, Bm25(0, 0))]
)
def test_search_matches_reference(spark, k, ranking):
    assert_matches_reference_search(spark, k, ranking)


def test_partitioned_index_with_saturated_bitset_matches_reference(
    spark, as_on_cluster, monkeypatch
):
    partition_sizes = []
    build_index = search.ItemIndex.of

    class ItemIndexSpy:
        @staticmethod
        def of(postings):
            partition_sizes.append(len(postings))
            return build_index(postings)

    monkeypatch.setattr(search, "ItemIndex", ItemIndexSpy)
    monkeypatch.setattr(search, "PART_ENTRIES", 150)
    monkeypatch.setattr(search, "FILTER_WORDS", 1)
    monkeypatch.setattr(item_index, "BLOCK_CELLS", 100)
    assert_matches_reference_search(spark, 3, Bm25())
    assert len(partition_sizes) > 2 and max(partition_sizes) < 150 + 80


def test_empty_items_or_documents_return_no_hits(spark):
    docs_df = documents(spark, ["a b"])
    items_df = spark.sql("SELECT 1L AS item_id, 'a' AS text")
    assert search.search_top_documents(docs_df, items_df.limit(0)).collect() == []
    assert search.search_top_documents(docs_df.limit(0), items_df).collect() == []


@given(
    strategies.lists(
        strategies.lists(
            strategies.tuples(strategies.integers(0, 3), strategies.integers(-9, 9))
        )
    )
)
def test_top_k_is_independent_of_insertion_order(batches):
    top_k = TopKDocuments(np.array([7]), k=3)
    for batch in filter(len, batches):
        scores, doc_ids = np.array(batch).T
        top_k.offer(doc_ids, scores[:, None])
    actual = top_k.rows()
    expected = sorted(
        (-score, doc_id) for batch in batches for score, doc_id in batch if score
    )[:3]
    assert (
        sorted(
            (-score, doc_id) for score, doc_id in zip(actual["score"], actual["doc_id"])
        )
        == expected
    )


def test_length_norms_do_not_overflow_on_large_corpus():
    assert Bm25().length_norms(np.array([10**8]), 10**11, 10**14).tolist() == [
        25 + 75 * 10**5
    ]
