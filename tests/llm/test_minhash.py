import logging
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from rentloom.llm import minhash
from rentloom.llm.jaccard_tiles import Similarity
from rentloom.llm.minmax_hashing import Banding, confirmed_links
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split,
    with_conflicting_columns,
)


def reference_duplicate_groups(ids, texts, similarity=minhash.NEAR_DUPLICATE):
    def build_shingles(words):
        width = min(similarity.shingle_words, len(words))
        return {
            " ".join(words[n : n + width]) for n in range(len(words) - width + 1)
        } - {""}

    rows = [
        (doc_id, build_shingles(split(text, lower=True)))
        for doc_id, text in zip(ids, texts)
    ]
    labels = {doc_id: doc_id for doc_id in ids}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [row for row in rows if row[0] is not None and row[1]], 2
    ):
        if labels[id_a] != labels[id_b] and 100 * len(
            shingles_a & shingles_b
        ) >= similarity.percent * len(shingles_a | shingles_b):
            low, high = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in rows
    )


def assert_matches_reference_groups(spark, texts, ids):
    groups_df = minhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts, ids), "label", "size", "kept")
    )
    assert Counter(map(tuple, groups_df.collect())) == reference_duplicate_groups(
        ids, texts
    )


def test_groups_match_reference_for_edge_cases_chains_and_borderline_pairs(spark):
    rng = Random(6)
    words = [f"w{n}" for n in range(400)]
    chain = [words[start : start + 100] for start in range(100, 300, 5)]
    # The first pair shares 17 of 20 shingles (at the threshold); the second shares 16 of 19 (just below).
    borderline = [words[:24], words[:21], words[50:73], words[50:70]]
    originals = [generate_words(rng, rng.randint(3, 200)) for _ in range(40)]
    near_duplicates = [
        apply_random_edits(rng, text, rng.randint(0, 3)) for text in originals
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, [*chain, *borderline, *originals, *near_duplicates]),
    ]
    ids = rng.sample(range(-999, 999), len(texts))
    assert_matches_reference_groups(
        spark, [*texts, texts[12], texts[60], texts[61]], [*ids, ids[12], ids[70], None]
    )


def test_groups_match_reference_with_skewed_buckets(spark, either_path, monkeypatch):
    monkeypatch.setattr(minhash, "CROWD", 6)
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 16)
    rng = Random(7)
    template = generate_words(rng, 200)
    other_template = generate_words(rng, 150)
    boilerplate = generate_words(rng, 80)
    near_duplicates = [
        apply_random_edits(rng, template, rng.randint(1, 5))[rng.randrange(12) :]
        for _ in range(150)
    ]
    borderline = [apply_random_edits(rng, other_template, 2) for _ in range(80)]
    boilerplate_texts = [
        boilerplate + generate_words(rng, rng.randint(5, 30)) for _ in range(100)
    ]
    texts = list(
        map(
            " ".join,
            [
                *near_duplicates,
                *borderline,
                *boilerplate_texts,
                *[text[:-1] for text in boilerplate_texts[:9]],
            ],
        )
    )
    ids = rng.sample(range(10**6), len(texts))
    assert_matches_reference_groups(spark, texts, [*ids[1:4], *ids[3:]])


def test_templated_pages_are_compared_about_once_each(spark, monkeypatch, caplog):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 200)
    rng = Random(8)
    template = generate_words(rng, 200)
    boilerplate = generate_words(rng, 200)
    near_duplicates = [apply_random_edits(rng, template, 1) for _ in range(2000)]
    non_duplicates = [boilerplate + generate_words(rng, 25, 10**6) for _ in range(2000)]
    with caplog.at_level(logging.INFO, minhash.__name__):
        groups_df = minhash.find_near_duplicate_groups(
            documents(spark, list(map(" ".join, near_duplicates + non_duplicates)))
        )
    assert groups_df.filter("kept").count() == 1 + len(non_duplicates)
    assert sum(
        record.args[0] for record in caplog.records if "in tiles" in record.msg
    ) < 1.2 * len(near_duplicates)


def test_near_duplicate_is_looked_up_once_across_shared_buckets(spark, monkeypatch):
    rng = Random(10)
    dataframe_cls = type(spark.range(0))
    template = generate_words(rng, 200)
    left_row_counts = []
    original_join = dataframe_cls.join

    def spy_join(left, right, on=None, how=None):
        if isinstance(on, str) and (on, how) == ("id", "left"):
            left_row_counts.append(left.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    texts = [" ".join(apply_random_edits(rng, template, 1)) for _ in range(200)]
    assert (
        minhash.find_near_duplicate_groups(documents(spark, texts))
        .filter("kept")
        .count()
        == 1
    )
    assert len(left_row_counts) > 2 and max(left_row_counts) == len(texts)


def test_deduplicate_keeps_first_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(Random(9), 100))
    docs = with_conflicting_columns(
        documents(spark, [f"{text} more", None, text.upper(), None, text]), "kept"
    )
    deduplicated_df = minhash.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert (
        deduplicated_df.orderBy("doc_id").collect()
        == docs.filter("doc_id IN (0, 1, 3)").orderBy("doc_id").collect()
    )


@given(
    strategies.lists(
        strategies.text("abcdefg", min_size=1).map(" ".join), min_size=1, max_size=9
    )
)
def test_tile_links_match_reference_groups(texts):
    similarity = Similarity(shingle_words=1, percent=60)
    ids = range(len(texts))
    tile = pa.record_batch(
        {"text": texts, "tile": [0] * len(ids), "block": [0] * len(ids), "label": ids}
    )
    (links,) = confirmed_links(tile, similarity)
    expected = {
        doc_id: label
        for doc_id, _, label, kept in reference_duplicate_groups(ids, texts, similarity)
        if not kept
    }
    assert dict(zip(links["id"], links["label"])) == expected


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    banding = Banding()
    elements = np.random.default_rng(0).integers(-(2**63), 2**63, (4000, 6))
    matches = banding.signatures(list(elements[:, :5])) == banding.signatures(
        list(elements[:, 2:])
    )
    assert matches.mean(axis=(0, 1)) == pytest.approx([0.5, 0.5], abs=0.005)
    half = matches.shape[1] // 2
    assert (
        matches[:, :half].mean(axis=(1, 2)).var()
        < 0.9 * matches[:, :, 0].mean(axis=1).var()
    )


def test_banding_false_negative_rate_matches_prediction():
    banding = Banding(n_bands=4)
    elements = np.random.default_rng(1).integers(-(2**63), 2**63, (4000, 200))
    left_buckets, right_buckets = (
        banding.buckets(banding.signatures(list(side)))
        for side in (elements[:, :185], elements[:, 15:])
    )
    assert (left_buckets != right_buckets).all(axis=1).mean() == pytest.approx(
        banding.miss_chance(0.85), abs=0.025
    )
    assert Banding().miss_chance(0.85) < 3e-7
