import logging
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rentloom.functions.sql import create_literal_df
from rentloom.llm import jaccard
from rentloom.llm.components import connected_components
from rentloom.llm.jaccard_tiles import Similarity, bitmap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split,
    with_conflicting_columns,
)


def shingles(text, width):
    words = split(text, lower=True)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts, similarity):
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    }
    return {
        pair: (intersection, union)
        for pair, (intersection, union) in sizes.items()
        if intersection and 100 * intersection >= similarity.percent * union
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low < high
            else labels
        )
    return labels


@pytest.fixture(scope="module")
def families():
    """Return near-duplicates on both sides of the threshold, growing prefixes, shared boilerplate and edge cases."""
    rng = Random(2)
    base_words = generate_words(rng, 120)
    long_doc_words = generate_words(rng, 3000)
    footer_words = generate_words(rng, 30)
    word_lists = [
        apply_random_edits(rng, base_words, rng.randint(0, 5)) for _ in range(150)
    ]
    word_lists += [
        long_doc_words[: int(20 * 1.2**step)] for step in range(28) if step != 12
    ]
    word_lists += [
        generate_words(rng, rng.randint(0, 9)) + footer_words for _ in range(60)
    ]
    rng.shuffle(word_lists)
    return [*EDGE_CASE_TEXTS, *map(" ".join, word_lists)]


def test_groups_match_brute_force_when_cells_are_split(
    spark, families, as_on_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 16)
    expected = reference_connected_components(
        range(len(families)), brute_force_similar_pairs(families, Similarity())
    )
    rows = jaccard.find_similar_groups(
        documents(spark, families), common_shingles=100
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (doc_id, len(shingles(text, 5)), expected[doc_id])
        for doc_id, text in enumerate(families)
    ]


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 55)])
def test_pairs_match_brute_force(spark, families, similarity, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 40)
    pairs_df, duplicates_df = jaccard.find_similar_pairs(
        documents(spark, families), similarity
    )
    expected = brute_force_similar_pairs(families, similarity)
    canonical_ids = dict(duplicates_df.collect())
    assert canonical_ids == {
        b: a
        for (a, b), (intersection, union) in reversed(expected.items())
        if intersection == union
    }
    canonical_pairs = [
        (*pair, *sizes)
        for pair, sizes in expected.items()
        if canonical_ids.keys().isdisjoint(pair)
    ]
    assert sorted(map(tuple, pairs_df.collect())) == canonical_pairs


def test_templated_pages_are_grouped_correctly_with_bounded_tile_replication(
    spark, caplog
):
    rng = Random(4)
    template = generate_words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, template, 4)) for _ in range(600)]
    expected = reference_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts, Similarity())
    )
    with caplog.at_level(logging.INFO, jaccard.log.name):
        rows = jaccard.find_similar_groups(documents(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected and len(
        set(expected.values())
    ) < len(texts)
    assert sum(
        record.args[0] for record in caplog.records if record.name == jaccard.log.name
    ) < 6 * len(texts)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    rows = [
        (7, "a b c d e f g h i"),
        (3, "A b c d e f g h"),
        (3, "A b c d e f g h"),
        (9, "a b c d e f g"),
    ]
    rows += [
        (None, "a b c d e f g h"),
        (1, None),
        (2, None),
        (5, "p q"),
        (5, "r s"),
        (6, "r s"),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "component_id", "stays"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted([rows[i] for i in (1, 3, 4, 5, 6, 7)], key=str)


def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 1300)
    for end, start in ((500, 0), (511, 20), (1020, 100), (1025, 0)):
        bitmap_a = bitmap(hashes[:end])
        bitmap_b = bitmap(hashes[start : end + 100])
        folded_b = np.bitwise_xor.reduce(bitmap_b.reshape(-1, len(bitmap_a)))
        assert (
            0.7 * (start + 100)
            < np.bitwise_count(bitmap_a ^ folded_b).sum()
            <= start + 100
        )


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 400)],
        (700, 700),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_literal_df(spark, edges, "id long, label long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )
