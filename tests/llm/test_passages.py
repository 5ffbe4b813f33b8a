from collections import defaultdict
from random import Random

import pytest

from rentloom.llm import passages
from rentloom.llm.suffix_arrays import PassageRule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split,
    with_conflicting_columns,
)


def brute_force_repeated_positions(texts, width):
    """Return each text's word positions in repeated n-grams, and the subset covered by non-first occurrences."""
    occurrences = defaultdict(list)
    for doc_id, words in enumerate(map(split, texts)):
        for start in range(len(words) - width + 1):
            occurrences[tuple(words[start : start + width])].append((doc_id, start))
    repeated = [set() for _ in texts]
    removed = [set() for _ in texts]
    for locations in occurrences.values():
        for positions_by_doc, selected_locations in (
            (repeated, locations if len(locations) > 1 else []),
            (removed, locations[1:]),
        ):
            for doc_id, start in selected_locations:
                positions_by_doc[doc_id].update(range(start, start + width))
    return repeated, removed


def assert_matches_brute_force(spark, texts, rule):
    rows = sorted(
        passages.with_repeated_passages(documents(spark, texts), rule).collect()
    )
    for row, text, repeated, removed in zip(
        rows, texts, *brute_force_repeated_positions(texts, rule.min_words), strict=True
    ):
        assert [n for span in row.repeated_spans for n in range(*span)] == sorted(
            repeated
        )
        assert [n for span in row.removed_spans for n in range(*span)] == sorted(
            removed
        )
        assert (row.n_words, row.n_repeated_words, row.n_removed_words) == (
            len(split(text)),
            len(repeated),
            len(removed),
        )
        assert split(row.deduplicated) == [
            word for n, word in enumerate(split(text)) if n not in removed
        ]
        assert removed or row.deduplicated == (text or "")


def test_passages_match_brute_force_when_seeds_are_sliced(
    spark, as_on_cluster, monkeypatch
):
    monkeypatch.setattr(passages, "SLICE_SUFFIXES", 7)
    rng = Random(4)
    shared_passages = [generate_words(rng, n) for n in (49, 50, 51, 90)]
    template = generate_words(rng, 300)
    texts = [
        generate_words(rng, rng.randint(0, 60))
        + rng.choice(shared_passages)
        + generate_words(rng, rng.randint(0, 60))
        for _ in range(120)
    ]
    texts += [apply_random_edits(rng, template, rng.randint(0, 6)) for _ in range(30)]
    texts += [
        generate_words(rng, 7) * 30,
        generate_words(rng, 20_000),
        ["la"] * 50,
        ["short", "copy"],
        ["short", "copy"],
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *map(" ".join, texts)], PassageRule()
    )


@pytest.mark.parametrize("rule", [PassageRule(11, 3), PassageRule(10, 10)])
def test_finds_matches_between_non_adjacent_suffixes(spark, rule):
    rng = Random(5)
    assert_matches_brute_force(
        spark,
        [" ".join(rng.choices("ab", k=rng.randint(0, 25))) for _ in range(90)],
        rule,
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    ids, texts = zip(
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "a b c"),
        (2, " x\na  b c\n y "),
        (3, "p q r"),
        (3, "p q r s"),
    )
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "N_Words", "marks", "cut"
    )
    rows = (
        passages.with_repeated_passages(docs, PassageRule(3, 2))
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.deduplicated for row in rows[:4]] == [
        "a b c",
        "a b c d",
        "a b c d",
        " x\ny ",
    ]
    assert sorted(row.n_removed_words for row in rows[4:]) == [0, 3]
    assert {(row.marks, row.cut, row.id, row["a.b c"]) for row in rows} == {
        ("mine",) * 4
    }
    assert [row.n_words for row in rows] == [3, 4, 4, 5, 3, 4]
