from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from rentloom.functions.sql import create_literal_df
from rentloom.llm import decontamination
from rentloom.llm.wu_manber import PatternTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "length, alphabet", [(1, 50), (2, 9), (3, 5), (5, 3), (13, 2), (13, 500)]
)
def test_pattern_search_matches_brute_force(length, alphabet):
    rng = np.random.default_rng(length)
    words = rng.integers(-1, alphabet, 3000).astype(np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(words, length)
    patterns = np.unique(
        np.vstack(
            [
                windows[[0, -1]],
                rng.choice(windows, 30),
                rng.integers(0, alphabet, (9, length)),
            ]
        ),
        axis=0,
    )
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*PatternTable.of(patterns).search(words))) == list(
        map(tuple, expected)
    )


def test_contamination_rule_boundary_cases(spark):
    benchmark_df = benchmark(
        spark,
        [
            (10, "Red, green"),
            (10, "Red, green"),
            (9, "green blue"),
            (None, "unnamed"),
            (3, None),
        ],
    )
    texts = [
        "red-GREEN" + " x" * 38,
        "red green" + " x" * 39,
        "x red",
        "green x",
        "red green blue",
        "unnamed",
        None,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts).coalesce(1), "contaminated", "found"
    )
    rows = decontamination.with_contamination(docs_df, benchmark_df).collect()
    assert [(row.n_hit, row.item_ids, row.contaminated) for row in rows] == [
        (2, ["10"], True),
        (2, ["10"], False),
        (0, [], False),
        (0, [], False),
        (3, ["10", "9"], True),
        (1, [], True),
        (0, [], False),
    ]
    clean_df = decontamination.drop_contaminated(docs_df.union(docs_df), benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and [row.doc_id for row in clean_df.collect()] == [1, 2, 3, 6] * 2
    )
    assert decontamination.drop_contaminated(
        docs_df, benchmark(spark, [])
    ).count() == len(texts)


@pytest.fixture(scope="module")
def overlapping(spark):
    """Return overlapping documents and benchmark items, plus the baseline result from a single index of all items."""
    rng = Random(11)
    source_words = generate_words(rng, 200)
    benchmark_df = benchmark(
        spark,
        [(i or None, " ".join(source_words[10 * i : 10 * i + 25])) for i in range(16)],
    )
    texts = [
        " ".join(generate_words(rng, 9) + source_words[start : start + 60])
        for start in range(0, 200, 17)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, *[texts[1]] * 30, *EDGE_CASE_TEXTS]),
        "digest",
        "task",
        "count",
    )
    expected = sorted(
        decontamination.with_contamination(docs_df, benchmark_df).collect()
    )
    assert tuple(expected[0].hit_spans[0]) == (9, 69)
    return docs_df, benchmark_df, expected


def test_multiple_index_parts_are_searched_in_single_pass(overlapping, monkeypatch):
    docs_df, benchmark_df, expected = overlapping
    monkeypatch.setattr(decontamination, "PART_BYTES", 300)
    monkeypatch.setattr(decontamination, "materialize", materialize_mock := Mock())
    result_df = decontamination.with_contamination(docs_df, benchmark_df)
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
        and not materialize_mock.called
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(("part_bytes", "parts_per_pass"), [(1000, 1), (500, 2)])
def test_multi_pass_matches_single_pass_without_materializing_text(
    overlapping, either_path, part_bytes, parts_per_pass, monkeypatch
):
    docs_df, benchmark_df, expected = overlapping
    materialize_spy = Mock(wraps=decontamination.materialize)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    monkeypatch.setattr(decontamination, "PARTS_PER_PASS", parts_per_pass)
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    assert (
        sorted(decontamination.with_contamination(docs_df, benchmark_df).collect())
        == expected
    )
    assert materialize_spy.call_count > 2
    assert all(
        {"text", "row"}.isdisjoint(call.args[0].columns)
        for call in materialize_spy.call_args_list
    )
