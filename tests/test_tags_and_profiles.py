import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentloom.functions.substrings import make_substring_matcher
from rentloom.operators import tags as tag_operators
from rentloom.plans.profiling import (
    CATEGORY_COLUMNS,
    approx_category_counts,
    approx_group_median,
)
from rentloom.plans.tags import drop_zero_tags, tag_multi_hot
from tests.datasets import TAGS, make_listings, table, values


def test_substring_matcher_agrees_with_python_in_operator():
    rng = random.Random(0)

    def random_text(length_limit):
        return "".join(rng.choices("01/棟\0", k=rng.randrange(length_limit)))

    patterns = ["", "0", "0", *[random_text(5) for _ in range(60)]]
    texts = [None if rng.random() < 0.1 else random_text(12) for _ in range(300)]
    for batch in (
        pa.array(texts),
        pa.array(texts)[100:],
        pa.array([None, ""]),
        pa.array([], pa.string()),
    ):
        expected = [
            [t is not None and pattern in t for pattern in patterns]
            for t in batch.to_pylist()
        ]
        assert make_substring_matcher(patterns)(batch).tolist() == expected


def test_tag_matches_only_in_its_scope_column(spark):
    tags = [
        tag_operators.Tag(str(220_000 + n), f"tag{n}", "unit_tag_id")
        for n in range(130)
    ]
    listings_df = make_listings(
        spark, unit_tag_id=["220000220064/220129", None], statuses=[None, "220000"]
    )
    expanded_df = tag_operators.expand_tags(listings_df, tags, count=True)
    first, second = expanded_df.orderBy("listing_id").collect()
    assert [tag.tag_name_id for tag in tags if first[tag.tag_name_id]] == [
        "tag0",
        "tag64",
        "tag129",
    ]
    assert (first.n_tags, second.n_tags) == (3, 0)


def test_empty_tag_master_produces_no_flags(spark):
    assert values(
        tag_operators.summarize_tags(make_listings(spark, statuses=["1"]), []),
        "tag_flags",
    ) == [""]


def test_collect_tags_rejects_more_than_max_tags(spark, monkeypatch):
    monkeypatch.setattr(tag_operators, "MAX_TAGS", 3)
    with pytest.raises(ValueError, match="more than 3 tags"):
        tag_operators.collect_tags(
            tag_operators.build_tag_dictionary(table(spark, "tag_master", TAGS))
        )


def test_wide_tag_tables_preserve_special_characters_in_column_names(
    spark, awkward_dir, tmp_path
):
    flags_by_listing = dict(
        tag_multi_hot(spark, awkward_dir, str(tmp_path)).drop("n_tags").collect()
    )
    drop_zero_tags(spark, awkward_dir, str(tmp_path))
    tag_columns = [
        tag["tag_name"] + tag["tag_id"]
        for tag in sorted(TAGS, key=lambda tag: tag["tag_id"])
    ]
    wide_table = pq.read_table(tmp_path / "tags/all")
    assert wide_table.column_names == ["listing_id", *tag_columns]
    assert {
        row["listing_id"]: "".join(str(row[name]) for name in tag_columns)
        for row in wide_table.to_pylist()
    } == flags_by_listing
    for source in ("train", "test"):
        assert pq.read_table(tmp_path / "tags" / source).column_names == [
            "listing_id",
            *tag_columns[:-1],
        ]


def test_approx_quartile_rank_error_is_within_half_a_percent(spark, data_dir):
    listings = pq.read_table(
        f"{data_dir}/train_listings.parquet", columns=["floor_plan_code", "unit_area"]
    )
    areas_by_code = {}
    for code, area in zip(*listings.to_pydict().values()):
        areas_by_code.setdefault(code, []).extend(
            [area] if area is not None and math.isfinite(area) else []
        )
    rows = approx_group_median(spark, data_dir).collect()
    assert {row.floor_plan_code: row.n_areas for row in rows} == {
        code: len(a) for code, a in areas_by_code.items()
    }
    for code, n, *estimates in rows:
        areas = sorted(areas_by_code[code])
        for q, estimate in zip((0.25, 0.5, 0.75), estimates):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n + 1), n)
            assert (
                areas[min_rank - 1] <= estimate <= areas[max_rank - 1]
                if n
                else estimate is None
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    listings = pq.read_table(f"{data_dir}/train_listings.parquet")
    rows = approx_category_counts(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(CATEGORY_COLUMNS)
    for name, n_values, estimate in rows:
        non_null = listings[name].drop_null()
        assert (n_values, estimate) == (
            len(non_null),
            pytest.approx(len(non_null.unique()), rel=0.03),
        )
