"""Test the shared join, row numbering and quantile operators against brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom.functions import moments
from rentloom.functions.sql import text_literal
from rentloom.operators.joins import attach, split_by_bloom_filter
from rentloom.operators.ordering import with_global_row_number, with_group_row_number
from rentloom.operators.quantiles import exact_quantiles
from rentloom.session import CODEGEN_LIMITS, apply_codegen_limits
from rentloom.storage.scratch import (
    is_broadcastable,
    materialize,
    with_size_statistics,
    planned_bytes,
    get_shared_folder,
)


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which a third have key 0 and a third have a null key."""
    return spark.range(3000).selectExpr(
        "id AS listing_id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_attach_preserves_row_count_and_matches_null_keys(spark, skewed, either_path):
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (None, "none"), (1, "one")], "key int, name string"
    )
    counts = dict(
        attach(skewed, with_size_statistics(lookup_df), ["key"])
        .groupBy("name")
        .count()
        .collect()
    )
    assert counts == {"hot": 1000, "none": 1000, "one": 1, None: 999}


def test_attach_distributes_hot_key_across_partitions(spark, skewed, as_on_cluster):
    joined_df = attach(
        skewed, spark.range(5).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_counts = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("value = 0")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) >= 6
        and max(row["count"] for row in partition_counts) < 350
    )


def test_global_row_numbers_are_consecutive(spark, either_path):
    numbers = random.Random(0).sample(range(-5000, 5000), 700)
    numbered_df = with_global_row_number(
        spark.createDataFrame([(n,) for n in numbers], "n bigint"), ["n"], "place"
    )
    assert dict(numbered_df.collect()) == {
        n: row_number for row_number, n in enumerate(sorted(numbers), start=1)
    }


def test_group_row_number_handles_groups_spanning_partitions(skewed, as_on_cluster):
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY listing_id)"
    )
    assert set(
        with_group_row_number(skewed, ["key"], ["listing_id"], "place").collect()
    ) == set(expected_df.collect())


def test_quantiles_are_exact(spark, either_path):
    rng = random.Random(0)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(1001)],
        "repeats": [float(rng.randrange(4)) for _ in range(500)],
        "pair": [1.0, 2.0],
        "single": [7.0],
    }
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ] + [("no values", None)]
    probabilities = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "highest": 1.0}
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, "key string, x double"),
        ["key"],
        F.col("x"),
        probabilities,
    )
    assert {key: quantiles for key, *quantiles in actual_df.collect()} == {
        key: pytest.approx(np.quantile(numbers, list(probabilities.values())))
        for key, numbers in groups.items()
    }


def test_weighted_variance_is_stable_for_large_offset_and_zero_for_constant(spark):
    rng = np.random.default_rng(0)
    x = 1e9 + rng.normal(0, 100, 500)
    w = rng.integers(1, 9, 500)
    df = spark.createDataFrame(list(zip(x.tolist(), w.tolist())), "x double, w bigint")
    actual = df.agg(
        moments.frequency_weighted_variance(F.col("x"), F.col("w")),
        moments.weighted_variance_about_unweighted_mean(F.col("x"), F.col("w")),
        moments.frequency_weighted_variance(F.lit(0.1), F.col("w")),
    ).first()
    assert actual[:2] == pytest.approx(
        [np.repeat(x, w).var(ddof=1), np.average((x - x.mean()) ** 2, weights=w)]
    )
    assert actual[2] == 0


def test_text_literals_round_trip(spark):
    text = "it's \\ ${spark.app.name} `棟`"
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text


def test_materialize_writes_to_shared_folder_and_provides_size_statistics(spark):
    counts_df = spark.range(3_000_000).groupBy(F.expr("id % 3 AS n")).count()
    materialized_df = materialize(counts_df)
    assert all(
        get_shared_folder(spark) in path for path in materialized_df.inputFiles()
    )
    assert is_broadcastable(materialized_df) and not is_broadcastable(counts_df)


def test_highly_compressed_wide_rows_are_not_broadcast(spark):
    materialized_df = materialize(
        spark.range(100_000).selectExpr(
            "xxhash64(id) AS key", "repeat('x', 2000) AS note"
        )
    )
    assert planned_bytes(materialized_df) < 2 << 20
    assert not is_broadcastable(materialized_df) and is_broadcastable(
        materialize(materialized_df.drop("note"))
    )


def test_codegen_limits_keep_user_settings_and_are_restored_on_exit(spark):
    session = spark.newSession()
    user_set_key, unset_key = CODEGEN_LIMITS
    session.conf.set(user_set_key, "77")
    session.conf.unset(unset_key)
    with apply_codegen_limits(session):
        with apply_codegen_limits(session):
            pass
        assert (session.conf.get(user_set_key), session.conf.get(unset_key)) == (
            "77",
            CODEGEN_LIMITS[unset_key],
        )
    assert (session.conf.get(user_set_key), session.conf.get(unset_key, None)) == (
        "77",
        None,
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(5000), spark.range(0, 5000, 50), ["id"]
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        candidate_ids >= set(range(0, 5000, 50))
        and len(candidate_ids) < 110
        and unmatched_df.count() == 5000 - len(candidate_ids)
    )
