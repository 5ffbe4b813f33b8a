"""Tests for batched caching and aggregation in studies with many binary covariates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom.causal import balance, propensity
from rentloom.causal.study import ARMS, Study


def test_binary_covariates_are_bit_packed(spark):
    flags = [f"double(id % {n + 2} = 0) AS flag_{n}" for n in range(40)]
    blocks_df = propensity._pack_into_blocks(
        spark.range(8000, numPartitions=2).selectExpr("sin(id) AS size", *flags)
    )
    assert blocks_df.selectExpr("sum(length(flags) + length(numbers))").first()[
        0
    ] == 8000 * (5 + 8)


def test_moments_from_batch_aggregates_match_full_data_moments(spark):
    df = spark.range(6000, numPartitions=3).selectExpr(
        "id",
        "int(id % 3 = 0) AS treated",
        "1 + id % 7 AS weight",
        "1e6 + id + sin(id) AS size",
        "0.1D AS constant",
    )
    study = Study.from_table(df, "id", "treated", "weight")
    assert balance._compute_batch_sums(study, [F.col("weight")]).count() == 3 * len(
        ARMS
    ) * len(study.covariates)
    actual = {
        row.covariate: row
        for row in balance.compute_arm_moments(
            study, {"own": F.col("weight")}
        ).collect()
    }
    for arm, treatment_value in ARMS.items():
        w, x = (
            df.where(f"treated = {treatment_value}")
            .select("weight", "size")
            .toPandas()
            .to_numpy()
            .T
        )
        expected = {
            "mean": np.average(x, weights=w),
            "variance": np.repeat(x, w.astype(int)).var(ddof=1),
            "spread": np.average((x - x.mean()) ** 2, weights=w),
            "centred_spread": np.repeat(x, w.astype(int)).var(),
            "unweighted_variance": x.var(ddof=1),
        }
        assert {
            stat: actual["size"][f"{stat}_{arm}"] for stat in expected
        } == pytest.approx(expected, rel=1e-12)
        assert {
            actual["constant"][f"{stat}_{arm}"] for stat in expected if stat != "mean"
        } == {0}
