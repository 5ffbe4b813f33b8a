import logging
import math
from dataclasses import replace

import numpy as np
import pytest
from rentloom.plans import baselines, baselines_sql
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data whose label increases with size, is offset for odd kinds, and is high when size is null."""
    return spark.range(600, numPartitions=2).selectExpr(
        "id AS listing_id",
        "int(id % 5) AS fold",
        "if(id % 11 = 0, NULL, id % 37) AS `size.m²`",
        "id % 6 AS kind",
        "if(id % 11 = 0, 900, id % 37 * 10) + id % 2 * 500 AS money_per_1m2",
    )


def make_predictions_from_errors(spark, **errors):
    """Build listings with an area of 1 m² and a rent of 0, so that each method's prediction equals its error."""
    schema = ", ".join(f"{method}_predictions double" for method in errors)
    predictions_df = spark.createDataFrame(list(zip(*errors.values())), schema)
    return predictions_df.selectExpr("*", "1D AS room_area", "0 AS money_room")


def test_blend_weights_are_at_least_as_good_as_grid_search(spark, sample_dir):
    oof = run_sql(baselines_sql.OOF_ALIGN_JOIN, sample_dir).to_pandas()
    errors = (
        oof.filter(like="_pred_money_room").to_numpy() - oof[["money_room"]].to_numpy()
    )
    weight_grid = (
        np.array([(a, b, 50 - a - b) for a in range(51) for b in range(51 - a)]) / 50
    )
    n_rows, *weights, blend_rmse, best_single_rmse = baselines.blend_weights(
        spark, sample_dir
    ).first()
    assert (n_rows, sum(weights)) == (len(oof), pytest.approx(1)) and min(weights) >= 0
    assert blend_rmse == pytest.approx(np.sqrt(np.mean((errors @ weights) ** 2)))
    assert (
        blend_rmse
        <= np.sqrt(np.mean((errors @ weight_grid.T) ** 2, axis=0)).min() + 1e-6
    )
    assert best_single_rmse == pytest.approx(np.sqrt(np.mean(errors**2, axis=0)).min())
