from collections import Counter

import pytest
from pyspark.sql import functions as F
from rentloom.operators.buildings import BUILDING_MEAN, with_building_means
from rentloom.operators.encoding import TargetEncoder, select_last_fold
from rentloom.operators.folds import assign_balanced_folds
from rentloom.settings import Experiment
from tests.datasets import make_listings, values


def test_building_means_are_leave_one_out(spark, either_path):
    train_df = make_listings(
        spark, building_id=["a", "a", "a", "alone"], money_room=[100, 200, 600, 5]
    )
    train_df, test_df = with_building_means(
        train_df, make_listings(spark, building_id=["a", "unseen", None])
    )
    assert values(train_df, BUILDING_MEAN) == [400, 350, 150, None]
    assert values(test_df, BUILDING_MEAN) == [300, None, None]


def test_target_encodings_are_out_of_fold(spark):
    train_df = spark.range(5).selectExpr(
        "id AS listing_id",
        "int(id) AS fold",
        "string(NULL) AS kind",
        "1 AS n_labels",
        "10D * (id + 1) AS label_sum",
    )
    encoder = TargetEncoder.fit(train_df, ["kind"], n_folds=5)
    test_df = spark.createDataFrame(
        [(0, None), (1, "unseen")], "listing_id bigint, kind string"
    )
    assert values(encoder.encode_training(train_df), "target_encoding_kind") == [
        35,
        32.5,
        30,
        27.5,
        25,
    ]
    assert values(
        encoder.encode_training(train_df, select_last_fold(5)), "target_encoding_kind"
    ) == [50, 50, 50, 50, 40]
    assert values(encoder.encode_new(test_df), "target_encoding_kind") == [30, -1]


def test_folds_are_balanced_and_depend_only_on_buildings_and_seed(spark, either_path):
    def assign_folds(df, seed=435):
        return dict(
            assign_balanced_folds(df, Experiment(seed=seed))
            .drop("n_listings")
            .collect()
        )

    listings_df = spark.range(400).select(
        F.expr("if(id = 399, NULL, concat('b', id % 103)) AS building_id")
    )
    fold_by_building = assign_folds(listings_df)
    assert Counter(fold_by_building.values()) == {0: 21, 1: 21, 2: 21, 3: 20, 4: 20}
    assert (
        assign_folds(listings_df.distinct().repartition(3))
        == fold_by_building
        != assign_folds(listings_df, seed=1)
    )


def test_rejects_single_fold():
    with pytest.raises(ValueError):
        Experiment(n_folds=1)
