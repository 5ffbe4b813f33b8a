"""Jobs that compute building means, cross-validation folds, target encodings and the full feature tables."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.features.builder import ENCODINGS, FeatureBuilder
from rentloom.features.tables import FeatureTables
from rentloom.functions.hexagons import RESOLUTIONS, cell_column
from rentloom.operators.buildings import (
    BUILDING_MEAN,
    mean_column_name,
    with_building_means,
    with_price_level,
)
from rentloom.operators.cleaning import label_listings
from rentloom.operators.encoding import select_last_fold
from rentloom.operators.folds import assign_balanced_folds, describe_splits, with_fold
from rentloom.operators.neighbours import ranked_column_names
from rentloom.operators.rents import correct_rents
from rentloom.plans.inputs import (
    read_labelled,
    read_test,
    read_train,
    read_train_and_rules,
)
from rentloom.settings import EXPERIMENT, LABEL, RENT, Experiment
from rentloom.sources.tables import union_source_tables
from rentloom.storage.outputs import Outputs

MAIN_FEATURES = (
    "room_area",
    "buildings_age",
    BUILDING_MEAN,
    "n_tags",
    *map(cell_column, RESOLUTIONS),
    *ranked_column_names("station_group_{}"),
    *ranked_column_names("distance_from_station_{}"),
    "num_of_stations_available",
    "station_num_weight",
    *ranked_column_names("price_{}"),
    *ranked_column_names("distance_price_point_{}"),
    "count_landprice_point",
    *ENCODINGS,
)


def train_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = EXPERIMENT,
) -> DataFrame:
    """Build the training feature table from the raw inputs.

    Writes the full table, with all listing and tag columns, under ``features`` and returns the main features.
    """
    tables = FeatureTables(
        data_dir, Outputs.of(spark, data_dir, output_dir), experiment
    )
    return tables.build("train").select(
        "listing_id", "building_id", "fold", RENT, LABEL, *MAIN_FEATURES
    )


def test_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = EXPERIMENT,
) -> DataFrame:
    """Build the test feature table, using means and encodings computed from the training data.

    Writes the full table, with all listing and tag columns, under ``features`` and returns the main features.
    """
    tables = FeatureTables(
        data_dir, Outputs.of(spark, data_dir, output_dir), experiment
    )
    return tables.build("test").select("listing_id", "building_id", *MAIN_FEATURES)


def leave_one_out_mean(
    spark: SparkSession, data_dir: str, target: str = RENT
) -> DataFrame:
    """Compute each listing's leave-one-out building mean of ``target`` (rent by default) over the training data."""
    preprocess = correct_rents if target == RENT else label_listings
    train_df, test_df = with_building_means(
        preprocess(*read_train_and_rules(spark, data_dir)),
        read_test(spark, data_dir),
        target,
    )
    columns = ["listing_id", "building_id", mean_column_name(target)]
    return union_source_tables(
        train=train_df.select(columns), test=test_df.select(columns)
    )


def group_mean_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each building's mean training rent and rent per m² onto the test listings."""
    listings_df = read_test(spark, data_dir).select("listing_id", "building_id")
    return with_price_level(
        listings_df, label_listings(*read_train_and_rules(spark, data_dir))
    )


def group_kfold(
    spark: SparkSession, data_dir: str, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Assign listings to folds grouped by building. Assignments remain stable as new data arrives."""
    listings_df = read_train(spark, data_dir).select("listing_id", "building_id")
    return with_fold(listings_df.filter("building_id IS NOT NULL"), experiment)


def balanced_group_folds(
    spark: SparkSession, data_dir: str, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Shuffle the buildings and distribute them evenly across folds."""
    return assign_balanced_folds(read_train(spark, data_dir), experiment)


def fold_split(
    spark: SparkSession, data_dir: str, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Report the size and label statistics of each fold's training and validation splits."""
    return describe_splits(read_labelled(spark, data_dir), experiment)


def target_encode_train(
    spark: SparkSession, data_dir: str, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Target-encode each training listing's stations, hex cells and floor plan using out-of-fold label means."""
    return FeatureBuilder(spark, data_dir, experiment).training_encodings()


def target_encode_last_fold(
    spark: SparkSession, data_dir: str, experiment: Experiment = EXPERIMENT
) -> DataFrame:
    """Reproduce the legacy target encoding, which used means from a single fold, for comparison with old models."""
    return FeatureBuilder(spark, data_dir, experiment).training_encodings(
        select_last_fold(experiment.n_folds)
    )


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each test listing's stations, hex cells and floor plan using label means from all training data."""
    return FeatureBuilder(spark, data_dir).test_encodings()
