"""Streaming jobs that process listings incrementally.

Each run processes the files added since the last run with the same ``output_dir`` and returns the
full stored result. To resume an interrupted run, rerun the job.
"""

from pyspark.sql import DataFrame, SparkSession

from rentloom.models.blending import total_rent
from rentloom.models.compact import (
    HOLDOUT_FOLD,
    create_compact_store,
    create_compact_trainer,
)
from rentloom.models.methods import CATEGORICAL, Budget, recipe
from rentloom.models.scoring import with_predictions
from rentloom.operators.cleaning import (
    CLEANING_INPUTS,
    clean_listings,
    compute_floor_plan_medians,
)
from rentloom.operators.stations import (
    with_access_score,
    with_nearest_stations_per_listing,
)
from rentloom.operators.wide import transform_wide
from rentloom.plans.cleaning import CODE_COLUMNS, FLOOR_COLUMNS
from rentloom.plans.inputs import read_station_grid, read_train, read_train_and_rules
from rentloom.sources.tables import read_table
from rentloom.storage.outputs import Outputs
from rentloom.streaming import sinks, totals
from rentloom.streaming.feed import read_feed

STATION_COLUMNS = (
    "station_group_1",
    "distance_from_station_1",
    "num_of_stations_available",
    "station_num_weight",
)


def _get_stream_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> Outputs:
    """Return the output location for a stream's checkpoint, result and any artifacts saved on its first run."""
    return Outputs(
        spark, Outputs.of(spark, data_dir, output_dir).path(f"streams/{name}")
    )


def _read_cleaned_stream(
    spark: SparkSession, data_dir: str, home: Outputs
) -> DataFrame:
    medians = home.write_once(
        "medians", lambda: compute_floor_plan_medians(read_train(spark, data_dir))
    )
    stream_df = read_feed(spark, data_dir, "test_listings")
    return transform_wide(
        stream_df, CLEANING_INPUTS, lambda df: clean_listings(df, medians)
    )


def stream_clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming listings, using floor plan medians computed once from the training data."""
    outputs = _get_stream_outputs(spark, data_dir, output_dir, "clean_listings")
    cleaned_df = sinks.append_rows(
        _read_cleaned_stream(spark, data_dir, outputs), outputs.folder
    )
    return cleaned_df.select(
        "listing_id",
        "room_area",
        "money_kyoueki",
        *FLOOR_COLUMNS,
        "buildings_age",
        *CODE_COLUMNS,
    )


def stream_station_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming listing with its nearest station, station count and rail access score."""
    stations = read_station_grid(spark, data_dir)

    def enrich(listings: DataFrame) -> DataFrame:
        return with_access_score(
            with_nearest_stations_per_listing(listings, stations)
        ).select("listing_id", *STATION_COLUMNS)

    stream_df = read_feed(spark, data_dir, "test_listings").select(
        "listing_id", "lon", "lat"
    )
    return sinks.append_batches(
        stream_df,
        enrich,
        _get_stream_outputs(spark, data_dir, output_dir, "station_features").folder,
    )


def stream_building_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each building's mean corrected rent as training listings arrive."""
    stream_df = read_feed(spark, data_dir, "train_listings")
    rules = read_table(spark, data_dir, "rent_corrections")
    return totals.track_building_means(
        stream_df,
        rules,
        _get_stream_outputs(spark, data_dir, output_dir, "building_means").folder,
    )


def stream_monthly_rents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate listing counts and rents by month and prefecture, updating a month whenever late data arrives."""
    stream_df = read_feed(spark, data_dir, "train_listings")
    return totals.track_monthly_rents(
        stream_df,
        _get_stream_outputs(spark, data_dir, output_dir, "monthly_rents").folder,
    )


def stream_rent_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = Budget(),
) -> DataFrame:
    """Predict the rent of each incoming listing with the compact model.

    The model is trained on the first run and saved with the stream's outputs, so every restart reuses it.
    """
    outputs = _get_stream_outputs(spark, data_dir, output_dir, "rent_scoring")
    store = create_compact_store(outputs)
    if not store.has(CATEGORICAL.name, HOLDOUT_FOLD):
        trainer = create_compact_trainer(*read_train_and_rules(spark, data_dir), budget)
        fitted = trainer.fit(
            CATEGORICAL, HOLDOUT_FOLD, store.progress(CATEGORICAL.name, HOLDOUT_FOLD)
        )
        store.save(CATEGORICAL.name, HOLDOUT_FOLD, fitted, recipe(CATEGORICAL, budget))
    model = store.load(CATEGORICAL.name, HOLDOUT_FOLD)
    scored_df = with_predictions(
        _read_cleaned_stream(spark, data_dir, outputs),
        {"pred": model},
        ["listing_id", "room_area"],
    )
    return sinks.append_rows(
        scored_df.withColumn("pred_room_money", total_rent("pred")), outputs.folder
    )
