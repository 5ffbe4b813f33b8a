"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.operators.cleaning import label_listings
from rentloom.operators.land_prices import build_land_grid
from rentloom.operators.neighbours import PointGrid
from rentloom.operators.stations import build_station_grid
from rentloom.settings import LABEL
from rentloom.sources.land import read_land_points
from rentloom.sources.stations import read_station_layer
from rentloom.sources.tables import read_table


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training listings."""
    return read_table(spark, data_dir, "train_listings")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw test listings."""
    return read_table(spark, data_dir, "test_listings")


def read_train_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw training listings and the rent correction rules."""
    return read_train(spark, data_dir), read_table(spark, data_dir, "rent_corrections")


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training listings that have a non-null label, with corrected rent and reconciled area."""
    return label_listings(*read_train_and_rules(spark, data_dir)).filter(
        f"{LABEL} IS NOT NULL"
    )


def read_station_grid(spark: SparkSession, data_dir: str) -> PointGrid:
    """Read the station groups into a spatial grid index for radius searches."""
    return build_station_grid(read_station_layer(spark, data_dir))


def read_land_grid(spark: SparkSession, data_dir: str) -> PointGrid:
    """Read the land price points into a spatial grid index for radius searches."""
    return build_land_grid(read_land_points(spark, data_dir))
