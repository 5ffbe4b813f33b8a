"""Rental market reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.operators.land_prices import (
    join_land_prices,
    compute_building_land_prices,
)
from rentloom.operators.market import (
    correlate_rents_with_land_prices,
    aggregate_rents_by_cell,
    aggregate_rents_by_walk_time,
)
from rentloom.operators.stations import join_station_features, compute_building_stations
from rentloom.plans.inputs import (
    read_labelled,
    read_land_grid,
    read_station_grid,
    read_train,
)


def hex_cell_rent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median rent per m² for each hex cell at three resolutions."""
    return aggregate_rents_by_cell(read_labelled(spark, data_dir))


def station_catchment_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rent per m² by nearest station and walk time."""
    building_stations = compute_building_stations(
        read_train(spark, data_dir), read_station_grid(spark, data_dir)
    )
    return aggregate_rents_by_walk_time(
        join_station_features(read_labelled(spark, data_dir), building_stations)
    )


def rent_land_price_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per prefecture, how many listings have a nearby land price and how strongly rent correlates with it."""
    building_land_prices = compute_building_land_prices(
        read_train(spark, data_dir), read_land_grid(spark, data_dir)
    )
    return correlate_rents_with_land_prices(
        join_land_prices(read_labelled(spark, data_dir), building_land_prices)
    )
