"""Geospatial jobs that project and index building locations and find nearby stations and land prices."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.functions.hexagons import with_hex_cells
from rentloom.functions.projection import with_utm, with_web_mercator
from rentloom.operators import stations
from rentloom.operators.global_cells import with_global_cells
from rentloom.operators.land_prices import with_nearest_land_prices
from rentloom.operators.neighbours import get_building_locations, ranked_column_names
from rentloom.plans.inputs import read_land_grid, read_station_grid, read_train
from rentloom.sources.stations import read_station_layer


def project_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the distinct building locations to UTM (for radius filters) and Web Mercator (for distances)."""
    return with_web_mercator(
        with_utm(get_building_locations(read_train(spark, data_dir)))
    )


def group_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station group's platform lines into a centroid with the station name and ridership."""
    return stations.compute_station_centroids(read_station_layer(spark, data_dir))


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each building location to all station groups within 2.4 km, ranked by distance."""
    return stations.rank_station_pairs(
        read_train(spark, data_dir), read_station_grid(spark, data_dir)
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three station groups nearest each listing's building and the count within 2.4 km."""
    listings_df = stations.with_nearest_stations(
        read_train(spark, data_dir), read_station_grid(spark, data_dir)
    )
    ranked_columns = ranked_column_names(
        "station_group_{}", "station_name_{}", "distance_from_station_{}"
    )
    return listings_df.select(
        "listing_id", *ranked_columns, "num_of_stations_available"
    )


def nearest_stations_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each building's three nearest distinct stations by great-circle distance."""
    return stations.find_nearest_stations_haversine(
        read_train(spark, data_dir), read_station_layer(spark, data_dir)
    )


def station_access_score(
    spark: SparkSession, data_dir: str, decay: stations.WalkDecay = stations.WalkDecay()
) -> DataFrame:
    """Score each listing's rail access as the ridership of its three nearest stations, weighted by walk-time decay."""
    listings_df = stations.with_nearest_stations(
        read_train(spark, data_dir), read_station_grid(spark, data_dir)
    )
    ranked_columns = ranked_column_names("sg{}_count2022", "walk_from_station{}")
    return stations.with_access_score(listings_df, decay).select(
        "listing_id", *ranked_columns, "station_num_weight"
    )


def nearest_land_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three land price points nearest each listing's building and the count within 1 km."""
    listings_df = with_nearest_land_prices(
        read_train(spark, data_dir), read_land_grid(spark, data_dir)
    )
    ranked_columns = ranked_column_names(
        "land_id_{}", "distance_price_point_{}", "price_{}"
    )
    return listings_df.select(
        "listing_id", *ranked_columns, "n_in_range", "count_landprice_point"
    )


def hex_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to a hex cell at three resolutions."""
    return with_hex_cells(
        read_train(spark, data_dir).select("listing_id", "lon", "lat")
    ).drop("lon", "lat")


def global_hex_cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to an H3 cell at resolutions 5, 6 and 7, for interoperability with other tools."""
    listings_df = read_train(spark, data_dir).select("listing_id", "lon", "lat")
    return with_global_cells(listings_df).drop("lon", "lat")
