"""Test radius searches in dense areas, using synthetic urban, co-located and sparse rural points."""

import numpy as np
import pyarrow as pa
import pytest

from rentloom.operators.land_prices import build_land_grid, with_nearest_land_prices
from rentloom.operators.metrics import (
    GREAT_CIRCLE_METRIC,
    PROJECTED_METRIC,
    MEAN_EARTH_RADIUS,
)
from rentloom.operators.neighbours import (
    PointGrid,
    collapse_colocated_points,
    select_k_nearest,
)
from rentloom.operators.stations import with_nearest_stations
from rentloom.storage.scratch import materialize


def make_scattered_points(spark, id_column, *groups):
    """Generate random points around a common centre for each (count, spread in degrees) group."""
    rng = np.random.default_rng(len(id_column))
    offsets = np.concatenate(
        [rng.uniform(-spread, spread, (n, 2)) for n, spread in groups]
    )
    lon, lat = (rng.permutation(offsets) + [139.7, 35.7]).T
    return materialize(
        spark.createDataFrame(
            pa.table({id_column: np.arange(len(lon)), "lon": lon, "lat": lat})
        )
    )


@pytest.fixture(scope="module")
def points(spark):
    return make_scattered_points(
        spark, "point", (30_000, 0.012), (2000, 0.00003), (500, 0), (3000, 0.2)
    )


@pytest.fixture(scope="module")
def homes(spark):
    return make_scattered_points(
        spark, "home", (30, 0.02), (5, 0.0001), (1, 0), (20, 0.25)
    )


def test_clustered_search_matches_brute_force_counts_and_nearest_points(points, homes):
    grid = PointGrid.build(
        collapse_colocated_points(points, "point"), 1000.0, GREAT_CIRCLE_METRIC
    )
    actual = select_k_nearest(
        grid.leading_pairs(homes, "home"), "home", "point"
    ).collect()
    lon, lat = np.radians(np.array(sorted(points.collect()))[:, 1:]).T
    expected = []
    for home_id, *coordinates in sorted(homes.collect()):
        home_lon, home_lat = np.radians(coordinates)
        haversines = (
            np.sin((lat - home_lat) / 2) ** 2
            + np.cos(lat) * np.cos(home_lat) * np.sin((lon - home_lon) / 2) ** 2
        )
        distances_m = 2 * MEAN_EARTH_RADIUS * np.arcsin(np.sqrt(haversines))
        in_range = sorted(
            (round(distances_m[point_id]), point_id)
            for point_id in np.flatnonzero(distances_m < 1000)
        )
        expected += [
            (home_id, *pair, rank, len(in_range))
            for rank, pair in enumerate(in_range[:3], 1)
        ]
    assert len(grid.clusters.levels) > 3 and sorted(map(tuple, actual)) == expected


def test_prunes_most_candidate_pairs_in_dense_areas(spark, homes, as_on_cluster):
    grid = PointGrid.build(
        make_scattered_points(spark, "point", (60_000, 0.012), (3000, 0.2)),
        1000.0,
        PROJECTED_METRIC,
    )
    pruned_pairs_df = grid.leading_pairs(homes, "home")
    all_pairs_df = grid.pairs(homes, "home")
    actual, expected = (
        sorted(select_k_nearest(pairs_df, "home", "point").collect())
        for pairs_df in (pruned_pairs_df, all_pairs_df)
    )
    assert actual == expected
    assert pruned_pairs_df.count() < 0.15 * sum(
        row.n_in_range for row in actual if row.distance_rank == 1
    )


def test_stations_can_be_deduplicated_for_building_with_two_locations(spark):
    listings_df = spark.sql(
        "SELECT id listing_id, 'a1' building_id, 139.7D + id / 1000 AS lon, 35.7D AS lat FROM range(2)"
    )
    stations_df = spark.sql(
        "SELECT '1' AS station_group, 'x' AS station_name, 5L AS count2022, 139.7D AS lon, 35.7D AS lat"
    )
    grid = PointGrid.build(stations_df, 500.0)
    columns = [
        "distance_from_station_1",
        "distance_from_station_2",
        "num_of_stations_available",
    ]
    actual = [
        tuple(with_nearest_stations(listings_df, grid, dedupe).select(columns).first())
        for dedupe in (False, True)
    ]
    assert actual == [(0, 111, 2), (0, None, 1)]


def test_count_for_building_without_land_prices_is_configurable(spark):
    listings_df = spark.sql(
        "SELECT 1L AS listing_id, 'a1' AS building_id, 139.7D AS lon, 35.7D AS lat"
    )
    grid = build_land_grid(
        spark.sql("SELECT 1L AS land_id, 9L AS price, 135D AS lon, 35D AS lat")
    )
    assert (
        with_nearest_land_prices(listings_df, grid, empty_count=0)
        .first()
        .count_landprice_point
        == 0
    )
