"""Land price features from the survey points nearest to each building."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.neighbours import (
    PointGrid,
    join_nearest_features,
    get_building_locations,
    collapse_colocated_points,
    select_k_nearest,
    pivot_nearest,
)

LAND_RADIUS = 1000.0


def build_land_grid(points: DataFrame, radius: float = LAND_RADIUS) -> PointGrid:
    """Build a spatial index of land price points for nearest-neighbour searches."""
    return PointGrid.build(
        collapse_colocated_points(
            points.select("land_id", "price", "lon", "lat"), "land_id"
        ),
        radius,
    )


def compute_building_land_prices(
    listings: DataFrame, land_grid: PointGrid
) -> DataFrame:
    """Materialize the nearest land prices, one row per building with a point in range of any of its locations."""
    pairs = land_grid.leading_pairs(get_building_locations(listings), "building_id")
    ranked = select_k_nearest(pairs, "building_id", "land_id").withColumnRenamed(
        "distance", "distance_price_point"
    )
    return pivot_nearest(
        ranked, "building_id", ["land_id", "distance_price_point", "price"]
    )


def join_land_prices(
    listings: DataFrame, prices: DataFrame, empty_count: int = 1
) -> DataFrame:
    """Join the nearest points' id, distance and price, and ``n_in_range``, from ``compute_building_land_prices``.

    ``count_landprice_point`` is ``n_in_range`` with 0 replaced by ``empty_count``. Existing models were trained on 1.
    """
    enriched = join_nearest_features(listings, prices, "building_id")
    return enriched.withColumn(
        "count_landprice_point",
        F.expr(f"if(n_in_range = 0, {empty_count:d}, n_in_range)"),
    )


def with_nearest_land_prices(
    listings: DataFrame, land_grid: PointGrid, empty_count: int = 1
) -> DataFrame:
    """Compute the nearest land prices for the listings' buildings and join them to the listings."""
    return join_land_prices(
        listings, compute_building_land_prices(listings, land_grid), empty_count
    )
