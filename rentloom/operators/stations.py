"""Rail access features: nearest stations and a distance-weighted ridership score."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.geometry import is_valid_line, line_midpoint
from rentloom.operators.metrics import (
    GREAT_CIRCLE_METRIC,
    PROJECTED_METRIC,
    DistanceMetric,
)
from rentloom.operators.neighbours import (
    N_NEAREST,
    PointGrid,
    join_nearest_features,
    get_building_locations,
    keep_closest_pairs,
    select_k_nearest,
    pivot_nearest,
    ranked_column_names,
)
from rentloom.operators.ordering import with_group_row_number

STATION_RADIUS = 2400.0
METRES_PER_MINUTE = 80


@dataclass(frozen=True)
class WalkDecay:
    """Logistic decay of a station's weight with walking time. The weight is 0.5 at ``half_minutes``."""

    half_minutes: float = 18
    steepness: float = 0.35

    def share_sql(self, minutes: str) -> str:
        """Return the SQL expression for the ridership weight at a walking time of ``minutes``."""
        return (
            f"(1 / (1 + exp({self.steepness}D * ({minutes} - {self.half_minutes}D))))"
        )


def with_midpoint(layer: DataFrame) -> DataFrame:
    """Add the ``midpoint`` (lon, lat) of each platform line, or null if the geometry is invalid."""
    return layer.withColumn(
        "midpoint",
        F.when(is_valid_line(F.col("coordinates")), line_midpoint("coordinates")),
    )


def compute_station_centroids(layer: DataFrame) -> DataFrame:
    """Aggregate each station group that has a valid line to one point: the mean of its lines' midpoints.

    The group takes the name with the lowest station code. Ridership is the maximum over its rows rather
    than the sum, because routes that share ticket gates report the same passengers.
    """
    name_sort_key = (
        "struct(station_code IS NULL AS uncoded, station_code, station_name)"
    )
    return (
        with_midpoint(layer.filter("station_group IS NOT NULL"))
        .groupBy("station_group")
        .agg(
            F.expr(
                f"min(if(station_name IS NULL, NULL, {name_sort_key})).station_name AS station_name"
            ),
            F.count("midpoint").alias("n_lines"),
            F.avg("midpoint.lon").alias("lon"),
            F.avg("midpoint.lat").alias("lat"),
            F.max("count2022").alias("count2022"),
        )
        .filter("n_lines > 0")
    )


def build_station_grid(
    layer: DataFrame,
    radius: float = STATION_RADIUS,
    metric: DistanceMetric = PROJECTED_METRIC,
) -> PointGrid:
    """Build a spatial grid index of the layer's station groups for radius searches."""
    return PointGrid.build(
        compute_station_centroids(layer).drop("n_lines"), radius, metric
    )


def rank_station_pairs(listings: DataFrame, stations: PointGrid) -> DataFrame:
    """Pair each building location with every station in range, ranked by distance within the building."""
    pairs = stations.pairs(get_building_locations(listings), "building_id").selectExpr(
        "building_id",
        "lon",
        "lat",
        "station_group",
        "distance AS distance_from_station",
    )
    sort_columns = ["distance_from_station", "station_group", "lon", "lat"]
    ranked_df = with_group_row_number(
        pairs, ["building_id"], sort_columns, "distance_rank"
    )
    return ranked_df.withColumn("distance_rank", F.col("distance_rank").cast("int"))


def compute_building_stations(
    listings: DataFrame, stations: PointGrid, dedupe: bool = False
) -> DataFrame:
    """Materialize one row per building that has a station in range of any of its listed locations.

    A building with two locations can match the same station twice. ``dedupe`` keeps only the closer match.
    """
    locations = get_building_locations(listings)
    key_column = "building_id"
    pairs = (
        keep_closest_pairs(stations.pairs(locations, key_column))
        if dedupe
        else stations.leading_pairs(locations, key_column)
    )
    return _pivot_nearest_stations(pairs, key_column)


def _pivot_nearest_stations(pairs: DataFrame, key_column: str) -> DataFrame:
    ranked_df = select_k_nearest(pairs, key_column, "station_group").withColumnRenamed(
        "distance", "distance_from_station"
    )
    pivoted_df = pivot_nearest(
        ranked_df,
        key_column,
        ["station_group", "station_name", "distance_from_station", "count2022"],
    )
    return pivoted_df.withColumnsRenamed(
        dict(
            zip(
                ranked_column_names("count2022_{}"),
                ranked_column_names("sg{}_count2022"),
            )
        )
    )


def join_station_features(
    listings: DataFrame, station_features: DataFrame, key_column: str = "building_id"
) -> DataFrame:
    """Add the group, name, distance and ridership of the nearest stations, and ``num_of_stations_available``."""
    return join_nearest_features(
        listings, station_features, key_column
    ).withColumnRenamed("n_in_range", "num_of_stations_available")


def with_nearest_stations(
    listings: DataFrame, stations: PointGrid, dedupe: bool = False
) -> DataFrame:
    """Add nearest-station features computed per building; all listings in a building get the same values."""
    return join_station_features(
        listings, compute_building_stations(listings, stations, dedupe)
    )


def with_nearest_stations_per_listing(
    listings: DataFrame, stations: PointGrid
) -> DataFrame:
    """Like ``with_nearest_stations``, but computed independently from each listing's own location."""
    station_features = _pivot_nearest_stations(
        stations.leading_pairs(listings, "listing_id"), "listing_id"
    )
    return join_station_features(listings, station_features, "listing_id")


def with_access_score(listings: DataFrame, decay: WalkDecay = WalkDecay()) -> DataFrame:
    """Add the walking time to each nearest station and ``station_num_weight``, their decay-weighted ridership.

    The score is truncated once, after summing, and is null if no station is in range.
    """
    ranks = range(1, N_NEAREST + 1)
    walk_columns = {
        f"walk_from_station{i}": F.expr(
            f"distance_from_station_{i} div {METRES_PER_MINUTE}"
        )
        for i in ranks
    }
    first_term, *other_terms = [
        f"sg{i}_count2022 * {decay.share_sql(f'walk_from_station{i}')}" for i in ranks
    ]
    score_sql = " + ".join(
        [first_term, *[f"coalesce({term}, 0)" for term in other_terms]]
    )
    return listings.withColumns(walk_columns).withColumn(
        "station_num_weight", F.expr(f"try_cast({score_sql} AS BIGINT)")
    )


def find_nearest_stations_haversine(
    listings: DataFrame, layer: DataFrame, radius: float = STATION_RADIUS
) -> DataFrame:
    """Return each building's nearest distinct stations by great-circle distance from its closest location."""
    pairs = build_station_grid(layer, radius, GREAT_CIRCLE_METRIC).pairs(
        get_building_locations(listings), "building_id"
    )
    closest_pairs = keep_closest_pairs(pairs.drop("station_name", "count2022"))
    return select_k_nearest(closest_pairs, "building_id", "station_group").selectExpr(
        "building_id",
        "distance_rank",
        "station_group",
        "distance AS distance_metres",
        "n_in_range",
    )
