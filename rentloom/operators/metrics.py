"""Distance metrics for geographic coordinates."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.geometry import LAT_RANGE
from rentloom.functions.projection import with_utm, with_web_mercator

MEAN_EARTH_RADIUS = 6_371_008.8


@dataclass(frozen=True)
class DistanceMetric:
    """Defines how the distance between two positions is computed.

    ``locate`` adds a struct column ``here``, whose x and y fields are planar coordinates in metres. At short
    range, the planar distance never exceeds ``separation``. ``separation`` is used for radius filtering and
    ``distance`` is the reported value. Both are SQL expressions over the structs ``here`` and ``there``, and
    satisfy the triangle inequality.
    """

    locate: Callable[[DataFrame], DataFrame]
    separation: str
    distance: str


def _with_projected_position(points: DataFrame) -> DataFrame:
    position = F.expr("struct(utm_x AS x, utm_y AS y, mercator_x, mercator_y)")
    projected = with_web_mercator(with_utm(points)).withColumn("here", position)
    return projected.drop("utm_x", "utm_y", "mercator_x", "mercator_y")


def _with_spherical_position(points: DataFrame) -> DataFrame:
    # A degree of longitude is shortest at the northern bound. Add one degree for great-circle arcs that cross it.
    parallel_radius = MEAN_EARTH_RADIUS * math.cos(math.radians(LAT_RANGE[1] + 1))
    position = F.expr(f"""struct(
        {parallel_radius}D * radians(lon) AS x, {MEAN_EARTH_RADIUS}D * radians(lat) AS y,
        radians(lon) AS lon, radians(lat) AS lat, cos(radians(lat)) AS cos_lat)""")
    return points.withColumn("here", position)


def _euclidean_distance_sql(x: str, y: str) -> str:
    return f"sqrt(pow(here.{x} - there.{x}, 2) + pow(here.{y} - there.{y}, 2))"


_HAVERSINE_SQL = f"""2 * {MEAN_EARTH_RADIUS}D * asin(sqrt(
    pow(sin((here.lat - there.lat) / 2), 2)
    + here.cos_lat * there.cos_lat * pow(sin((here.lon - there.lon) / 2), 2)))"""

# The metric used for features. It filters by UTM distance but reports the larger Web Mercator distance,
# because the constants of the station access score were chosen for that scale.
PROJECTED_METRIC = DistanceMetric(
    _with_projected_position,
    _euclidean_distance_sql("x", "y"),
    _euclidean_distance_sql("mercator_x", "mercator_y"),
)
GREAT_CIRCLE_METRIC = DistanceMetric(
    _with_spherical_position, _HAVERSINE_SQL, _HAVERSINE_SQL
)
