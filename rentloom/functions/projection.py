"""Map projections of the ``lon`` and ``lat`` columns, implemented as native column expressions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.geometry import has_valid_location

# The WGS 84 ellipsoid and the UTM grid constants.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500_000.0
UTM_ZONE = 54

# The first four terms of Krüger's series in the third flattening; see Karney (2011), "Transverse Mercator
# with an accuracy of a few nanometers", equations 14 and 35.
_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_RECTIFYING_RADIUS = (
    EQUATORIAL_RADIUS
    / (1 + _THIRD_FLATTENING)
    * (
        1
        + _THIRD_FLATTENING**2 / 4
        + _THIRD_FLATTENING**4 / 64
        + _THIRD_FLATTENING**6 / 256
    )
)
_ALPHA_POLYNOMIALS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
)
_ALPHA = {
    order: sum(
        coeff * _THIRD_FLATTENING**power
        for power, coeff in enumerate(coeffs, start=order)
    )
    for order, coeffs in enumerate(_ALPHA_POLYNOMIALS, start=1)
}


def with_utm(points_df: DataFrame, zone: int = UTM_ZONE) -> DataFrame:
    """Add ``utm_x`` and ``utm_y`` in metres for one northern UTM zone. Both are null for invalid locations.

    The series stays accurate to a micrometre thousands of kilometres outside the zone, so a single zone
    covers the whole region.
    """
    sin_lat = "sin(radians(lat))"
    isometric_lat = (
        f"atanh({sin_lat}) - {_ECCENTRICITY}D * atanh({_ECCENTRICITY}D * {sin_lat})"
    )
    easting_series = " + ".join(
        f"{a}D * cos({2 * j} * _xi) * sinh({2 * j} * _eta)" for j, a in _ALPHA.items()
    )
    northing_series = " + ".join(
        f"{a}D * sin({2 * j} * _xi) * cosh({2 * j} * _eta)" for j, a in _ALPHA.items()
    )
    scale = UTM_SCALE * _RECTIFYING_RADIUS
    conformal_cols = {
        "_tan_lat": F.expr(f"sinh({isometric_lat})"),
        "_lon": F.when(
            has_valid_location(), F.expr(f"radians(lon - {6 * zone - 183})")
        ),
    }
    spherical_cols = {
        "_xi": F.expr("atan2(_tan_lat, cos(_lon))"),
        "_eta": F.expr("atanh(sin(_lon) / sqrt(1 + _tan_lat * _tan_lat))"),
    }
    utm_cols = {
        "utm_x": F.expr(f"{UTM_FALSE_EASTING}D + {scale}D * (_eta + {easting_series})"),
        "utm_y": F.expr(f"{scale}D * (_xi + {northing_series})"),
    }
    projected_df = (
        points_df.withColumns(conformal_cols)
        .withColumns(spherical_cols)
        .withColumns(utm_cols)
    )
    return projected_df.drop(*conformal_cols, *spherical_cols)


def with_web_mercator(points_df: DataFrame) -> DataFrame:
    """Add ``mercator_x`` and ``mercator_y`` in metres. They overstate ground distance by a factor of 1 / cos(lat)."""
    return points_df.withColumns(
        {
            "mercator_x": F.expr(f"{EQUATORIAL_RADIUS}D * radians(lon)"),
            "mercator_y": F.expr(
                f"{EQUATORIAL_RADIUS}D * ln(tan(pi() / 4 + radians(lat) / 2))"
            ),
        }
    )
