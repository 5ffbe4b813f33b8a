"""Point and line geometry in WGS 84 degrees. A line is an array of [lon, lat] vertices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounding box of the listings and map layers. Points outside it have zeroed or swapped coordinates.
LON_RANGE = (120.0, 155.0)
LAT_RANGE = (20.0, 50.0)


def in_region(lon: Column, lat: Column) -> Column:
    """Check whether a point is inside the bounding box, inclusive. Returns false for NaN and null for null."""
    return lon.between(*LON_RANGE) & lat.between(*LAT_RANGE)


def has_valid_location() -> Column:
    """Check whether the row's ``lon`` and ``lat`` columns are inside the bounding box."""
    return in_region(F.col("lon"), F.col("lat"))


def is_valid_line(line: Column) -> Column:
    """Check whether a line has at least two vertices, all with both coordinates and inside the bounding box."""
    return (F.size(line) >= 2) & F.forall(
        line, lambda vertex: in_region(F.get(vertex, 0), F.get(vertex, 1))
    )


def line_midpoint(line_col: str) -> Column:
    """Return the point (lon, lat) halfway along the valid line in ``line_col``, using planar distance in degrees.

    A zero-length line returns its first vertex.
    """
    segment_indices = f"sequence(1, size({line_col}) - 1)"
    delta_lon, delta_lat = (
        f"({line_col}[i][{axis}] - {line_col}[i - 1][{axis}])" for axis in (0, 1)
    )
    segment_length = f"sqrt({delta_lon} * {delta_lon} + {delta_lat} * {delta_lat})"
    return F.expr(f"""
        aggregate(
            {segment_indices},
            struct(
                aggregate({segment_indices}, 0D, (total, i) -> total + {segment_length}) / 2 AS to_go,
                {line_col}[0][0] AS lon,
                {line_col}[0][1] AS lat),
            (walk, i) -> CASE
                WHEN walk.to_go <= 0 THEN walk
                WHEN walk.to_go >= {segment_length} THEN
                    struct(walk.to_go - {segment_length} AS to_go, {line_col}[i][0] AS lon, {line_col}[i][1] AS lat)
                ELSE struct(
                    0D AS to_go,
                    {line_col}[i - 1][0] + walk.to_go / {segment_length} * {delta_lon} AS lon,
                    {line_col}[i - 1][1] + walk.to_go / {segment_length} * {delta_lat} AS lat)
            END,
            walk -> struct(walk.lon AS lon, walk.lat AS lat))
    """)
