"""Hexagonal grid cells on the UTM plane, used as spatial grouping keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.projection import with_utm

RESOLUTIONS = (5, 6, 7)
EDGE_METERS_AT_RESOLUTION_7 = 1409.0


def cell_column(resolution: int) -> str:
    """Return the name of the cell ID column for a resolution."""
    return f"hex_cell_res{resolution}"


def edge_length_meters(resolution: int) -> float:
    """Return the cell edge length in metres. Each coarser resolution has seven times the cell area."""
    return EDGE_METERS_AT_RESOLUTION_7 * math.sqrt(7.0 ** (7 - resolution))


def nearest_hex_cell(x_col: str, y_col: str, edge_length: float) -> Column:
    """Return the axial coordinates (q, r) of the cell centre nearest to a point. Ties go to the lowest cell.

    Centres lie at x = sqrt(3) * edge_length * (q + r / 2), y = 1.5 * edge_length * r. The nearest centre is
    in the grid row below the point, unless the point is past the zigzag boundary with the row above. The
    position within the row is found by rounding.
    """
    grid_x = f"({x_col} / {math.sqrt(3) * edge_length}D)"
    grid_y = f"({y_col} / {1.5 * edge_length}D)"

    def nearest_q(row: str) -> str:
        return f"ceil({grid_x} - 0.5D * {row} - 0.5D)"

    lower_row = f"floor({grid_y})"
    x_offset = f"({grid_x} - 0.5D * {lower_row} - {nearest_q(lower_row)})"
    hex_distance = f"abs({x_offset}) + 1.5D * ({grid_y} - {lower_row})"
    row = f"({lower_row} + int({hex_distance} > 1 OR ({hex_distance} = 1 AND {x_offset} <= 0)))"
    return F.expr(f"struct({nearest_q(row)} AS q, {row} AS r)")


def with_hex_cells(
    points_df: DataFrame, resolutions: Sequence[int] = RESOLUTIONS
) -> DataFrame:
    """Add a ``hex_cell_res<n>`` cell ID per resolution, such as '7:-738:1885', or null for invalid locations."""
    axial_coords = {
        cell_column(n): nearest_hex_cell("utm_x", "utm_y", edge_length_meters(n))
        for n in resolutions
    }
    cell_ids = {
        name: F.expr(f"concat('{n}:', string({name}.q), ':', string({name}.r))")
        for n, name in zip(resolutions, axial_coords)
    }
    return (
        with_utm(points_df)
        .withColumns(axial_coords)
        .withColumns(cell_ids)
        .drop("utm_x", "utm_y")
    )
