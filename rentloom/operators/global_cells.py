"""Standard H3 cell indexes, computed with column expressions and two lookup joins.

Each point is projected onto the nearest icosahedron face and snapped to a hexagon on that face. Walking up
the aperture-7 hierarchy yields one digit per resolution and ends at one of the 122 base cells.
The digits are then rotated into that base cell's orientation.
"""

import math
from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.hexagons import RESOLUTIONS, nearest_hex_cell
from rentloom.functions.sql import create_literal_df
from rentloom.operators.joins import attach
from rentloom.storage.scratch import materialize

# H3's icosahedron: for each face, the latitude and longitude of its centre and the azimuth of its first
# axis, in radians.
ICOSAHEDRON_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# Home face of each base cell, ordered north to south. Its axes define the base cell's orientation.
HOME_FACES = """
    1 2 1 2 0 1 1 2 0 2 1 1 3 3 11 4 0 6 0 2 7 2 0 6 10 6 3 11 4 3 0 4 5 0 7 11 7 10 12 6
    7 4 3 3 4 6 11 8 5 14 5 12 10 4 12 7 11 10 13 10 11 9 8 6 8 9 14 5 16 8 5 12 7 12 10 9 13 16 15 15
    16 14 13 5 8 14 9 14 17 12 16 17 15 16 9 15 13 8 13 17 19 14 19 17 13 17 16 9 15 15 18 18 19 17 19
    18 18 19 19 18 19 18
"""

# Distance between adjacent base cells, on a face tangent to the unit sphere.
BASE_SPACING = (3 - math.sqrt(5)) / 2
# Rotation angle of the Class III (odd resolution) grids.
CLASS_III_ROTATION = math.asin(math.sqrt(3 / 28))
# Maps the six unit vectors in IJ coordinates (axes 120 degrees apart) to H3 digits, in anticlockwise order.
DIRECTIONS = {(1, 0): 4, (1, 1): 6, (0, 1): 2, (-1, 0): 3, (-1, -1): 1, (0, -1): 5}
# Indices of a pentagon's five directions, starting with the one that points into its home face.
PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)
# Maps each face vertex (a pentagon) to the direction from that vertex to the face centre.
CORNERS = {(2, 0): 3, (0, 2): 5, (-2, -2): 1}
# IJ coordinates of base cells on adjacent faces whose descendants extend across this face's edges.
OVERAGE_COORDS = ((2, 1), (1, 2), (-1, 1), (-2, -1), (-1, -2), (1, -1))


def with_global_cells(
    listings: DataFrame, resolutions: Sequence[int] = RESOLUTIONS
) -> DataFrame:
    """Add ``h3_index_res<n>`` for each resolution; null if ``lon`` or ``lat`` is missing or out of range."""
    in_bounds_sql = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"
    locations = _project_to_nearest_face(
        listings.filter(in_bounds_sql).select("lon", "lat").distinct()
    )
    schema = "face int, i bigint, j bigint, base_cell bigint, turns array<int>"
    base_cells = F.broadcast(
        create_literal_df(listings.sparkSession, _build_base_cell_rows(), schema)
    )
    for resolution in resolutions:
        locations = _with_cell(locations, base_cells, resolution)
    return attach(
        listings, materialize(locations.drop("face", "u", "v")), ["lon", "lat"]
    )


def _project_to_nearest_face(locations: DataFrame) -> DataFrame:
    """Add the nearest ``face`` and the gnomonic coordinates ``u`` and ``v`` on it, in units of ``BASE_SPACING``."""
    rows = [
        (face, *frame[1:].tolist()) for face, frame in enumerate(_compute_face_frames())
    ]
    axes = create_literal_df(
        locations.sparkSession, rows, "face int, u array<double>, v array<double>"
    )
    dot_products = [
        f"struct({x}D * x + {y}D * y + {z}D * z AS height, {face} AS face)"
        for face, (x, y, z) in enumerate(_compute_face_frames()[:, 0])
    ]
    unit_vector = {
        "x": F.expr("cos(radians(lat)) * cos(radians(lon))"),
        "y": F.expr("cos(radians(lat)) * sin(radians(lon))"),
        "z": F.expr("sin(radians(lat))"),
    }
    uv_exprs = [
        f"({a}[0] * x + {a}[1] * y + {a}[2] * z) / height / {BASE_SPACING}D AS {a}"
        for a in "uv"
    ]
    with_face = locations.withColumns(unit_vector).selectExpr(
        "*", f"inline(array(greatest({', '.join(dot_products)})))"
    )
    return with_face.join(F.broadcast(axes), "face").selectExpr(
        "lon", "lat", "face", *uv_exprs
    )


def _with_cell(
    locations: DataFrame, base_cells: DataFrame, resolution: int
) -> DataFrame:
    if not 1 <= resolution <= 15:
        raise ValueError(f"resolution {resolution} is not between 1 and 15")
    angle = CLASS_III_ROTATION * (resolution % 2)
    cos, sin = (
        math.sqrt(7) ** resolution * trig_fn(angle) for trig_fn in (math.cos, math.sin)
    )
    # A child's direction from its parent is determined by its coordinates modulo 7; null for the centre child.
    odd_direction_sql, even_direction_sql = (
        f"map({', '.join(f'{(i + k * j) % 7}L, {n}' for n, (i, j) in enumerate(DIRECTIONS))})"
        f"[pmod(c.i + {k} * c.j, 7)]"
        for k in (2, 4)
    )
    base_cell_path_sql = f"""inline(array(aggregate(
        sequence({resolution}, 1),
        struct(hex.q + hex.r AS i, hex.r AS j, CAST(array() AS ARRAY<INT>) AS path),
        (c, level) -> if(level % 2 = 1,
            struct(bigint(rint((3 * c.i - c.j) / 7)) AS i, bigint(rint((c.i + 2 * c.j) / 7)) AS j,
                   concat(array({odd_direction_sql}), c.path) AS path),
            struct(bigint(rint((2 * c.i + c.j) / 7)) AS i, bigint(rint((3 * c.j - c.i) / 7)) AS j,
                   concat(array({even_direction_sql}), c.path) AS path)))))"""
    digit_sql = (
        f"coalesce(get(array{tuple(DIRECTIONS.values())}, (direction + turn) % 6), 0)"
    )
    # H3 bit layout: mode 1, resolution, base cell and fifteen digits, with unused digits set to 7.
    prefix_sql = f"aggregate(path, {1 << 14 | resolution << 7} + base_cell, (bits, direction) -> bits * 8 + {digit_sql})"
    pad_factor = 8 ** (15 - resolution)
    return (
        locations.withColumns(
            {
                "x": F.expr(f"{cos}D * u + {sin}D * v"),
                "y": F.expr(f"{cos}D * v - {sin}D * u"),
            }
        )
        .withColumn("hex", nearest_hex_cell("x", "y", 1 / math.sqrt(3)))
        .selectExpr(*locations.columns, base_cell_path_sql)
        .join(base_cells, ["face", "i", "j"])
        .withColumn("turn", F.expr("turns[get(array_compact(path), 0)]"))
        .selectExpr(
            *locations.columns,
            f"lower(hex({prefix_sql} * {pad_factor}L + {pad_factor - 1}L)) AS h3_index_res{resolution}",
        )
    )


@cache
def _compute_face_frames() -> np.ndarray:
    """Return each face's orthonormal basis: its centre, its first axis, and that axis rotated 90 degrees left."""
    frames = []
    for lat, lon, azimuth in ICOSAHEDRON_FACES:
        centre = np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        east = np.array([-math.sin(lon), math.cos(lon), 0])
        axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
        frames.append([centre, axis, np.cross(centre, axis)])
    return np.array(frames)


def _face_ij_to_unit_vector(face: int, i: int, j: int) -> np.ndarray:
    point = (
        np.array([1, BASE_SPACING * (i - j / 2), BASE_SPACING * j * math.sqrt(3) / 2])
        @ _compute_face_frames()[face]
    )
    return point / np.linalg.norm(point)


def _count_ccw_rotations(
    axis: np.ndarray, start: np.ndarray, end: np.ndarray, n: int
) -> int:
    """Count the anticlockwise rotations of 360/n degrees about ``axis`` that take ``start`` to ``end``."""
    angle = math.atan2(
        axis @ np.cross(start, end), start @ end - (start @ axis) * (end @ axis)
    )
    return round(angle / math.tau * n) % n


@cache
def _build_base_cell_rows() -> list[tuple]:
    """Build the lookup from (face, i, j) to base cell and rotation counts, indexed by a path's leading direction."""
    face_coords = ((0, 0), *DIRECTIONS, *CORNERS)
    points = [
        _face_ij_to_unit_vector(face, *ij)
        for face in range(len(ICOSAHEDRON_FACES))
        for ij in face_coords
    ]
    by_latitude = {round(point[2], 7): point for point in points}
    centres = np.array([by_latitude[z] for z in sorted(by_latitude, reverse=True)])
    rows = []
    for face, (face_centre, axis, _) in enumerate(_compute_face_frames()):
        for ij in (*face_coords, *OVERAGE_COORDS):
            base_cell = int(np.argmax(centres @ _face_ij_to_unit_vector(face, *ij)))
            home_centre, home_axis, _ = _compute_face_frames()[
                int(HOME_FACES.split()[base_cell])
            ]
            if ij in CORNERS:
                sector = _count_ccw_rotations(
                    centres[base_cell], home_centre, face_centre, 5
                )
                offsets = [
                    (direction - CORNERS[ij] + 3) % 6 - 3 for direction in range(6)
                ]
                rotations = [
                    (PENTAGON_DIRECTIONS[(sector + offset) % 5] - n) % 6
                    for n, offset in enumerate(offsets)
                ]
            else:
                rotations = [
                    _count_ccw_rotations(centres[base_cell], home_axis, axis, 6)
                ] * 6
            rows.append((face, *ij, base_cell, rotations))
    return rows
