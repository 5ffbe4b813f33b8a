import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from rentloom.functions.geometry import line_midpoint
from rentloom.functions.hexagons import nearest_hex_cell, with_hex_cells
from rentloom.functions.projection import EQUATORIAL_RADIUS, FLATTENING, with_utm
from rentloom.operators.global_cells import with_global_cells
from rentloom.operators.land_prices import build_land_grid, with_nearest_land_prices
from rentloom.operators.stations import with_access_score
from rentloom.sources.stations import read_station_layer
from tests.datasets import NAN, make_arrow_table, make_listings, values


def test_utm_stays_accurate_far_outside_its_zone(spark):
    point = with_utm(make_listings(spark, lon=[130.0], lat=[33.0])).first()
    assert (point.utm_x, point.utm_y) == pytest.approx(
        (-530_148.162, 3_705_550.254), abs=1e-3
    )


def test_utm_northing_on_central_meridian_equals_scaled_meridian_arc(spark):
    e2 = FLATTENING * (2 - FLATTENING)
    nodes, weights = np.polynomial.legendre.leggauss(40)
    half_lat = math.radians(45) / 2
    arc = (
        half_lat
        * weights
        @ (
            EQUATORIAL_RADIUS
            * (1 - e2)
            / (1 - e2 * np.sin(half_lat * (nodes + 1)) ** 2) ** 1.5
        )
    )
    point = with_utm(make_listings(spark, lon=[141.0], lat=[45.0])).first()
    assert (point.utm_x, point.utm_y) == pytest.approx(
        (500_000, 0.9996 * arc), abs=1e-6
    )


def test_midpoint_is_halfway_along_the_line(spark):
    lines = [
        ([[0.0, 0.0], [1.0, 0.0], [1.0, 0.0], [1.0, 3.0]],),
        ([[2.0, 5.0], [2.0, 5.0]],),
    ]
    midpoints_df = spark.createDataFrame(lines, "line array<array<double>>").select(
        line_midpoint("line")
    )
    assert [tuple(row[0]) for row in midpoints_df.collect()] == [(1, 1), (2, 5)]


def test_hex_cell_is_null_for_invalid_coordinates(spark):
    cells_df = with_hex_cells(
        make_listings(spark, lon=[141.0, 36.0, NAN], lat=[36.0, 141.0, 36.0])
    )
    assert values(cells_df, "hex_cell_res7") == ["7:-738:1885", None, None]


def test_nearest_hex_cell_breaks_ties_by_lowest_index(spark):
    equidistant_df = spark.createDataFrame(
        [(math.sqrt(3) / 2, 0.0)], "x double, y double"
    )
    cell = equidistant_df.select(nearest_hex_cell("x", "y", 1.0)).first()[0]
    assert (cell.q, cell.r) == (0, 0)


def test_access_score_is_truncated_once(spark):
    schema = ", ".join(
        f"sg{i}_count2022 bigint, distance_from_station_{i} bigint" for i in (1, 2, 3)
    )
    df = spark.createDataFrame(
        [(10_000, 79, 10_000, 1440, None, None), (None,) * 6], schema
    )
    assert [row.station_num_weight for row in with_access_score(df).collect()] == [
        14_981,
        None,
    ]


def test_colocated_sites_are_fully_counted_but_capped_in_the_join(spark):
    sites_df = spark.range(1, 5001).selectExpr(
        "id AS land_id", "id * 10 AS price", "139.7D AS lon", "35.7D AS lat"
    )
    grid = build_land_grid(sites_df)
    listings_df = make_listings(
        spark,
        building_id=["near", "far", None],
        lon=[139.701, 140.0, 139.7],
        lat=[35.7] * 3,
    )
    enriched_df = with_nearest_land_prices(listings_df, grid)
    assert grid.cells.count() == 3 * 4
    assert values(enriched_df, "n_in_range") == [5000, 0, None]
    assert values(enriched_df, "count_landprice_point") == [5000, 1, None]
    assert values(enriched_df, "price_3") == [30, None, None]


def test_read_station_layer_rejects_missing_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table("station_lines", []).drop_columns("s12_040"),
        tmp_path / "station_lines.parquet",
    )
    with pytest.raises(ValueError, match="s12_040"):
        read_station_layer(spark, str(tmp_path))


def test_global_cells_match_published_h3_indexes(spark):
    expected = {
        (37.3615593, -122.0553238): "87283472bffffff",
        (37.7752702151959, -122.418307270836): "8928308280fffff",
        (40.689167, -74.044444): "8a2a1072b59ffff",
        (35.681236, 139.767125): "872f5a32dffffff",
        (48.8566, 2.3522): "891fb466257ffff",
        (51.5074, -0.1278): "89195da49b7ffff",
        (0.0, 0.0): "8f754e64992d6d8",
    }
    lat, lon = zip(*expected, (139.7, 35.7), (None, None))
    rows = (
        with_global_cells(make_listings(spark, lat=lat, lon=lon), [7, 9, 10, 15])
        .orderBy("listing_id")
        .collect()
    )
    assert [
        row[f"h3_index_res{int(cell[1], 16)}"]
        for row, cell in zip(rows, expected.values())
    ] == [*expected.values()]
    assert [row.h3_index_res7 for row in rows[-2:]] == [None, None]


def test_global_cells_are_consistent_across_face_edges(spark):
    """H3 resolution 2 has 5,882 cells. A wrong rotation at an icosahedron face edge would split or merge cells."""
    rng = random.Random(0)
    points = [
        (n, rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1))))
        for n in range(150_000)
    ]
    cells_df = with_global_cells(
        spark.createDataFrame(points, "listing_id bigint, lon double, lat double"), [2]
    )
    axes = (
        "cos(radians(lat)) * cos(radians(lon))",
        "cos(radians(lat)) * sin(radians(lon))",
        "sin(radians(lat))",
    )
    extents = spark.sql(
        f"SELECT greatest({', '.join(f'max({a}) - min({a})' for a in axes)}) FROM {{cells}} GROUP BY h3_index_res2",
        cells=cells_df,
    ).collect()
    assert len(extents) == 5882
    assert max(extents)[0] * 6371 < 420
