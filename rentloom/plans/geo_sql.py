"""DuckDB reference SQL for the geospatial jobs, using brute-force distances between all locations and points."""

from rentloom.plans.loading_sql import IN_REGION, LAND_SURVEY_LOAD

RANKS = (1, 2, 3)


def projected_points_sql(points: str) -> str:
    """Return SQL that projects the points inside the region to UTM 54N and Web Mercator, in metres."""
    # Krüger's coefficients, the rectifying radius and the eccentricity, evaluated for WGS 84.
    alpha = (
        8.3773182062446983e-4,
        7.608527773572489e-7,
        1.19764550324249e-9,
        2.4291706803971e-12,
    )
    easting_series = " + ".join(
        f"{a:.17e} * cos({2 * j} * xi) * sinh({2 * j} * eta)"
        for j, a in enumerate(alpha, 1)
    )
    northing_series = " + ".join(
        f"{a:.17e} * sin({2 * j} * xi) * cosh({2 * j} * eta)"
        for j, a in enumerate(alpha, 1)
    )
    radius = "6367449.145823415e0"
    e = "0.08181919084262149e0"
    return f"""
    SELECT * EXCLUDE (chi, xi, eta),
           500000 + 0.9996e0 * {radius} * (eta + {easting_series}) AS utm_x, 0.9996e0 * {radius} * (xi + {northing_series}) AS utm_y,
           6378137 * radians(lon) AS mercator_x, 6378137 * asinh(tan(radians(lat))) AS mercator_y
    FROM (
        SELECT *, atan(sinh(asinh(tan(radians(lat))) - {e} * atanh({e} * sin(radians(lat))))) AS chi,
               atan(tan(chi) / cos(radians(lon - 141))) AS xi, atanh(cos(chi) * sin(radians(lon - 141))) AS eta
        FROM {points} WHERE {IN_REGION})
    """


def building_locations_sql(listings: str) -> str:
    """Return SQL for the distinct building locations in ``listings``, with projected coordinates."""
    return projected_points_sql(f"""(
        SELECT building_id, lon, lat, count(*) AS n_listings FROM {listings}
        WHERE building_id IS NOT NULL GROUP BY ALL)""")


PROJECT_COORDINATES = building_locations_sql("train_listings")

LINE_MIDPOINTS = f"""
WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, s12_001g AS station_group, coordinates FROM station_lines
), vertices AS (
    SELECT line_no, station_group, place, vertex[1] AS lon, vertex[2] AS lat
    FROM (SELECT *, unnest(coordinates) AS vertex, generate_subscripts(coordinates, 1) AS place FROM lines)
    QUALIFY count(*) OVER (PARTITION BY line_no) >= 2
        AND bool_and(({IN_REGION}) IS TRUE) OVER (PARTITION BY line_no)
), segments AS (
    SELECT *, lead(lon) OVER along - lon AS dx, lead(lat) OVER along - lat AS dy, sqrt(dx * dx + dy * dy) AS span
    FROM vertices WINDOW along AS (PARTITION BY line_no ORDER BY place)
), walked AS (
    SELECT *, sum(span) OVER (PARTITION BY line_no ORDER BY place)
              - sum(span) OVER (PARTITION BY line_no) / 2 AS overshoot
    FROM segments WHERE span IS NOT NULL
)
SELECT station_group, lon + dx * coalesce(1 - overshoot / nullif(span, 0), 0) AS lon,
       lat + dy * coalesce(1 - overshoot / nullif(span, 0), 0) AS lat
FROM walked WHERE overshoot >= 0 QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY place) = 1
"""

GROUP_CENTROID = f"""
SELECT station_group, station_name, n_lines, lon, lat, count2022
FROM (SELECT station_group, count(*) AS n_lines, avg(lon) AS lon, avg(lat) AS lat
      FROM ({LINE_MIDPOINTS}) GROUP BY station_group)
JOIN (SELECT s12_001g AS station_group, max(coalesce(s12_053, 0)) AS count2022,
             first(s12_001 ORDER BY s12_001c NULLS LAST, s12_001) FILTER (s12_001 IS NOT NULL) AS station_name
      FROM station_lines GROUP BY s12_001g) USING (station_group)
"""


def _radius_join_sql(listings: str, points: str, point_id: str, radius: int) -> str:
    return f"""
    WITH l AS MATERIALIZED ({building_locations_sql(listings)}), p AS MATERIALIZED ({projected_points_sql(f"({points})")})
    SELECT building_id, l.lon, l.lat, p.* EXCLUDE (lon, lat),
           round_even(sqrt((l.mercator_x - p.mercator_x) ** 2 + (l.mercator_y - p.mercator_y) ** 2), 0)::BIGINT
               AS distance,
           row_number() OVER (PARTITION BY building_id ORDER BY distance, {point_id}, l.lon, l.lat)::INT AS place
    FROM l, p WHERE sqrt((l.utm_x - p.utm_x) ** 2 + (l.utm_y - p.utm_y) ** 2) < {radius}
    """


def _nearest_features_sql(listings: str, pairs: str, columns_template: str) -> str:
    """Return SQL that selects ``columns_template``, expanded for each rank, and ``n_in_range`` for every listing."""
    joins = [
        f"LEFT JOIN pairs p{i} ON p{i}.building_id = t.building_id AND p{i}.place = {i}"
        for i in RANKS
    ]
    return f"""
    WITH pairs AS MATERIALIZED ({pairs})
    SELECT listing_id, {", ".join(columns_template.format(i=i) for i in RANKS)},
           CASE WHEN t.building_id IS NOT NULL
                THEN (SELECT count(*) FROM pairs WHERE pairs.building_id = t.building_id) END AS n_in_range
    FROM {listings} t {" ".join(joins)}
    """


def station_features(listings: str) -> str:
    """Return SQL for each listing's nearest stations and access score."""
    columns_template = """
        p{i}.station_group AS station_group_{i}, p{i}.station_name AS station_name_{i},
        p{i}.distance AS distance_from_station_{i}, p{i}.count2022 AS sg{i}_count2022,
        p{i}.distance // 80 AS walk_from_station{i}"""
    score_terms = [
        f"coalesce(sg{i}_count2022 * (1 / (1 + exp(0.35e0 * (walk_from_station{i} - 18)))), 0)"
        for i in RANKS
    ]
    return f"""
    SELECT * RENAME (n_in_range AS num_of_stations_available),
           CASE WHEN n_in_range > 0 THEN trunc({" + ".join(score_terms)})::BIGINT END AS station_num_weight
    FROM ({_nearest_features_sql(listings, _radius_join_sql(listings, GROUP_CENTROID, "station_group", 2400), columns_template)})
    """


def land_features_sql(listings: str) -> str:
    """Return SQL for each listing's nearest land prices."""
    columns_template = "p{i}.land_id AS land_id_{i}, p{i}.distance AS distance_price_point_{i}, p{i}.price AS price_{i}"
    return f"""
    SELECT *, n_in_range + (n_in_range = 0)::INT AS count_landprice_point
    FROM ({_nearest_features_sql(listings, _radius_join_sql(listings, LAND_SURVEY_LOAD, "land_id", 1000), columns_template)})
    """


def hex_cells_sql(listings: str) -> str:
    """Return SQL that assigns each listing to hex cells by picking the nearest of the surrounding cell centres."""
    return f"""
    WITH candidates AS (
        SELECT listing_id, resolution, round(utm_y / (1.5 * edge))::BIGINT + dr AS r,
               round(utm_x / (sqrt(3) * edge) - r / 2)::BIGINT + dq AS q,
               (utm_x - sqrt(3) * edge * (q + r / 2)) ** 2 + (utm_y - 1.5 * edge * r) ** 2 AS gap
        FROM ({projected_points_sql(listings)}), range(-1, 2) a(dq), range(-1, 2) b(dr),
             (VALUES (5, 9863e0), (6, 1409 * sqrt(7)), (7, 1409e0)) sizes(resolution, edge)
    ), cells AS (
        SELECT listing_id, resolution, first(resolution || ':' || q || ':' || r ORDER BY gap, q, r) AS cell
        FROM candidates GROUP BY ALL
    )
    SELECT listing_id, max(cell) FILTER (resolution = 5) AS hex_cell_res5,
           max(cell) FILTER (resolution = 6) AS hex_cell_res6, max(cell) FILTER (resolution = 7) AS hex_cell_res7
    FROM {listings} LEFT JOIN cells USING (listing_id) GROUP BY listing_id
    """


RADIUS_JOIN = f"""
SELECT building_id, lon, lat, station_group, distance AS distance_from_station, place AS distance_rank
FROM ({_radius_join_sql("train_listings", GROUP_CENTROID, "station_group", 2400)})
"""

NEAREST_STATIONS = f"""
SELECT COLUMNS('^(listing_id|station_group|station_name|distance_from|num_of)')
FROM ({station_features("train_listings")})
"""

STATION_ACCESS_SCORE = f"""
SELECT COLUMNS('^(listing_id|sg|walk_from|station_num_weight)') FROM ({station_features("train_listings")})
"""

NEAREST_LAND_PRICES = land_features_sql("train_listings")
HEX_CELL_INDEX = hex_cells_sql("train_listings")

NEAREST_STATIONS_GREAT_CIRCLE = f"""
WITH l AS MATERIALIZED ({PROJECT_COORDINATES}), s AS MATERIALIZED ({GROUP_CENTROID}), arcs AS (
    SELECT building_id, station_group,
           min(2 * 6371008.8e0 * asin(sqrt(sin(radians(l.lat - s.lat) / 2) ** 2
               + cos(radians(l.lat)) * cos(radians(s.lat)) * sin(radians(l.lon - s.lon) / 2) ** 2))) AS arc
    FROM l, s GROUP BY ALL HAVING arc < 2400
)
SELECT building_id,
       row_number() OVER (PARTITION BY building_id ORDER BY round_even(arc, 0), station_group)::INT AS distance_rank,
       station_group, round_even(arc, 0)::BIGINT AS distance_metres,
       count(*) OVER (PARTITION BY building_id) AS n_in_range
FROM arcs QUALIFY distance_rank <= 3
"""
