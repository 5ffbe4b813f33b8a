"""DuckDB SQL equivalents of the market reports."""

from rentloom.plans.features_sql import LABELLED_LISTINGS
from rentloom.plans.geo_sql import (
    GROUP_CENTROID,
    HEX_CELL_INDEX,
    NEAREST_LAND_PRICES,
    NEAREST_STATIONS,
)

HEX_CELL_RENT_MAP = f"""
SELECT resolution, hex_cell, count(*) AS n_listings, count(DISTINCT building_id) AS n_buildings,
       avg(money_per_1m2) AS mean_per_m2, median(money_per_1m2::DOUBLE) AS median_per_m2
FROM (SELECT *, unnest([5, 6, 7]) AS resolution, unnest([hex_cell_res5, hex_cell_res6, hex_cell_res7]) AS hex_cell
      FROM ({LABELLED_LISTINGS}) JOIN ({HEX_CELL_INDEX}) USING (listing_id))
WHERE hex_cell IS NOT NULL GROUP BY ALL
"""

STATION_CATCHMENT_RENTS = f"""
WITH walks AS (
    SELECT station_group_1 AS station_group, (distance_from_station_1 // 80 // 5 * 5)::INT AS walk_band,
           building_id, money_per_1m2, avg(money_per_1m2) OVER (PARTITION BY station_group_1) AS station_mean
    FROM ({LABELLED_LISTINGS}) JOIN ({NEAREST_STATIONS}) USING (listing_id)
)
SELECT station_group, walk_band, station_name, count2022, count(*) AS n_listings,
       count(DISTINCT building_id) AS n_buildings, avg(money_per_1m2) AS mean_per_m2,
       mean_per_m2 / nullif(max(station_mean), 0) AS ratio_to_station
FROM walks JOIN ({GROUP_CENTROID}) USING (station_group) GROUP BY 1, 2, 3, 4
"""

RENT_LAND_PRICE_RELATION = f"""
SELECT addr1_1, count(*) AS n_listings, count(price_1) AS n_with_price, avg(price_1) AS mean_land_price,
       avg(money_per_1m2) FILTER (price_1 IS NOT NULL) AS mean_per_m2,
       CASE WHEN count(DISTINCT price_1) > 1 AND count(DISTINCT money_per_1m2) FILTER (price_1 IS NOT NULL) > 1
            THEN corr(price_1, money_per_1m2) END AS correlation
FROM ({LABELLED_LISTINGS}) JOIN ({NEAREST_LAND_PRICES}) USING (listing_id) GROUP BY addr1_1
"""
