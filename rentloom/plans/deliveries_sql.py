"""DuckDB reference SQL for the incremental tables after a delivery, recomputed from the full source tables."""

from rentloom.plans.features_sql import LABELLED_LISTINGS
from rentloom.plans.geo_sql import HEX_CELL_INDEX, land_features_sql, station_features

ENCODING_TABLE_MERGE = f"""
SELECT hex_cell_res7, count(*) AS n_labels, sum(money_per_1m2)::BIGINT AS label_sum,
       avg(money_per_1m2) AS target_encoding,
       CASE count(*) FILTER (target_ym >= 202201) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
                                                  ELSE 'updated' END AS merge_result
FROM ({LABELLED_LISTINGS}) JOIN ({HEX_CELL_INDEX}) USING (listing_id)
WHERE hex_cell_res7 IS NOT NULL GROUP BY hex_cell_res7
"""


def _building_features_sql(listings: str) -> str:
    return f"""
    WITH stations AS MATERIALIZED ({station_features(listings)}),
    land AS MATERIALIZED ({land_features_sql(listings)})
    SELECT DISTINCT building_id, station_group_1, distance_from_station_1, num_of_stations_available,
           price_1, distance_price_point_1
    FROM {listings} JOIN stations USING (listing_id) JOIN land USING (listing_id)
    WHERE building_id IS NOT NULL
    """


BUILDING_FEATURE_UPSERT = f"""
WITH known AS MATERIALIZED ({_building_features_sql("train_listings")}),
delivered AS MATERIALIZED ({_building_features_sql("test_listings")})
SELECT *, if(building_id IN (SELECT building_id FROM known), 'replaced', 'inserted') AS merge_result FROM delivered
UNION ALL
SELECT *, 'unchanged' FROM known ANTI JOIN delivered USING (building_id)
"""
