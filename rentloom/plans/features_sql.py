"""DuckDB reference SQL for the feature jobs."""

from rentloom.plans.cleaning_sql import (
    CLEAN_TEST_LISTINGS,
    CLEAN_TRAIN_LISTINGS,
    RETAINED_LISTINGS,
    RENT_OUTLIER_CORRECTION,
    UNIT_PRICE,
)
from rentloom.plans.geo_sql import hex_cells_sql, land_features_sql, station_features
from rentloom.plans.tags_sql import DROP_ZERO_TAGS, FLAGS_TEMPLATE, TAG_MULTI_HOT

GROUP_KFOLD = """
SELECT listing_id, building_id, (('0x' || md5('435:' || building_id)[:8])::BIGINT % 5)::INT AS fold
FROM train_listings WHERE building_id IS NOT NULL
"""

LABELLED_LISTINGS = f"""
SELECT u.*, fold, floor_plan_code, addr1_1, addr1_2, building_structure, target_ym
FROM ({UNIT_PRICE}) u JOIN ({GROUP_KFOLD}) USING (listing_id) JOIN train_listings USING (listing_id)
WHERE money_per_1m2 IS NOT NULL
"""

FOLD_SPLIT = f"""
SELECT s.fold::INT AS fold, side, count(listing_id) AS n_listings, count(DISTINCT building_id) AS n_buildings,
       avg(money_per_1m2) AS label_mean, stddev_samp(money_per_1m2) AS label_stddev
FROM (SELECT * FROM range(5) f(fold), (VALUES ('train'), ('valid')) v(side)) s
LEFT JOIN ({LABELLED_LISTINGS}) l ON (l.fold = s.fold) = (side = 'valid')
GROUP BY ALL
"""

LEAVE_ONE_OUT_MEAN = f"""
WITH rents AS MATERIALIZED ({RENT_OUTLIER_CORRECTION})
SELECT 'train' AS source_table, listing_id, building_id,
       avg(money_room) OVER (PARTITION BY building_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
           AS money_room_mean_building_id
FROM rents
UNION ALL
SELECT 'test', listing_id, building_id, (SELECT avg(money_room) FROM rents WHERE building_id = t.building_id)
FROM test_listings t
"""

GROUP_MEAN_JOIN = f"""
SELECT listing_id, t.building_id, money_room_mean_building, money_per_1m2_mean_building
FROM test_listings t LEFT JOIN (
    SELECT building_id, trunc(avg(money_room))::BIGINT AS money_room_mean_building,
           avg(money_per_1m2) AS money_per_1m2_mean_building
    FROM ({UNIT_PRICE}) GROUP BY building_id) USING (building_id)
"""

_CATEGORIES = (
    "station_group_1",
    "station_group_2",
    "hex_cell_res5",
    "hex_cell_res6",
    "hex_cell_res7",
    "floor_plan_code",
)

_TRAINING_ROWS = f"""
kept_listings AS MATERIALIZED {RETAINED_LISTINGS},
training AS MATERIALIZED (
    SELECT * FROM ({CLEAN_TRAIN_LISTINGS})
    JOIN (SELECT listing_id, floor_plan_code FROM kept_listings) USING (listing_id)
    JOIN (SELECT listing_id, fold FROM ({GROUP_KFOLD})) USING (listing_id)
    JOIN ({station_features("kept_listings")}) USING (listing_id)
    JOIN ({hex_cells_sql("kept_listings")}) USING (listing_id))
"""

_TEST_ROWS = f"""
new AS MATERIALIZED (
    SELECT * FROM ({CLEAN_TEST_LISTINGS})
    JOIN (SELECT listing_id, floor_plan_code FROM test_listings) USING (listing_id)
    JOIN ({station_features("test_listings")}) USING (listing_id)
    JOIN ({hex_cells_sql("test_listings")}) USING (listing_id))
"""


def _target_encodings_sql(predicate: str) -> str:
    """Return SQL for the six target encodings of row ``r``, using the training rows ``s`` that match ``predicate``."""
    return ", ".join(
        f"""coalesce((SELECT avg(s.money_per_1m2) FROM training s
                      WHERE s.{name} IS NOT DISTINCT FROM r.{name} AND {predicate}), -1) AS target_encoding_{name}"""
        for name in _CATEGORIES
    )


TARGET_ENCODE_TRAIN = f"""
WITH {_TRAINING_ROWS} SELECT listing_id, fold, {_target_encodings_sql("s.fold <> r.fold")} FROM training r
"""

TARGET_ENCODE_LAST_FOLD = f"""
WITH {_TRAINING_ROWS} SELECT listing_id, fold, {_target_encodings_sql("s.fold = if(r.fold = 4, 3, 4)")} FROM training r
"""

TARGET_ENCODE_APPLY = f"WITH {_TRAINING_ROWS}, {_TEST_ROWS} SELECT listing_id, {_target_encodings_sql('true')} FROM new r"

_MAIN_FEATURES = """
room_area, buildings_age, money_room_mean_building_id, n_tags, hex_cell_res5, hex_cell_res6, hex_cell_res7,
station_group_1, station_group_2, station_group_3,
distance_from_station_1, distance_from_station_2, distance_from_station_3,
num_of_stations_available, station_num_weight, price_1, price_2, price_3,
distance_price_point_1, distance_price_point_2, distance_price_point_3, count_landprice_point
"""

TRAIN_FEATURE_TABLE = f"""
WITH {_TRAINING_ROWS}
SELECT listing_id, r.building_id, fold, money_room, money_per_1m2, {_MAIN_FEATURES},
       {_target_encodings_sql("s.fold <> r.fold")}
FROM training r
JOIN (SELECT * FROM ({LEAVE_ONE_OUT_MEAN}) WHERE source_table = 'train') USING (listing_id)
JOIN ({TAG_MULTI_HOT}) USING (listing_id)
JOIN ({land_features_sql("kept_listings")}) USING (listing_id)
"""

TEST_FEATURE_TABLE = f"""
WITH {_TRAINING_ROWS}, {_TEST_ROWS}, kept_flags AS (
    SELECT * FROM ({FLAGS_TEMPLATE.format("test_listings")})
    WHERE flag = 1 AND tag_id IN (SELECT tag_id FROM ({DROP_ZERO_TAGS}) WHERE kept)
), tag_totals AS (
    SELECT listing_id, count(flag)::INT AS n_tags FROM test_listings LEFT JOIN kept_flags USING (listing_id)
    GROUP BY listing_id
)
SELECT listing_id, r.building_id, {_MAIN_FEATURES}, {_target_encodings_sql("true")}
FROM new r
JOIN (SELECT * FROM ({LEAVE_ONE_OUT_MEAN}) WHERE source_table = 'test') USING (listing_id)
JOIN tag_totals USING (listing_id)
JOIN ({land_features_sql("test_listings")}) USING (listing_id)
"""
