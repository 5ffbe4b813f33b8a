"""DuckDB SQL batch equivalents of the streaming jobs, giving their results once all listings are processed."""

from rentloom.plans.cleaning_sql import RENT_OUTLIER_CORRECTION, cleaned_listings_sql
from rentloom.plans.geo_sql import station_features
from rentloom.plans.loading_sql import MONTH_PATTERN

STREAM_CLEAN_LISTINGS = f"""
SELECT listing_id, room_area, money_kyoueki, floor_count, basement_floor_count, buildings_age,
       management_association_flg, house_kanrinin, usable_status, bukken_type, free_rent_duration
FROM ({cleaned_listings_sql("test_listings", medians_of="train_listings")})
"""

STREAM_STATION_FEATURES = f"""
SELECT listing_id, station_group_1, distance_from_station_1, num_of_stations_available, station_num_weight
FROM ({station_features("(SELECT listing_id, listing_id AS building_id, lon, lat FROM test_listings)")})
"""

STREAM_BUILDING_MEANS = f"""
SELECT building_id, count(*) AS n_listings, sum(money_room)::BIGINT AS money_room_sum,
       avg(money_room) AS money_room_mean_building_id
FROM ({RENT_OUTLIER_CORRECTION}) GROUP BY building_id
"""

STREAM_MONTHLY_RENTS = f"""
SELECT target_ym, addr1_1, count(*) AS n_listings, count(rent) AS n_priced, avg(rent) AS mean_rent,
       min(rent) AS min_rent, max(rent) AS max_rent
FROM (SELECT *, if(money_room < 3500000, money_room, NULL) AS rent FROM train_listings)
WHERE regexp_full_match(target_ym::VARCHAR, {MONTH_PATTERN}) GROUP BY ALL
"""
