"""DuckDB reference queries for the cleaning jobs. The templates are parameterized by the listings table."""

from rentloom.plans.loading_sql import MONTH_PATTERN

_RULE_APPLIES_TEMPLATE = """EXISTS (
    SELECT 1 FROM rent_corrections r
    WHERE r.fix_kind = '{}' AND r.building_id = l.building_id
      AND coalesce(l.rent = r.rent_equals, true) AND coalesce(l.rent > r.rent_above, true))"""

RENT_OUTLIER_CORRECTION = f"""
WITH plausible AS (
    SELECT listing_id, building_id, money_room AS raw_money_room, money_room AS rent
    FROM train_listings WHERE building_id IS NOT NULL AND money_room < 3500000
), divided AS (
    SELECT * REPLACE (if({_RULE_APPLIES_TEMPLATE.format("divide_10")}, rent // 10, rent) AS rent) FROM plausible l
), lowered AS (
    SELECT * REPLACE (if({_RULE_APPLIES_TEMPLATE.format("minus_100000")}, rent - 100000, rent) AS rent) FROM divided l
)
SELECT listing_id, building_id, raw_money_room,
       if({_RULE_APPLIES_TEMPLATE.format("times_10")}, rent * 10, rent) AS money_room
FROM lowered l WHERE NOT {_RULE_APPLIES_TEMPLATE.format("drop")}
"""

RETAINED_LISTINGS = f"""(
SELECT t.* REPLACE (c.money_room AS money_room)
FROM train_listings t JOIN ({RENT_OUTLIER_CORRECTION}) c USING (listing_id))"""

AREA_TEMPLATE = """
WITH medians AS (
    SELECT floor_plan_code, list_sort(list(unit_area)) AS areas,
           (areas[(len(areas) + 1) // 2] + areas[len(areas) // 2 + 1]) / 2 AS unit_area_median
    FROM {medians_of} WHERE isfinite(unit_area) GROUP BY floor_plan_code
), areas AS (
    SELECT listing_id, unit_area_median, money_kyoueki AS fee,
           if(isfinite(unit_area), unit_area, NULL) AS u, if(isfinite(house_area), house_area, NULL) AS h,
           CASE WHEN u IS NULL THEN h
                WHEN h IS NULL OR unit_area_median IS NULL THEN u
                WHEN abs(u - unit_area_median) <= abs(h - unit_area_median) THEN u ELSE h END AS chosen,
           CASE WHEN chosen > 1000 THEN chosen / 100 WHEN chosen > 400 THEN chosen / 10 ELSE chosen END AS area,
           round(area * 10) / 10 AS room_area
    FROM {listings} l LEFT JOIN medians m ON l.floor_plan_code IS NOT DISTINCT FROM m.floor_plan_code
)
SELECT listing_id, unit_area_median, room_area,
       CASE WHEN fee / nullif(room_area, 0) >= 10000 THEN fee // 100
            WHEN fee / nullif(room_area, 0) >= 1500 THEN fee // 10 ELSE fee END AS money_kyoueki
FROM areas
"""

FLOORS_TEMPLATE = """
SELECT listing_id, floors AS floor_count,
       CASE WHEN basements >= 5 OR basements = 0 THEN NULL
            WHEN basements >= 2 AND (floors IS NULL OR floors <= 10) THEN NULL
            ELSE basements END AS basement_floor_count
FROM (
    SELECT listing_id, basement_floor_count AS basements,
           CASE WHEN floor_count >= 60 AND addr1_1 IS DISTINCT FROM 13 THEN NULL
                WHEN floor_count > 20 AND (unit_count IS NULL OR unit_count <= floor_count) THEN NULL
                ELSE nullif(floor_count, 0) END AS floors
    FROM {listings})
"""

CODES_TEMPLATE = """
SELECT listing_id,
       CASE WHEN management_association_flg IN (1, 2) THEN management_association_flg - 1 END
           AS management_association_flg,
       CASE WHEN house_kanrinin IN (1, 2, 3, 4, 5) THEN house_kanrinin END AS house_kanrinin,
       CASE WHEN usable_status IN (1, 2, 3) THEN usable_status END AS usable_status,
       bukken_type - 3101 AS bukken_type,
       CASE WHEN free_rent_duration <= 6 THEN free_rent_duration END AS free_rent_duration,
       floor(floor_plan_code / 100)::BIGINT AS room_count_from_floor_plan_code,
       (floor_plan_code % 100 + 100) % 100 AS madori_from_floor_plan_code
FROM {listings}
"""

_AGE_TEMPLATE = """
SELECT listing_id, listed AS target_ym, year(listed)::INT AS target_year, month(listed)::INT AS target_month,
       year(built)::INT AS year_built, month(built)::INT AS month_built,
       CASE WHEN age BETWEEN -1 AND 60 THEN age::INT END AS buildings_age
FROM (
    SELECT listing_id,
           strptime(if(regexp_full_match(target_ym::VARCHAR, {month}), target_ym::VARCHAR, NULL), '%Y%m')::DATE
               AS listed,
           strptime(if(regexp_full_match(year_built::VARCHAR, {month}), year_built::VARCHAR, NULL), '%Y%m')::DATE
               AS built,
           floor(date_diff('month', built, listed) / 12) AS age
    FROM {listings})
"""

_CLEANED_TEMPLATE = f"""
SELECT * EXCLUDE (unit_area_median)
FROM (SELECT listing_id, building_id FROM {{listings}})
JOIN ({AREA_TEMPLATE}) USING (listing_id)
JOIN ({FLOORS_TEMPLATE}) USING (listing_id)
JOIN ({CODES_TEMPLATE}) USING (listing_id)
JOIN ({_AGE_TEMPLATE}) USING (listing_id)
"""


def cleaned_listings_sql(listings: str, medians_of: str) -> str:
    """Return SQL for all cleaned columns of ``listings``, using floor plan medians computed from ``medians_of``."""
    return _CLEANED_TEMPLATE.format(
        listings=listings, medians_of=medians_of, month=MONTH_PATTERN
    )


_TRAIN_AREAS = AREA_TEMPLATE.format(
    listings="train_listings", medians_of="train_listings"
)

RECONCILE_AREA = f"SELECT listing_id, unit_area_median, room_area FROM ({_TRAIN_AREAS})"
FEE_RATIO_RESCALE = f"SELECT listing_id, room_area, money_kyoueki FROM ({_TRAIN_AREAS})"
FLOOR_COUNT_RULES = FLOORS_TEMPLATE.format(listings="train_listings")
CODE_CLEANUP = CODES_TEMPLATE.format(listings="train_listings")
BUILDING_AGE = _AGE_TEMPLATE.format(listings="train_listings", month=MONTH_PATTERN)
CLEAN_TEST_LISTINGS = cleaned_listings_sql("test_listings", "test_listings")

CLEAN_TRAIN_LISTINGS = f"""
WITH kept AS MATERIALIZED {RETAINED_LISTINGS}
SELECT c.listing_id, c.building_id, money_room,
       trunc(money_room / nullif(room_area, 0))::BIGINT AS money_per_1m2, c.* EXCLUDE (listing_id, building_id)
FROM ({cleaned_listings_sql("kept", "kept")}) c JOIN kept USING (listing_id)
"""

UNIT_PRICE = f"SELECT listing_id, building_id, money_room, room_area, money_per_1m2 FROM ({CLEAN_TRAIN_LISTINGS})"

PRESENCE_FLAGS = """
SELECT listing_id,
       (reform_exterior_date IS NOT NULL)::INT AS reform_exterior_flg,
       (reform_common_area_date IS NOT NULL)::INT AS reform_common_area_flg,
       (reform_date IS NOT NULL)::INT AS reform_flg,
       (reform_wet_area_date IS NOT NULL)::INT AS reform_wet_area_flg,
       (reform_interior_date IS NOT NULL)::INT AS reform_interior_flg,
       (renovation_date IS NOT NULL)::INT AS renovation_flg
FROM train_listings
"""

CLEANING_AUDIT = f"""
WITH outcomes AS (
    SELECT s.addr1_1, column_name,
           CASE WHEN c.listing_id IS NULL THEN 'dropped' WHEN stored IS NULL THEN 'missing'
                WHEN cleaned IS NULL THEN 'erased' WHEN stored <> cleaned THEN 'repaired'
                ELSE 'unchanged' END AS outcome
    FROM train_listings s LEFT JOIN ({CLEAN_TRAIN_LISTINGS}) c ON s.listing_id = c.listing_id, LATERAL (VALUES
        ('money_room', s.money_room::DOUBLE, c.money_room::DOUBLE),
        ('money_kyoueki', s.money_kyoueki, c.money_kyoueki),
        ('floor_count', s.floor_count, c.floor_count),
        ('basement_floor_count', s.basement_floor_count, c.basement_floor_count),
        ('house_kanrinin', s.house_kanrinin, c.house_kanrinin),
        ('usable_status', s.usable_status, c.usable_status),
        ('free_rent_duration', s.free_rent_duration, c.free_rent_duration)) v(column_name, stored, cleaned)
)
SELECT addr1_1, column_name,
       count(*) FILTER (outcome = 'dropped') AS n_dropped, count(*) FILTER (outcome = 'missing') AS n_missing,
       count(*) FILTER (outcome = 'erased') AS n_erased, count(*) FILTER (outcome = 'repaired') AS n_repaired,
       count(*) FILTER (outcome = 'unchanged') AS n_unchanged
FROM outcomes GROUP BY ALL
"""

RENT_TYPO_CANDIDATES = f"""
SELECT listing_id, building_id, money_room, n_others, others_sum / n_others AS others_mean,
       if(money_room * n_others >= 5 * others_sum, 'high', 'low') AS direction
FROM (
    SELECT *, count(*) OVER building - 1 AS n_others, sum(money_room) OVER building - money_room AS others_sum
    FROM ({RENT_OUTLIER_CORRECTION}) WINDOW building AS (PARTITION BY building_id))
WHERE n_others >= 2 AND others_sum > 0
  AND (money_room * n_others >= 5 * others_sum OR 5 * money_room * n_others <= others_sum)
"""
