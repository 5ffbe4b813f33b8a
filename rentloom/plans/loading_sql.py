"""DuckDB reference SQL for the loading jobs."""

IN_REGION = "lon BETWEEN 120 AND 155 AND lat BETWEEN 20 AND 50"

TAG_DICTIONARY_LOAD = """
SELECT tag_id, tag_name || tag_id AS tag_name_id, scope_note,
       CASE scope_note WHEN '棟に紐づくもの' THEN 'building_tag_id' WHEN '戸に紐づくもの' THEN 'unit_tag_id'
                       ELSE 'statuses' END AS source_column
FROM tag_master
"""

STATION_LAYER_LOAD = """
SELECT s12_001 AS station_name, s12_001c AS station_code, s12_001g AS station_group,
       s12_002 AS operate, s12_003 AS route_name,
       s12_034 AS dup2018, s12_035 AS data2018, s12_036 AS remarks2018, s12_037 AS count2018,
       s12_038 AS dup2019, s12_039 AS data2019, s12_040 AS remarks2019, s12_041 AS count2019,
       s12_042 AS dup2020, s12_043 AS data2020, s12_044 AS remarks2020, s12_045 AS count2020,
       s12_046 AS dup2021, s12_047 AS data2021, s12_048 AS remarks2021, s12_049 AS count2021,
       s12_050 AS dup2022, s12_051 AS data2022, s12_052 AS remarks2022, coalesce(s12_053, 0) AS count2022,
       coordinates
FROM station_lines
"""

LAND_SURVEY_LOAD = """
WITH features AS (
    SELECT 'national' AS survey, '$.properties.L01_006' AS price_path, * FROM land_national
    UNION ALL
    SELECT 'prefectural', '$.properties.L02_006', * FROM land_prefectural
), parts AS (
    SELECT survey, feature_no, TRY_CAST(feature AS JSON) AS doc, json_extract(doc, price_path) AS price,
           json_extract(doc, '$.geometry.coordinates[0]') AS x,
           json_extract(doc, '$.geometry.coordinates[1]') AS y,
           json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND json_type(y) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_point
    FROM features
)
SELECT row_number() OVER (ORDER BY survey, feature_no) AS land_id, survey, feature_no,
       CASE WHEN json_type(price) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(price AS BIGINT) END AS price,
       CASE WHEN is_point THEN TRY_CAST(x AS DOUBLE) END AS lon,
       CASE WHEN is_point THEN TRY_CAST(y AS DOUBLE) END AS lat
FROM parts
"""

MONTH_PATTERN = "'[1-9][0-9]{3}(0[1-9]|1[0-2])'"

LISTING_VALIDATION = f"""
WITH listings AS (
    SELECT 'train' AS source_table, * FROM train_listings
    UNION ALL BY NAME
    SELECT 'test' AS source_table, * FROM test_listings
), checks AS (
    SELECT source_table, listing_id, building_id,
           building_id IS NULL AS no_building,
           source_table = 'train' AND (money_room < 3500000) IS NOT TRUE AS no_rent,
           (isfinite(unit_area) AND unit_area > 0
               OR isfinite(house_area) AND house_area > 0) IS NOT TRUE AS no_area,
           ({IN_REGION}) IS NOT TRUE AS bad_location,
           regexp_full_match(target_ym::VARCHAR, {MONTH_PATTERN}) IS NOT TRUE AS bad_target_ym,
           regexp_full_match(year_built::VARCHAR, {MONTH_PATTERN}) IS FALSE AS bad_year_built
    FROM listings
)
SELECT source_table, listing_id, failed_check, building_id
FROM (UNPIVOT checks ON COLUMNS('^(no|bad)_') INTO NAME failed_check VALUE fails)
WHERE fails
"""
