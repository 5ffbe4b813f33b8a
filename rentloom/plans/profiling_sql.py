"""DuckDB SQL equivalents of the exact (non-approximate) profiling jobs."""

_NULLS_TEMPLATE = """
SELECT column_name, n_rows, n_rows - n_values AS n_nulls
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {0}) ON COLUMNS(*) INTO NAME column_name VALUE n_values),
     (SELECT count(*) AS n_rows FROM {0})
"""

NULL_PROFILE = f"""
SELECT *, n_nulls / nullif(n_rows, 0) AS null_share
FROM (SELECT 'train' AS source_table, * FROM ({_NULLS_TEMPLATE.format("train_listings")})
      UNION ALL
      SELECT 'test', * FROM ({_NULLS_TEMPLATE.format("test_listings")}))
"""

_VERDICT_TEMPLATE = """CASE
    WHEN column_name IN ('listing_id', 'building_id') THEN 'identifier'
    WHEN column_name = 'money_room' THEN 'label'
    WHEN {} THEN 'too_many_nulls'
    WHEN type = 'VARCHAR' THEN 'text'
    WHEN column_name IN ('target_ym', 'lon', 'lat', 'addr1_1', 'addr1_2', 'house_area', 'flg_new',
                         'parking_money_tax', 'parking_kubun') THEN 'excluded'
    WHEN column_name = 'floor_plan_code' THEN 'encoded'
    ELSE 'feature' END"""

SELECT_FEATURES = f"""
SELECT column_name, (cid + 1)::INT AS column_no, n_nulls,
       {_VERDICT_TEMPLATE.format("n_nulls >= 300000")} AS verdict,
       {_VERDICT_TEMPLATE.format("2 * n_nulls >= n_rows")} AS verdict_half
FROM ({_NULLS_TEMPLATE.format("train_listings")}) JOIN pragma_table_info('train_listings') ON name = column_name
"""

DESCRIBE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n_values, count(*) - count(x) AS n_nulls, avg(x) AS mean_value,
           stddev_samp(x) AS stddev_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1_value,
           quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3_value, max(x) AS max_value
    FROM (SELECT if(isfinite({name}), {name}::DOUBLE, NULL) AS x FROM train_listings)
    """ for name in ("money_room", "money_kyoueki", "unit_area", "house_area"))
