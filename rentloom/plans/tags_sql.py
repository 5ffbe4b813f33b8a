"""DuckDB SQL equivalents of the tag jobs, using a cross join of listings and tags."""

from rentloom.plans.loading_sql import TAG_DICTIONARY_LOAD

FLAGS_TEMPLATE = f"""
SELECT listing_id, tag_id, coalesce(contains(
           CASE source_column WHEN 'building_tag_id' THEN building_tag_id WHEN 'unit_tag_id' THEN unit_tag_id
                              ELSE statuses END, tag_id), false)::INT AS flag
FROM {{}}, ({TAG_DICTIONARY_LOAD})
"""

TAG_MULTI_HOT = f"""
SELECT listing_id, coalesce(string_agg(flag, '' ORDER BY tag_id), '') AS tag_flags,
       coalesce(sum(flag), 0)::INT AS n_tags
FROM train_listings LEFT JOIN ({FLAGS_TEMPLATE.format("train_listings")}) USING (listing_id)
GROUP BY listing_id
"""

DROP_ZERO_TAGS = f"""
SELECT tag_id, tag_name_id, coalesce(train.n, 0)::BIGINT AS n_train, coalesce(test.n, 0)::BIGINT AS n_test,
       n_train > 0 AS kept
FROM ({TAG_DICTIONARY_LOAD})
LEFT JOIN (SELECT tag_id, sum(flag) AS n FROM ({FLAGS_TEMPLATE.format("train_listings")}) GROUP BY ALL) train
    USING (tag_id)
LEFT JOIN (SELECT tag_id, sum(flag) AS n FROM ({FLAGS_TEMPLATE.format("test_listings")}) GROUP BY ALL) test
    USING (tag_id)
"""
