"""DuckDB reference queries for the baseline jobs."""

from rentloom.plans.cleaning_sql import CLEAN_TEST_LISTINGS
from rentloom.plans.features_sql import GROUP_MEAN_JOIN, LABELLED_LISTINGS

_GROUP_CONDITIONS = {
    "plan": "s.floor_plan_code IS NOT DISTINCT FROM r.floor_plan_code",
    "town": "s.addr1_1 IS NOT DISTINCT FROM r.addr1_1 AND s.addr1_2 IS NOT DISTINCT FROM r.addr1_2",
    "structure": "s.building_structure IS NOT DISTINCT FROM r.building_structure",
}

# Predictions for row r from the models trained with r.fold held out.
_MEAN = "sum(s.money_per_1m2)::DOUBLE / nullif(count(*), 0)"
_PREDICTIONS = ", ".join(
    f"""coalesce((SELECT {_MEAN} FROM labelled s WHERE s.fold <> r.fold AND {group_condition}),
                 (SELECT {_MEAN} FROM labelled s WHERE s.fold <> r.fold), 0) AS {method}_predictions"""
    for method, group_condition in _GROUP_CONDITIONS.items()
)

_OUT_OF_FOLD = f"WITH labelled AS MATERIALIZED ({LABELLED_LISTINGS}) SELECT r.*, {_PREDICTIONS} FROM labelled r"

_PREDICTIONS_BY_METHOD = f"""
SELECT *, unnest(['plan', 'town', 'structure']) AS method_name,
       unnest([plan_predictions, town_predictions, structure_predictions]) AS prediction
FROM ({_OUT_OF_FOLD})
"""

BASELINE_OOF_PREDICTIONS = f"SELECT listing_id, method_name, fold, money_per_1m2, prediction FROM ({_PREDICTIONS_BY_METHOD})"

OOF_ALIGN_JOIN = f"""
SELECT listing_id, fold, money_room, room_area, money_per_1m2,
       plan_predictions, town_predictions, structure_predictions,
       plan_predictions * room_area AS plan_pred_money_room, town_predictions * room_area AS town_pred_money_room,
       structure_predictions * room_area AS structure_pred_money_room
FROM ({_OUT_OF_FOLD})
"""

RMSE_SCORE = f"""
SELECT method_name, scope AS fold, count(*) AS n_listings,
       sqrt(avg((money_per_1m2 - prediction) ** 2)) AS rmse_per_m2,
       sqrt(avg((money_room - prediction * room_area) ** 2)) AS rmse_total
FROM (SELECT *, unnest([fold, -1]) AS scope FROM ({_PREDICTIONS_BY_METHOD})) GROUP BY method_name, scope
"""

WORST_PREDICTED_BUILDINGS = f"""
SELECT row_number() OVER (ORDER BY squared_error DESC, building_id)::INT AS error_rank, *,
       squared_error / nullif(sum(squared_error) OVER (), 0) AS error_share
FROM (SELECT building_id, count(*) AS n_listings, avg(miss) AS mean_error, sum(miss * miss) AS squared_error
      FROM (SELECT *, town_predictions * room_area - money_room AS miss FROM ({_OUT_OF_FOLD})) GROUP BY ALL)
QUALIFY error_rank <= 20
"""

WEIGHTED_ENSEMBLE = f"""
WITH labelled AS MATERIALIZED ({LABELLED_LISTINGS})
SELECT listing_id, sum(plan_predictions ORDER BY fold) / 5 AS plan_pred,
       sum(town_predictions ORDER BY fold) / 5 AS town_pred,
       sum(structure_predictions ORDER BY fold) / 5 AS structure_pred,
       0.3e0 * plan_pred + 0.5e0 * town_pred + 0.2e0 * structure_pred AS pred
FROM (SELECT listing_id, fold, {_PREDICTIONS} FROM (SELECT * FROM test_listings, range(5) f(fold)) r)
GROUP BY listing_id
"""

PRIOR_BLEND = f"""
SELECT listing_id, trunc(pred * room_area)::BIGINT AS pred_room_money,
       trunc(money_per_1m2_mean_building * room_area)::BIGINT AS room_money_from_building_mean1m2,
       pred_room_money::DOUBLE AS submit_pred,
       (pred_room_money + coalesce(room_money_from_building_mean1m2, pred_room_money)) / 2 AS submit_pred_even
FROM ({WEIGHTED_ENSEMBLE}) JOIN ({CLEAN_TEST_LISTINGS}) USING (listing_id)
JOIN ({GROUP_MEAN_JOIN}) USING (listing_id)
"""
