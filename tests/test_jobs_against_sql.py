"""Check that each job expressible in SQL returns the same rows as its reference query in DuckDB."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from rentloom.plans import (
    baselines,
    baselines_sql,
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    geo,
    geo_sql,
    loading,
    loading_sql,
    market,
    market_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
    tags,
    tags_sql,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

SQL_BY_JOB = {
    loading.tag_dictionary_load: loading_sql.TAG_DICTIONARY_LOAD,
    loading.station_layer_load: loading_sql.STATION_LAYER_LOAD,
    loading.land_survey_load: loading_sql.LAND_SURVEY_LOAD,
    loading.listing_validation: loading_sql.LISTING_VALIDATION,
    cleaning.clean_train_listings: cleaning_sql.CLEAN_TRAIN_LISTINGS,
    cleaning.clean_test_listings: cleaning_sql.CLEAN_TEST_LISTINGS,
    cleaning.rent_outlier_correction: cleaning_sql.RENT_OUTLIER_CORRECTION,
    cleaning.reconcile_area: cleaning_sql.RECONCILE_AREA,
    cleaning.unit_price: cleaning_sql.UNIT_PRICE,
    cleaning.floor_count_rules: cleaning_sql.FLOOR_COUNT_RULES,
    cleaning.code_cleanup: cleaning_sql.CODE_CLEANUP,
    cleaning.fee_ratio_rescale: cleaning_sql.FEE_RATIO_RESCALE,
    cleaning.building_age: cleaning_sql.BUILDING_AGE,
    cleaning.presence_flags: cleaning_sql.PRESENCE_FLAGS,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_AUDIT,
    cleaning.rent_typo_candidates: cleaning_sql.RENT_TYPO_CANDIDATES,
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.select_features: profiling_sql.SELECT_FEATURES,
    profiling.describe_summary: profiling_sql.DESCRIBE_SUMMARY,
    tags.tag_multi_hot: tags_sql.TAG_MULTI_HOT,
    tags.drop_zero_tags: tags_sql.DROP_ZERO_TAGS,
    geo.project_coordinates: geo_sql.PROJECT_COORDINATES,
    geo.group_centroid: geo_sql.GROUP_CENTROID,
    geo.radius_join: geo_sql.RADIUS_JOIN,
    geo.nearest_stations: geo_sql.NEAREST_STATIONS,
    geo.nearest_stations_great_circle: geo_sql.NEAREST_STATIONS_GREAT_CIRCLE,
    geo.station_access_score: geo_sql.STATION_ACCESS_SCORE,
    geo.nearest_land_prices: geo_sql.NEAREST_LAND_PRICES,
    geo.hex_cell_index: geo_sql.HEX_CELL_INDEX,
    features.leave_one_out_mean: features_sql.LEAVE_ONE_OUT_MEAN,
    features.group_mean_join: features_sql.GROUP_MEAN_JOIN,
    features.group_kfold: features_sql.GROUP_KFOLD,
    features.fold_split: features_sql.FOLD_SPLIT,
    features.target_encode_train: features_sql.TARGET_ENCODE_TRAIN,
    features.target_encode_last_fold: features_sql.TARGET_ENCODE_LAST_FOLD,
    features.target_encode_apply: features_sql.TARGET_ENCODE_APPLY,
    features.train_feature_table: features_sql.TRAIN_FEATURE_TABLE,
    features.test_feature_table: features_sql.TEST_FEATURE_TABLE,
    deliveries.encoding_table_merge: deliveries_sql.ENCODING_TABLE_MERGE,
    deliveries.building_feature_upsert: deliveries_sql.BUILDING_FEATURE_UPSERT,
    market.hex_cell_rent_map: market_sql.HEX_CELL_RENT_MAP,
    market.station_catchment_rents: market_sql.STATION_CATCHMENT_RENTS,
    market.rent_land_price_relation: market_sql.RENT_LAND_PRICE_RELATION,
    baselines.baseline_oof_predictions: baselines_sql.BASELINE_OOF_PREDICTIONS,
    baselines.oof_align_join: baselines_sql.OOF_ALIGN_JOIN,
    baselines.rmse_score: baselines_sql.RMSE_SCORE,
    baselines.worst_predicted_buildings: baselines_sql.WORST_PREDICTED_BUILDINGS,
    baselines.weighted_ensemble: baselines_sql.WEIGHTED_ENSEMBLE,
    baselines.prior_blend: baselines_sql.PRIOR_BLEND,
    streams.stream_clean_listings: streams_sql.STREAM_CLEAN_LISTINGS,
    streams.stream_station_features: streams_sql.STREAM_STATION_FEATURES,
    streams.stream_building_means: streams_sql.STREAM_BUILDING_MEANS,
    streams.stream_monthly_rents: streams_sql.STREAM_MONTHLY_RENTS,
}


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Return a future for each selected job. Jobs run concurrently because small ones mostly wait on the scheduler."""
    tests = [
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in jobs
        }


@parametrize_jobs(*SQL_BY_JOB)
def test_job_matches_its_sql(results, job, data_dir):
    assert_same_rows(results[job].result(), run_sql(SQL_BY_JOB[job], data_dir))


@parametrize_jobs(
    baselines.prior_blend,
    features.train_feature_table,
    geo.radius_join,
    market.hex_cell_rent_map,
    streams.stream_building_means,
    streams.stream_clean_listings,
)
def test_job_matches_its_sql_with_broadcast_disabled(
    spark, job, awkward_dir, as_on_cluster, tmp_path
):
    # Copy the data so that streaming jobs start without an existing checkpoint.
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "data"))
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@parametrize_jobs(
    baselines.worst_predicted_buildings,
    features.fold_split,
    features.train_feature_table,
    geo.radius_join,
    profiling.describe_summary,
    profiling.null_profile,
)
def test_job_matches_its_sql_on_empty_tables(spark, job, empty_dir):
    assert_matches_sql(job(spark, empty_dir), SQL_BY_JOB[job], empty_dir)
