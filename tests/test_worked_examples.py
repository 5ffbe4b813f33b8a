"""Check jobs against hand-calculated results on a small synthetic dataset."""

import math
from hashlib import md5

import pytest

from rentloom.plans import baselines, cleaning, features, geo, market
from tests.datasets import write_tables


def building_in(fold):
    return next(
        building_id
        for building_id in map("b{}".format, range(99))
        if int(md5(f"435:{building_id}".encode()).hexdigest()[:8], 16) % 5 == fold
    )


A, B, C = map(building_in, range(3))


def flat(listing_id, building_id, rent, floor_plan, prefecture, lon, **overrides):
    """Build a 10 m² listing at latitude 35. A thousandth of a degree of longitude is 111.3 Mercator metres."""
    location = {
        "building_id": building_id,
        "addr1_1": prefecture,
        "lon": lon,
        "lat": 35.0,
    }
    return {
        "listing_id": listing_id,
        "money_room": rent,
        "floor_plan_code": floor_plan,
        "unit_area": 10.0,
        **location,
        **overrides,
    }


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write a dataset with labels 1000 and 3000 in building A, 5000 in B and 8000 in C. Listing 5 is a rent outlier."""
    line = [[139.999, 35.0], [140.001, 35.0]]
    feature_template = (
        '{"properties": {"L01_006": %d}, "geometry": {"coordinates": [%s, 35]}}'
    )
    return write_tables(
        tmp_path_factory.mktemp("town"),
        train_listings=[
            flat(
                1,
                A,
                10_000,
                250,
                13,
                140.001,
                house_kanrinin=5,
                management_association_flg=2,
                bukken_type=3102,
                free_rent_duration=6.0,
            ),
            flat(
                2,
                A,
                30_001,
                -1,
                13,
                140.001,
                house_kanrinin=6,
                management_association_flg=3,
                usable_status=4,
                free_rent_duration=6.5,
            ),
            flat(3, B, 500_000, 250, 13, 140.02),
            flat(4, C, 80_000, None, 14, 141.0),
            flat(5, C, 3_500_000, None, 14, 141.0),
        ],
        test_listings=[
            flat(1, A, None, 250, 14, None),
            flat(2, "new", None, 999, None, None),
        ],
        rent_corrections=[{"building_id": B, "fix_kind": "divide_10"}],
        station_lines=[
            {
                "s12_001g": "g",
                "s12_001c": "01",
                "s12_001": None,
                "s12_053": 70,
                "coordinates": line,
            },
            {
                "s12_001g": "g",
                "s12_001c": "02",
                "s12_001": "West",
                "s12_053": 90,
                "coordinates": None,
            },
            {
                "s12_001g": "g",
                "s12_001c": None,
                "s12_001": "Central",
                "s12_053": 80,
                "coordinates": line,
            },
        ],
        land_national=[
            {"feature_no": 1, "feature": feature_template % (100, "140.001")},
            {"feature_no": 2, "feature": feature_template % (400, "140.02")},
        ],
    )


@pytest.fixture
def check(spark, town):
    def assert_job_output(job, expected, where="true", drop_columns=()):
        rows = sorted(
            map(tuple, job(spark, town).filter(where).drop(*drop_columns).collect())
        )
        assert rows == [pytest.approx(row) for row in sorted(expected)]

    return assert_job_output


def test_code_cleanup(check):
    check(
        cleaning.code_cleanup,
        [(1, 1, 5, None, 1, 6.0, 2, 50), (2, None, None, None, None, None, -1, 99)],
        "listing_id < 3",
    )


def test_cleaning_audit(check):
    expected = [
        (13, "house_kanrinin", 0, 1, 1, 0, 1),
        (13, "money_room", 0, 0, 0, 1, 2),
        (14, "house_kanrinin", 1, 1, 0, 0, 0),
        (14, "money_room", 1, 0, 0, 0, 1),
    ]
    check(
        cleaning.cleaning_audit,
        expected,
        "column_name IN ('house_kanrinin', 'money_room')",
    )


def test_fold_split_train_and_validation_stats(check):
    expected = [
        (0, "train", 2, 2, 6500, 3000 / math.sqrt(2)),
        (0, "valid", 2, 1, 2000, 2000 / math.sqrt(2)),
        (4, "train", 4, 3, 4250, math.sqrt(26_750_000 / 3)),
        (4, "valid", 0, 0, None, None),
    ]
    check(features.fold_split, expected, "fold IN (0, 4)")


def test_group_mean_join(check):
    check(features.group_mean_join, [(1, A, 20_000, 2000), (2, "new", None, None)])


def test_leave_one_out_mean_with_custom_target(spark, town):
    means_df = features.leave_one_out_mean(spark, town, "money_per_1m2").filter(
        f"building_id = '{A}'"
    )
    assert [
        row.money_per_1m2_mean_building_id for row in sorted(means_df.collect())
    ] == [2000, 3000, 1000]


def test_group_centroid_uses_non_null_name_with_lowest_station_code(check):
    check(geo.group_centroid, [("g", "West", 2, 140, 35, 90)])


def test_radius_join(check):
    check(
        geo.radius_join, [(A, 140.001, 35, "g", 111, 1), (B, 140.02, 35, "g", 2226, 1)]
    )


def test_hex_cell_rent_map(check):
    check(
        market.hex_cell_rent_map,
        [(7, 2, 1, 2000, 2000), (7, 1, 1, 5000, 5000), (7, 1, 1, 8000, 8000)],
        "resolution = 7",
        ["hex_cell"],
    )


def test_station_catchment_rents(check):
    check(
        market.station_catchment_rents,
        [
            ("g", 0, "West", 90, 2, 1, 2000, 2 / 3),
            ("g", 25, "West", 90, 1, 1, 5000, 5 / 3),
        ],
    )


def test_rent_land_price_relation(check):
    check(
        market.rent_land_price_relation,
        [(13, 3, 3, 200, 3000, math.sqrt(3) / 2), (14, 1, 0, None, None, None)],
    )


def test_baseline_predictions_are_out_of_fold(check):
    # Only floor plan 250 occurs in two folds. The other rows fall back to the global out-of-fold mean.
    expected = [
        (1, "plan", 0, 1000, 5000),
        (2, "plan", 0, 3000, 6500),
        (3, "plan", 1, 5000, 1000),
        (4, "plan", 2, 8000, 3000),
    ]
    check(baselines.baseline_oof_predictions, expected, "method_name = 'plan'")


def test_rmse_is_pooled_over_rows(check):
    # The "town" baseline predicts 5000, 5000, 2000 and 3000.
    pooled_rmse = math.sqrt((40_000**2 + 19_999**2 + 30_000**2 + 50_000**2) / 4)
    expected = [
        ("town", -1, 4, math.sqrt(13_500_000), pooled_rmse),
        ("town", 1, 1, 3000, 30_000),
    ]
    check(baselines.rmse_score, expected, "method_name = 'town' AND fold IN (-1, 1)")


def test_worst_predicted_buildings(check):
    squared_errors = {C: 50_000**2, A: 40_000**2 + 19_999**2, B: 30_000**2}
    ranked = [(1, C, 1, -50_000), (2, A, 2, 29_999.5), (3, B, 1, -30_000)]
    check(
        baselines.worst_predicted_buildings,
        [
            (
                *row,
                squared_errors[row[1]],
                squared_errors[row[1]] / sum(squared_errors.values()),
            )
            for row in ranked
        ],
    )


def test_ensemble_averages_fold_models_and_applies_weights(check):
    fallback = (6500 + 4000 + 3000 + 4250 + 4250) / 5
    plan_pred = (5000 + 1000 + 3 * 3000) / 5
    town_pred = (4 * 8000 + 3000) / 5
    check(
        baselines.weighted_ensemble,
        [
            (
                1,
                plan_pred,
                town_pred,
                fallback,
                0.3 * plan_pred + 0.5 * town_pred + 0.2 * fallback,
            ),
            (2, *[fallback] * 4),
        ],
    )
