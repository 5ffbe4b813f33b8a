from datetime import date

import pytest

from rentloom.operators import cleaning
from rentloom.operators.rents import correct_rents, find_typo_candidates
from rentloom.plans.cleaning import CLEANED_COLUMNS, clean_test_listings
from rentloom.plans.loading import listing_validation
from rentloom.sources.tables import read_listings, read_table
from tests.comparison import assert_same_rows
from tests.datasets import INF, NAN, make_listings, table, values


def rules(spark, *rows):
    columns = ("building_id", "fix_kind", "rent_equals", "rent_above")
    return table(spark, "rent_corrections", [dict(zip(columns, row)) for row in rows])


def test_drops_rows_at_rent_cap_or_with_null_rent_or_building_id(spark):
    df = make_listings(
        spark,
        building_id=["a", "a", "a", None],
        money_room=[3_499_999, 3_500_000, None, 50_000],
    )
    assert values(correct_rents(df, rules(spark)), "money_room") == [3_499_999]


def test_correction_types_are_applied_once_in_sequence(spark, either_path):
    df = make_listings(
        spark,
        building_id=["a"] * 4 + ["A"],
        money_room=[400_000, 650_005, 1_610_000, 777, 650_005],
    )
    corrections_df = rules(
        spark,
        ("a", "divide_10", None, 400_000),
        ("a", "divide_10", None, 500_000),
        ("a", "minus_100000", 161_000, None),
        ("a", "times_10", 61_000, None),
        ("a", "times_10", 65_000, 65_000),
        ("a", "drop", 777, None),
    )
    assert values(correct_rents(df, corrections_df), "money_room") == [
        400_000,
        65_000,
        610_000,
        650_005,
    ]


def test_typo_candidate_thresholds_are_inclusive(spark):
    rents = [35, 6, 8, 34, 6, 8, 2, 10, 10]
    candidates_df = find_typo_candidates(
        make_listings(spark, building_id=list("aaabbbccc"), money_room=rents)
    )
    assert {(row.money_room, row.direction) for row in candidates_df.collect()} == {
        (35, "high"),
        (2, "low"),
    }


def test_room_area_uses_value_closest_to_median_and_fixes_scale_errors(spark):
    cases = {
        (20.0, 30.0): 20.0,
        (250.0, 26.0): 26.0,
        (None, 30.0): 30.0,
        (NAN, INF): None,
        (400.0, None): 400.0,
        (401.0, None): 40.1,
        (1000.0, None): 100.0,
        (1001.0, None): 10.0,
        (-20.25, None): -20.3,
    }
    unit_areas, house_areas = zip(*cases)
    medians_df = spark.createDataFrame(
        [(None, 25.0)], "floor_plan_code bigint, unit_area_median double"
    )
    areas_df = cleaning.with_room_area(
        make_listings(spark, unit_area=unit_areas, house_area=house_areas), medians_df
    )
    assert values(areas_df, "room_area") == list(cases.values())


def test_fees_are_rescaled_once(spark):
    df = make_listings(
        spark,
        money_kyoueki=[29_999, 30_000, 200_000, 200_000],
        unit_area=[20.0, 20.0, 20.0, 0.0],
    )
    rescaled_df = cleaning.rescale_fees(df.withColumnRenamed("unit_area", "room_area"))
    assert values(rescaled_df, "money_kyoueki") == [29_999, 3_000, 2_000, 200_000]


def test_implausible_floor_counts_are_set_to_null(spark):
    df = make_listings(
        spark,
        floor_count=[60, 60, 25, 20, 0, 10],
        addr1_1=[14, 13, 13, 13, 13, 13],
        unit_count=[500, 500, None, None, 5, 50],
        basement_floor_count=[2, 5, 2, 2, 1, 2],
    )
    cleaned_df = cleaning.clean_floor_counts(df)
    assert values(cleaned_df, "floor_count") == [None, 60, None, 20, None, 10]
    assert values(cleaned_df, "basement_floor_count") == [None, None, None, 2, 1, None]


def test_building_age_is_floored_and_null_when_out_of_range(spark):
    df = make_listings(
        spark,
        target_ym=[202001] * 5,
        year_built=[202002, 202102, 195902, 195901, 200013],
    )
    ages_df = cleaning.with_building_age(df)
    assert values(ages_df, "buildings_age") == [-1, None, 60, None, None]
    assert set(values(ages_df, "target_ym")) == {date(2020, 1, 1)}


def test_renovation_columns_are_replaced_by_flags(spark):
    df = make_listings(spark, reform_date=["", None])
    flagged_df = cleaning.flag_renovations(df)
    assert values(flagged_df, "reform_flg") == [1, 0]
    assert len(flagged_df.columns) == len(df.columns) - 17 + 6


@pytest.mark.parametrize("extreme", [-(2**63), 2**63 - 1])
def test_cleaning_handles_extreme_bigint_values(spark, extreme):
    bigint_columns = "target_ym year_built floor_plan_code bukken_type money_kyoueki floor_count".split()
    df = make_listings(
        spark,
        building_id=["a"],
        money_room=[-(2**63)],
        unit_area=[0.1],
        **dict.fromkeys(bigint_columns, [extreme]),
    )
    assert values(
        cleaning.clean_training_listings(df, rules(spark)), "money_per_1m2"
    ) == [None]


def test_output_table_preserves_passthrough_columns(spark, awkward_dir, tmp_path):
    clean_test_listings(spark, awkward_dir, str(tmp_path))
    output_df = spark.read.parquet(f"{tmp_path}/clean/test").drop(*CLEANED_COLUMNS)
    raw_df = read_table(spark, awkward_dir, "test_listings").drop(*CLEANED_COLUMNS)
    assert_same_rows(output_df.toArrow(), raw_df.toArrow())


def test_union_of_valid_and_quarantined_listings_equals_input(
    spark, awkward_dir, tmp_path
):
    listing_validation(spark, awkward_dir, str(tmp_path))
    for source, raw_df in read_listings(spark, awkward_dir).items():
        valid_df, quarantined_df = (
            spark.read.parquet(f"{tmp_path}/validation/{source}_{suffix}")
            for suffix in ("sound", "quarantine")
        )
        assert (
            quarantined_df.filter("size(failed_checks) = 0").isEmpty()
            and not valid_df.isEmpty()
        )
        assert_same_rows(
            valid_df.union(quarantined_df.drop("failed_checks")).toArrow(),
            raw_df.toArrow(),
        )
