"""Tests for physical plan properties that matter on a large cluster but not on small test data."""

import re

import pytest
from rentloom.functions.hexagons import with_hex_cells
from rentloom.operators.cleaning import compute_floor_plan_medians
from rentloom.operators.neighbours import get_building_locations, select_k_nearest
from rentloom.plans import cleaning, features
from rentloom.plans.inputs import read_station_grid, read_train


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_unit_price_prunes_columns_and_pushes_down_rent_filter(spark, sample_dir, plan):
    plan_text = plan(cleaning.unit_price(spark, sample_dir))
    (columns,) = re.findall(r"ReadSchema: struct<(listing_id.*)>", plan_text)
    assert len(columns.split(",")) == 6
    assert "LessThan(money_room,3500000)" in plan_text


def test_radius_search_uses_equi_join_and_partial_top_k_before_shuffle(
    spark, sample_dir, either_path, plan
):
    pairs_df = read_station_grid(spark, sample_dir).pairs(
        get_building_locations(read_train(spark, sample_dir)), "building_id"
    )
    plan_text = plan(select_k_nearest(pairs_df, "building_id", "station_group"))
    assert "NestedLoop" not in plan_text and "Cartesian" not in plan_text
    assert re.search(r"partial_collect_top_k\(.*, 3, true", plan_text)
    assert len(re.findall(r"Left keys .*coalesce\(_cell_x", plan_text)) == 1
    assert not re.search(
        r"Condition : .*ATANH", plan_text
    ), "the projection was pushed into a filter"


def test_building_means_avoid_window_functions(spark, sample_dir, as_on_cluster, plan):
    assert "Window" not in plan(features.leave_one_out_mean(spark, sample_dir))


def test_medians_on_large_input_avoid_percentile_aggregate(
    spark, sample_dir, as_on_cluster, plan
):
    assert "percentile" not in plan(
        compute_floor_plan_medians(read_train(spark, sample_dir))
    )


def test_hex_cells_avoid_shuffles_and_python_udfs(spark, sample_dir, plan):
    plan_text = plan(with_hex_cells(read_train(spark, sample_dir)))
    assert "Exchange" not in plan_text and "Python" not in plan_text
