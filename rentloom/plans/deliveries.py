"""Jobs that incrementally update the stored feature tables, one delivery (input batch) at a time.

The first run with an ``output_dir`` backfills the history; later runs read only their own delivery. Each table
tracks the deliveries already merged into it, so the jobs are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators import incremental
from rentloom.operators.incremental import Months
from rentloom.plans.inputs import (
    read_labelled,
    read_land_grid,
    read_station_grid,
    read_test,
    read_train,
)
from rentloom.session import run_concurrently
from rentloom.sources.tables import compute_tables_fingerprint
from rentloom.storage.keyed_table import KeyedTable
from rentloom.storage.outputs import Outputs

MAIN_BUILDING_FEATURES = (
    "station_group_1",
    "distance_from_station_1",
    "num_of_stations_available",
    "price_1",
    "distance_price_point_1",
)
# Source columns that determine a listing's label and hex cell.
_LABEL_INPUTS = (
    "listing_id",
    "target_ym",
    "building_id",
    "money_room",
    "unit_area",
    "house_area",
    "floor_plan_code",
    "lon",
    "lat",
)


def encoding_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[Months] = (Months(202201),),
) -> DataFrame:
    """Merge deliveries, each a range of months, into the target encoding table for the highest-resolution hex cells.

    An open-ended range extends to the latest month in the listings. The first run backfills earlier and undated
    listings as the history. A delivery that was already merged is skipped. Overlapping months are rejected, as are
    new or modified rows in months that were already merged. ``merge_result`` refers to the last delivery.
    """
    if not months or any(delivery.first is None for delivery in months):
        raise ValueError(
            "there must be at least one delivery, and each needs a first month"
        )
    table_dir = Outputs.of(spark, data_dir, output_dir).path(
        "incremental/cell_encodings"
    )
    table = KeyedTable(spark, table_dir, [incremental.ENCODED_CELL])
    listings_df = read_train(spark, data_dir).select(*_LABEL_INPUTS)
    labelled_df = read_labelled(spark, data_dir)
    latest_month = listings_df.agg(F.max("target_ym")).first()[0] or 0
    backfill_ranges = (
        []
        if table.exists()
        else [Months(None, min(delivery.first for delivery in months) - 1)]
    )
    for first_month, last_month in (*backfill_ranges, *months):
        month_range = Months(
            first_month,
            max(first_month, latest_month) if last_month is None else last_month,
        )
        delivery_name = incremental.build_delivery_name(table, listings_df, month_range)
        incremental.merge_labels(
            table, labelled_df.filter(month_range.holds()), delivery_name
        )
    return incremental.with_merge_result(table.read(), delivery_name)


def building_feature_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the buildings in the test listings into the stored table of station and land features.

    The training listings provide the history. Each version of the test listing files, identified by its
    fingerprint, is one delivery.
    """
    table_dir = Outputs.of(spark, data_dir, output_dir).path(
        "incremental/building_features"
    )
    table = KeyedTable(spark, table_dir, ["building_id"])
    delivery_name = compute_tables_fingerprint(spark, data_dir, ["test_listings"])
    station_grid, land_grid = run_concurrently(
        spark,
        [
            lambda: read_station_grid(spark, data_dir),
            lambda: read_land_grid(spark, data_dir),
        ],
    )
    incremental.upsert_buildings(
        table, read_train(spark, data_dir), station_grid, land_grid, "history"
    )
    incremental.upsert_buildings(
        table, read_test(spark, data_dir), station_grid, land_grid, delivery_name
    )
    merged_df = incremental.with_merge_result(
        table.read(), delivery_name, changed="replaced"
    )
    return merged_df.select("building_id", *MAIN_BUILDING_FEATURES, "merge_result")
