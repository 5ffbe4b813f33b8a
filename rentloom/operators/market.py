"""Rent statistics by location, aggregated from labelled listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.geometry import has_valid_location
from rentloom.functions.hexagons import RESOLUTIONS, cell_column, with_hex_cells
from rentloom.functions.moments import correlation
from rentloom.operators.quantiles import exact_quantiles
from rentloom.operators.stations import METRES_PER_MINUTE
from rentloom.settings import LABEL
from rentloom.storage.scratch import materialize


def aggregate_rents_by_cell(
    labelled: DataFrame, resolutions: Sequence[int] = RESOLUTIONS
) -> DataFrame:
    """Compute mean and exact median rent per square metre, and listing and building counts, for each hex cell."""
    located = labelled.filter(has_valid_location()).select(
        "building_id", LABEL, "lon", "lat"
    )
    cells = materialize(with_hex_cells(located, resolutions).drop("lon", "lat"))
    stack_args = ", ".join(f"{n}, {cell_column(n)}" for n in resolutions)
    unpivoted = cells.selectExpr(
        "building_id",
        LABEL,
        f"stack({len(resolutions)}, {stack_args}) AS (resolution, hex_cell)",
    )
    keys = ["resolution", "hex_cell"]
    cell_stats = unpivoted.groupBy(*keys).agg(
        F.count("*").alias("n_listings"),
        F.count_distinct("building_id").alias("n_buildings"),
        F.avg(LABEL).alias("mean_per_m2"),
    )
    return cell_stats.join(
        exact_quantiles(unpivoted, keys, F.col(LABEL), {"median_per_m2": 0.5}), keys
    )


def aggregate_rents_by_walk_time(
    labelled: DataFrame, band_minutes: int = 5
) -> DataFrame:
    """Aggregate rent per square metre by nearest station and walking time band. Requires the station features."""
    bands = (
        labelled.filter("station_group_1 IS NOT NULL")
        .groupBy(
            F.col("station_group_1").alias("station_group"),
            F.expr(
                f"int(distance_from_station_1 div {METRES_PER_MINUTE * band_minutes} * {band_minutes})"
            ).alias("walk_band"),
            F.col("station_name_1").alias("station_name"),
            F.col("sg1_count2022").alias("count2022"),
        )
        .agg(
            F.count("*").alias("n_listings"),
            F.count_distinct("building_id").alias("n_buildings"),
            F.sum(F.col(LABEL).cast("double")).alias("label_sum"),
        )
    )
    station_window = Window.partitionBy("station_group")
    band_mean = F.col("label_sum") / F.col("n_listings")
    station_mean = F.sum("label_sum").over(station_window) / F.sum("n_listings").over(
        station_window
    )
    ratios = bands.withColumns(
        {
            "mean_per_m2": band_mean,
            "ratio_to_station": F.try_divide(band_mean, station_mean),
        }
    )
    return ratios.drop("label_sum")


def correlate_rents_with_land_prices(
    labelled: DataFrame, group_col: str = "addr1_1"
) -> DataFrame:
    """Compute each group's coverage of the nearest land price and its correlation with rent per square metre."""
    price = F.col("price_1").cast("double")
    rent = F.when(price.isNotNull(), F.col(LABEL).cast("double"))
    return labelled.groupBy(group_col).agg(
        F.count("*").alias("n_listings"),
        F.count(price).alias("n_with_price"),
        F.avg(price).alias("mean_land_price"),
        F.avg(rent).alias("mean_per_m2"),
        correlation(price, rent).alias("correlation"),
    )
