"""Running rent statistics. No watermark is set, because listings arrive up to a year late and all must be counted.

The state is one small row per group, and rows are partially aggregated before the shuffle, so a large group
costs no more than a small one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.months import is_valid_month
from rentloom.operators.buildings import BUILDING_MEAN
from rentloom.operators.rents import MAX_RENT, correct_rents
from rentloom.settings import RENT
from rentloom.streaming import sinks

MONTH_KEYS = ("target_ym", "addr1_1")


def track_building_means(
    stream_df: DataFrame, rules_df: DataFrame, folder: str
) -> DataFrame:
    """Maintain the count, sum and mean of corrected rents per building in a stored table."""

    def aggregate_by_building(listings_df: DataFrame) -> DataFrame:
        grouped = correct_rents(listings_df, rules_df).groupBy("building_id")
        return grouped.agg(
            F.count("*").alias("n_listings"), F.sum(RENT).alias("money_room_sum")
        )

    derived_columns = {BUILDING_MEAN: F.expr("money_room_sum / n_listings")}
    return sinks.accumulate_batch_totals(
        stream_df.select("listing_id", "building_id", RENT),
        aggregate_by_building,
        ["building_id"],
        derived_columns,
        folder,
    )


def track_monthly_rents(stream_df: DataFrame, folder: str) -> DataFrame:
    """Maintain listing counts and rent statistics per valid listing month and prefecture in a stored table.

    The statistics use uncorrected rents and exclude those at or above ``MAX_RENT``.
    """
    valid_rent = F.when(F.col(RENT) < MAX_RENT, F.col(RENT))
    monthly_stats_df = (
        stream_df.filter(is_valid_month(F.col("target_ym")))
        .groupBy(*MONTH_KEYS)
        .agg(
            F.count("*").alias("n_listings"),
            F.count(valid_rent).alias("n_priced"),
            F.avg(valid_rent).alias("mean_rent"),
            F.min(valid_rent).alias("min_rent"),
            F.max(valid_rent).alias("max_rent"),
        )
    )
    return sinks.upsert_totals(monthly_stats_df, MONTH_KEYS, folder)
