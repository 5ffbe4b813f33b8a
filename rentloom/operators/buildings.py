"""Building-level target encoding: rent features derived from listings in the same building.

Features are computed from one aggregate row per building, so no task has to hold all of a building's listings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.joins import attach
from rentloom.settings import LABEL, RENT
from rentloom.storage.scratch import with_size_statistics

TOTAL_COLUMNS = ("n_rents", "rent_sum")


def mean_column_name(target: str) -> str:
    """Return the column name for the per-building mean of ``target``."""
    return f"{target}_mean_building_id"


BUILDING_MEAN = mean_column_name(RENT)


def rent_total_aggregates(target: str = RENT) -> list[Column]:
    """Return the aggregates for ``TOTAL_COLUMNS``. The sum is a double: exact up to 9e15 and safe from overflow."""
    return [
        F.count(target).alias("n_rents"),
        F.sum(F.col(target).cast("double")).alias("rent_sum"),
    ]


def compute_building_totals(rents_df: DataFrame, target: str = RENT) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` for each building."""
    return with_size_statistics(
        rents_df.filter("building_id IS NOT NULL")
        .groupBy("building_id")
        .agg(*rent_total_aggregates(target))
    )


def with_leave_one_out_mean(listings: DataFrame, target: str = RENT) -> DataFrame:
    """Replace the joined ``TOTAL_COLUMNS``, which include the current row, with the leave-one-out mean."""
    mean = F.expr(
        f"try_divide(rent_sum - coalesce({target}, 0), n_rents - int({target} IS NOT NULL))"
    )
    return listings.withColumn(mean_column_name(target), mean).drop(*TOTAL_COLUMNS)


def with_overall_mean(listings: DataFrame, target: str = RENT) -> DataFrame:
    """Replace the joined ``TOTAL_COLUMNS`` with the building mean, for listings not included in the totals."""
    return listings.withColumn(
        mean_column_name(target), F.try_divide("rent_sum", "n_rents")
    ).drop(*TOTAL_COLUMNS)


def with_building_means(
    train_df: DataFrame, test_df: DataFrame, target: str = RENT
) -> tuple[DataFrame, DataFrame]:
    """Add the per-building target mean: leave-one-out for training rows, the full training mean for test rows."""
    totals_df = compute_building_totals(train_df, target)
    key_sizes_df = totals_df.withColumnRenamed("n_rents", "n_rows")
    return (
        with_leave_one_out_mean(
            attach(train_df, totals_df, ["building_id"], key_sizes=key_sizes_df), target
        ),
        with_overall_mean(attach(test_df, totals_df, ["building_id"]), target),
    )


def with_price_level(listings: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Add the building's truncated mean rent and mean rent per square metre, computed from ``labelled_df``."""
    building_means_df = (
        labelled_df.filter("building_id IS NOT NULL")
        .groupBy("building_id")
        .agg(
            F.expr(f"sum(CAST({RENT} AS DECIMAL(19, 0))) div count({RENT})").alias(
                "money_room_mean_building"
            ),
            F.avg(LABEL).alias("money_per_1m2_mean_building"),
        )
    )
    return attach(listings, with_size_statistics(building_means_df), ["building_id"])
