"""Jobs that profile the listing columns to guide cleaning and feature selection."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rentloom.functions.numeric import finite_or_null
from rentloom.operators.profiling import describe, estimate_distinct_counts, count_nulls
from rentloom.operators.quantiles import approximate_quantiles
from rentloom.operators.selection import FeatureRules
from rentloom.plans.inputs import read_train
from rentloom.sources.tables import read_listings, union_source_tables

AMOUNT_COLUMNS = ("money_room", "money_kyoueki", "unit_area", "house_area")
CATEGORY_COLUMNS = (
    "building_id",
    "building_name",
    "full_address",
    "addr1_2",
    "floor_plan_code",
    "building_structure",
    "dwelling_unit_window_angle",
    "building_tag_id",
    "unit_tag_id",
    "statuses",
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each listing column of the training and test data."""
    profiles = {
        source: count_nulls(df) for source, df in read_listings(spark, data_dir).items()
    }
    return union_source_tables(**profiles).drop("column_no")


def select_features(
    spark: SparkSession, data_dir: str, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Report whether each listing column is selected as a feature and, if not, the reason.

    ``verdict_half`` uses a null threshold of 50% of the rows, so it stays meaningful as the table grows.
    """
    listings = read_train(spark, data_dir)
    return count_nulls(listings).select(
        "column_name",
        "column_no",
        "n_nulls",
        rules.verdict(listings.schema).alias("verdict"),
        replace(rules, null_share=0.5).verdict(listings.schema).alias("verdict_half"),
    )


def describe_summary(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of raw numeric columns."""
    return describe(read_train(spark, data_dir), columns)


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate area quartiles per floor plan in a single pass."""
    quartiles = {"q1_area": 0.25, "median_area": 0.5, "q3_area": 0.75}
    estimates = approximate_quantiles(
        read_train(spark, data_dir),
        ["floor_plan_code"],
        finite_or_null("unit_area"),
        quartiles,
    )
    return estimates.withColumnRenamed("n_values", "n_areas")


def approx_category_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Estimate the cardinality of each categorical column, to decide whether to use it directly or encode it."""
    return estimate_distinct_counts(read_train(spark, data_dir).select(*columns))
