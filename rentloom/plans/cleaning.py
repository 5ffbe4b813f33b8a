"""Listing cleaning jobs: the full pipelines and the individual cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.operators import cleaning
from rentloom.operators.rents import correct_rents, find_typo_candidates
from rentloom.operators.wide import transform_wide
from rentloom.plans.inputs import read_test, read_train, read_train_and_rules
from rentloom.settings import LABEL, RENT
from rentloom.storage.outputs import Outputs

FLOOR_COLUMNS = ("floor_count", "basement_floor_count")
CODE_COLUMNS = (
    "management_association_flg",
    "house_kanrinin",
    "usable_status",
    "bukken_type",
    "free_rent_duration",
)
PLAN_COLUMNS = ("room_count_from_floor_plan_code", "madori_from_floor_plan_code")
AGE_COLUMNS = (
    "target_ym",
    "target_year",
    "target_month",
    "year_built",
    "month_built",
    "buildings_age",
)
CLEANED_COLUMNS = (
    "room_area",
    "money_kyoueki",
    *FLOOR_COLUMNS,
    *CODE_COLUMNS,
    *PLAN_COLUMNS,
    *AGE_COLUMNS,
)


def clean_train_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct, clean and label the training listings.

    Writes the full table to ``clean/train`` and returns the columns affected by cleaning.
    """
    listings, rules = read_train_and_rules(spark, data_dir)
    cleaned_df = transform_wide(
        listings,
        cleaning.CLEANING_INPUTS,
        cleaning.TrainingCleaner.fit(listings, rules).clean,
    )
    written_df = Outputs.of(spark, data_dir, output_dir).write(
        "clean/train", cleaned_df
    )
    return written_df.select("listing_id", "building_id", RENT, LABEL, *CLEANED_COLUMNS)


def clean_test_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the test listings using their own floor plan medians, without dropping any rows.

    Writes the full table to ``clean/test`` and returns the columns affected by cleaning.
    """
    listings = read_test(spark, data_dir)
    medians = cleaning.compute_floor_plan_medians(listings)
    cleaned_df = transform_wide(
        listings,
        cleaning.CLEANING_INPUTS,
        lambda df: cleaning.clean_listings(df, medians),
    )
    written_df = Outputs.of(spark, data_dir, output_dir).write("clean/test", cleaned_df)
    return written_df.select("listing_id", "building_id", *CLEANED_COLUMNS)


def rent_outlier_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop implausible training rents and fix known typos, returning both the raw and the corrected rent."""
    corrected_df = correct_rents(*read_train_and_rules(spark, data_dir))
    return corrected_df.select("listing_id", "building_id", "raw_money_room", RENT)


def rent_typo_candidates(
    spark: SparkSession, data_dir: str, factor: float = 5
) -> DataFrame:
    """List corrected rents that are still outliers within their building and may need a new rule."""
    return find_typo_candidates(
        correct_rents(*read_train_and_rules(spark, data_dir)), factor
    )


def reconcile_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two advertised floor areas into one value using the floor plan's median area."""
    return cleaning.with_room_area(read_train(spark, data_dir)).select(
        "listing_id", "unit_area_median", "room_area"
    )


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training label, rent per m², from corrected rents and reconciled areas."""
    labelled_df = cleaning.label_listings(*read_train_and_rules(spark, data_dir))
    return labelled_df.select("listing_id", "building_id", RENT, "room_area", LABEL)


def floor_count_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out floor and basement counts that are implausible for the building's location and size."""
    return cleaning.clean_floor_counts(read_train(spark, data_dir)).select(
        "listing_id", *FLOOR_COLUMNS
    )


def code_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out invalid codes, encode binary codes as 0/1 and split the floor plan code."""
    return cleaning.clean_codes(read_train(spark, data_dir)).select(
        "listing_id", *CODE_COLUMNS, *PLAN_COLUMNS
    )


def fee_ratio_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale common-area fees that are 10 or 100 times too high for the unit's floor area."""
    rescaled_df = cleaning.rescale_fees(
        cleaning.with_room_area(read_train(spark, data_dir))
    )
    return rescaled_df.select("listing_id", "room_area", "money_kyoueki")


def building_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listing and construction months and derive the building's age."""
    return cleaning.with_building_age(read_train(spark, data_dir)).select(
        "listing_id", *AGE_COLUMNS
    )


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the six renovation types are recorded for each listing."""
    return cleaning.flag_renovations(read_train(spark, data_dir)).select(
        "listing_id", *cleaning.RENOVATION_FLAGS
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaning outcomes per prefecture and column, to detect problems in the source data or the rules."""
    return cleaning.audit_cleaning(*read_train_and_rules(spark, data_dir))
