"""Data quality checks for listing values that the feature job cannot use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.geometry import has_valid_location
from rentloom.functions.months import is_valid_month
from rentloom.functions.numeric import finite_or_null
from rentloom.operators.rents import MAX_RENT
from rentloom.settings import RENT


def _build_checks(has_rent: bool) -> dict[str, Column]:
    """Map each failure name to the condition a valid listing must satisfy. A null result counts as a failure."""
    return {
        "no_building": F.col("building_id").isNotNull(),
        **({"no_rent": F.col(RENT) < MAX_RENT} if has_rent else {}),
        "no_area": (finite_or_null("unit_area") > 0)
        | (finite_or_null("house_area") > 0),
        "bad_location": has_valid_location(),
        "bad_target_ym": is_valid_month(F.col("target_ym")),
        "bad_year_built": F.col("year_built").isNull()
        | is_valid_month(F.col("year_built")),
    }


def with_failed_checks(listings: DataFrame) -> DataFrame:
    """Add ``failed_checks``, an array of the names of the checks a listing fails; empty for a valid listing."""
    failures = [
        F.when(is_valid, None).otherwise(name)
        for name, is_valid in _build_checks(RENT in listings.columns).items()
    ]
    return listings.withColumn("failed_checks", F.array_compact(F.array(*failures)))
