"""Cleaning rules for listings. Invalid values are set to null; no rule defined here drops rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.months import month_start
from rentloom.functions.numeric import (
    truncating_divide,
    finite_or_null,
    floor_divide,
    truncate_to_long,
)
from rentloom.operators.joins import attach
from rentloom.operators.quantiles import exact_quantiles
from rentloom.operators.rents import apply_rent_fixes, compute_rent_fixes
from rentloom.settings import LABEL, RENT

CAPITAL_PREFECTURE = 13
APARTMENT_BUILDING_TYPE = 3101

# Maps each renovation flag to the date column that sets it when non-null. The related free-form columns follow.
RENOVATION_FLAGS = {
    "reform_exterior_flg": "reform_exterior_date",
    "reform_common_area_flg": "reform_common_area_date",
    "reform_flg": "reform_date",
    "reform_wet_area_flg": "reform_wet_area_date",
    "reform_interior_flg": "reform_interior_date",
    "renovation_flg": "renovation_date",
}
RENOVATION_DETAILS = (
    "reform_exterior",
    "reform_exterior_other",
    "reform_common_area",
    "reform_place",
    "reform_place_other",
    "reform_wet_area",
    "reform_wet_area_other",
    "reform_interior",
    "reform_interior_other",
    "reform_etc",
    "renovation_etc",
)

# Source columns required by the cleaning rules.
CLEANING_INPUTS = (
    "listing_id",
    "building_id",
    "money_room",
    "unit_area",
    "house_area",
    "floor_plan_code",
    "money_kyoueki",
    "floor_count",
    "basement_floor_count",
    "addr1_1",
    "unit_count",
    "management_association_flg",
    "house_kanrinin",
    "usable_status",
    "bukken_type",
    "free_rent_duration",
    "target_ym",
    "year_built",
)

AUDITED_COLUMNS = (
    "money_room",
    "money_kyoueki",
    "floor_count",
    "basement_floor_count",
    "house_kanrinin",
    "usable_status",
    "free_rent_duration",
)


def compute_floor_plan_medians(listings: DataFrame) -> DataFrame:
    """Compute the exact ``unit_area_median`` of each ``floor_plan_code`` with an area, including the null code."""
    return exact_quantiles(
        listings,
        ["floor_plan_code"],
        finite_or_null("unit_area"),
        {"unit_area_median": 0.5},
    )


def with_room_area(
    listings: DataFrame,
    medians_df: DataFrame | None = None,
    tenfold_above: float = 400,
    hundredfold_above: float = 1000,
) -> DataFrame:
    """Add ``room_area``, rounded to 0.1 square metres, and the ``unit_area_median`` used to select it.

    Uses whichever advertised area is closer to the floor plan's median, defaulting to ``unit_area``. Areas too
    large for a flat are treated as decimal point errors and rescaled. Medians are computed from the listings,
    unless precomputed ones are passed or the ``unit_area_median`` column already exists.
    """
    if "unit_area_median" not in listings.columns:
        listings = attach(
            listings,
            compute_floor_plan_medians(listings) if medians_df is None else medians_df,
            ["floor_plan_code"],
        )
    unit_area = finite_or_null("unit_area")
    house_area = finite_or_null("house_area")
    median = F.col("unit_area_median")
    closest_area = F.when(
        F.abs(house_area - median) < F.abs(unit_area - median), house_area
    ).otherwise(F.coalesce(unit_area, house_area))
    area = F.col("room_area")
    divisor = (
        F.when(area > hundredfold_above, 100)
        .when(area > tenfold_above, 10)
        .otherwise(1)
    )
    return listings.withColumn("room_area", closest_area).withColumn(
        "room_area", F.round(area / divisor * 10) / 10
    )


def with_unit_price(listings: DataFrame) -> DataFrame:
    """Add the label ``money_per_1m2``: rent divided by ``room_area``, truncated, or null if there is no area."""
    return listings.withColumn(LABEL, truncate_to_long(F.try_divide(RENT, "room_area")))


def rescale_fees(
    listings: DataFrame, tenfold_from: float = 1500, hundredfold_from: float = 10_000
) -> DataFrame:
    """Rescale common-area fees whose amount per square metre of ``room_area`` indicates a 10x or 100x error."""
    fee_per_m2 = F.try_divide("money_kyoueki", "room_area")
    divisor = (
        F.when(fee_per_m2 >= hundredfold_from, 100)
        .when(fee_per_m2 >= tenfold_from, 10)
        .otherwise(1)
    )
    return listings.withColumn(
        "money_kyoueki", truncating_divide(F.col("money_kyoueki"), divisor)
    )


def clean_floor_counts(listings: DataFrame) -> DataFrame:
    """Null out floor and basement counts that are 0 or implausibly high given the building's other attributes.

    Sixty or more floors are valid only in the capital, and more than twenty only with more units than floors.
    Two to four basements are valid only with more than ten floors; five or more are never valid.
    """
    has_valid_floors = F.expr(f"""
        floor_count != 0
        AND (floor_count < 60 OR addr1_1 = {CAPITAL_PREFECTURE})
        AND (floor_count <= 20 OR unit_count > floor_count)
    """)
    has_valid_basements = F.expr("""
        basement_floor_count != 0
        AND (basement_floor_count < 2 OR (basement_floor_count < 5 AND floor_count > 10))
    """)
    cleaned_df = listings.withColumn(
        "floor_count", F.when(has_valid_floors, F.col("floor_count"))
    )
    return cleaned_df.withColumn(
        "basement_floor_count",
        F.when(has_valid_basements, F.col("basement_floor_count")),
    )


def clean_codes(listings: DataFrame) -> DataFrame:
    """Null out invalid codes, map binary codes to 0/1 and split the floor plan code."""
    return listings.withColumns(
        {
            "management_association_flg": F.expr(
                "decode(management_association_flg, 1, 0L, 2, 1L)"
            ),
            "house_kanrinin": F.expr(
                "if(house_kanrinin BETWEEN 1 AND 5, house_kanrinin, NULL)"
            ),
            "usable_status": F.expr(
                "if(usable_status BETWEEN 1 AND 3, usable_status, NULL)"
            ),
            "bukken_type": F.try_subtract(
                "bukken_type", F.lit(APARTMENT_BUILDING_TYPE)
            ),
            "free_rent_duration": F.expr(
                "if(free_rent_duration <= 6, free_rent_duration, NULL)"
            ),
            "room_count_from_floor_plan_code": floor_divide(
                F.col("floor_plan_code"), 100
            ),
            "madori_from_floor_plan_code": F.pmod("floor_plan_code", F.lit(100)),
        }
    )


def with_building_age(
    listings: DataFrame, youngest: int = -1, oldest: int = 60
) -> DataFrame:
    """Parse the listing and completion months and add ``buildings_age`` in whole years, rounded down.

    ``target_ym`` becomes a date and ``year_built`` a year. Flats can be advertised shortly before
    completion, so an age of -1 is valid.
    """
    parsed_df = listings.withColumns(
        {name: month_start(F.col(name)) for name in ("target_ym", "year_built")}
    )
    age = F.expr(
        "year(target_ym) - year(year_built) - int(month(target_ym) < month(year_built))"
    )
    return parsed_df.withColumns(
        {
            "target_year": F.year("target_ym"),
            "target_month": F.month("target_ym"),
            "year_built": F.year("year_built"),
            "month_built": F.month("year_built"),
            "buildings_age": F.when(age.between(youngest, oldest), age),
        }
    )


def flag_renovations(listings: DataFrame) -> DataFrame:
    """Replace the seventeen sparse renovation columns with six 0/1 flags for whether a renovation date is set."""
    flags = {
        flag: F.expr(f"int({date_col} IS NOT NULL)")
        for flag, date_col in RENOVATION_FLAGS.items()
    }
    return listings.withColumns(flags).drop(
        *RENOVATION_FLAGS.values(), *RENOVATION_DETAILS
    )


def clean_listings(
    listings: DataFrame, medians_df: DataFrame | None = None
) -> DataFrame:
    """Apply all rules that do not depend on rent. Supports streaming input with a precomputed ``medians_df``."""
    return (
        with_room_area(listings, medians_df)
        .drop("unit_area_median")
        .transform(clean_floor_counts)
        .transform(clean_codes)
        .transform(rescale_fees)
        .transform(with_building_age)
    )


@dataclass(frozen=True)
class TrainingCleaner:
    """Rent fixes and floor plan medians, which must be fitted on the full training set before cleaning.

    Fitting reads only ``listing_id`` and four other columns. The other methods expect the same listings,
    with any additional columns.
    """

    fixes: DataFrame
    medians: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame, rules: DataFrame) -> "TrainingCleaner":
        """Compute the rent fixes, then the floor plan medians of the listings that remain after applying them."""
        projected_df = listings.select(
            "listing_id", "building_id", RENT, "floor_plan_code", "unit_area"
        )
        fixes_df = compute_rent_fixes(projected_df, rules)
        return cls(
            fixes_df,
            compute_floor_plan_medians(apply_rent_fixes(projected_df, fixes_df)),
        )

    def correct(self, listings: DataFrame) -> DataFrame:
        """Drop listings with an implausible rent and correct the remaining rents."""
        return apply_rent_fixes(listings, self.fixes).drop("raw_money_room")

    def label(self, listings: DataFrame) -> DataFrame:
        """Correct the rents and add ``room_area`` and the label, leaving all other columns unchanged."""
        return with_unit_price(
            with_room_area(self.correct(listings), self.medians)
        ).drop("unit_area_median")

    def clean(self, listings: DataFrame) -> DataFrame:
        """Correct the rents, apply every cleaning rule and add the label."""
        return with_unit_price(clean_listings(self.correct(listings), self.medians))


def label_listings(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Fit a ``TrainingCleaner`` and label the listings with it."""
    return TrainingCleaner.fit(listings, rules).label(listings)


def clean_training_listings(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Fit a ``TrainingCleaner`` and clean the listings with it."""
    return TrainingCleaner.fit(listings, rules).clean(listings)


def audit_cleaning(
    listings: DataFrame,
    rules: DataFrame,
    group_col: str = "addr1_1",
    columns: Sequence[str] = AUDITED_COLUMNS,
) -> DataFrame:
    """Count the dropped, missing, nulled, repaired and unchanged values per group and column.

    The original values are carried through cleaning as extra columns, which avoids a before/after join.
    """
    with_originals_df = listings.withColumns(
        {f"_stored_{name}": F.col(name) for name in columns}
    )
    column_stats_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            count(*) - count(_stored_{name}) AS n_missing,
            count(_stored_{name}) - count({name}) AS n_erased,
            count_if(_stored_{name} != {name}) AS n_repaired,
            count_if(_stored_{name} = {name}) AS n_unchanged)""" for name in columns)
    cleaned_counts_df = (
        clean_training_listings(with_originals_df, rules)
        .groupBy(group_col)
        .agg(F.expr(f"inline(array({column_stats_sql}))"))
    )
    raw_counts_df = (
        listings.groupBy(group_col)
        .count()
        .withColumn("column_name", F.explode(F.lit(list(columns))))
    )
    outcome_cols = ["n_missing", "n_erased", "n_repaired", "n_unchanged"]
    return (
        raw_counts_df.unionByName(cleaned_counts_df, allowMissingColumns=True)
        .fillna(0, ["count", *outcome_cols])
        .groupBy(group_col, "column_name")
        .agg(
            F.expr(f"sum(count - {' - '.join(outcome_cols)}) AS n_dropped"),
            *[F.sum(name).alias(name) for name in outcome_cols],
        )
    )
