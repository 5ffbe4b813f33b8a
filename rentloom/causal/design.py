"""Build a study table from the training features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.sql import column
from rentloom.operators.cleaning import RENOVATION_FLAGS, flag_renovations
from rentloom.operators.tags import Tag
from rentloom.settings import LABEL, RENT

# Per-building means and target encodings are excluded: they are derived from the outcome, so
# adjusting for them would mask part of the treatment effect.
NUMERIC_COVARIATES = (
    "room_area",
    "room_count_from_floor_plan_code",
    "buildings_age",
    "room_floor",
    "floor_count",
    "bukken_type",
    "money_kyoueki",
    "distance_from_station_1",
    "num_of_stations_available",
    "station_num_weight",
    "price_1",
)


def has_term(term_id: str) -> Column:
    """Return whether a listing's rental terms contain ``term_id`` as a substring."""
    return F.col("term_tag_id").contains(term_id).eqNullSafe(True)


def build_study_table(
    features_df: DataFrame, tags: Sequence[Tag], treatments: Mapping[str, Column]
) -> DataFrame:
    """Build an all-numeric, null-free table with one row per labeled listing that has no recorded renovation.

    Renovated listings are excluded because their age no longer reflects their condition. Any ``tags``
    present in the feature table are appended as the last covariates. Missing numeric covariates are
    mean-imputed and flagged in ``<covariate>_missing``, so no listing is dropped for a missing value.
    """
    unrenovated_sql = " AND ".join(f"{flag} = 0" for flag in RENOVATION_FLAGS)
    listings_df = flag_renovations(features_df).filter(
        f"{unrenovated_sql} AND {LABEL} IS NOT NULL"
    )
    means = listings_df.agg(*map(F.avg, NUMERIC_COVARIATES)).first()
    available_cols = set(features_df.columns)
    return listings_df.select(
        "listing_id",
        LABEL,
        RENT,
        *[
            is_treated.cast("long").alias(name)
            for name, is_treated in treatments.items()
        ],
        *[
            F.coalesce(name, F.lit(mean or 0.0)).alias(name)
            for name, mean in zip(NUMERIC_COVARIATES, means)
        ],
        *[
            F.expr(f"int({name} IS NULL) AS {name}_missing")
            for name in NUMERIC_COVARIATES
        ],
        "n_tags",
        *[column(tag.tag_name_id) for tag in tags if tag.tag_name_id in available_cols],
    )
