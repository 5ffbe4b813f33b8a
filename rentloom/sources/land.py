"""Readers for the land price surveys, which are stored as one GeoJSON feature per row."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators.ordering import with_global_row_number
from rentloom.sources.tables import read_table
from rentloom.storage.scratch import materialize

# The GeoJSON property that holds the price per m² in each land survey.
PRICE_PROPERTIES = {"national": "L01_006", "prefectural": "L02_006"}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_json_number(value: Column) -> Column:
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def parse_land_features(features: DataFrame, price_property: str) -> DataFrame:
    """Parse the JSON column ``feature`` into ``price``, ``lon`` and ``lat``, preserving all rows.

    The price must be an unquoted integer, and a point requires both coordinates. If the text is not exactly
    one complete JSON object, all three columns are null.
    """
    schema = f"properties struct<{price_property}: bigint>, geometry struct<coordinates: array<variant>>"
    # Spark's parser ignores trailing content after an object. Wrapping the text in an array detects it.
    is_single_value = F.expr("json_array_length(concat('[', feature, ', 0]')) = 2")
    parsed = features.withColumn(
        "feature", F.when(is_single_value, F.from_json("feature", schema, _STRICT_JSON))
    )
    lon, lat = (
        _parse_json_number(F.get("feature.geometry.coordinates", axis))
        for axis in (0, 1)
    )
    points = parsed.withColumns(
        {"price": F.col("feature.properties")[price_property], "lon": lon, "lat": lat}
    )
    has_coordinates = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return points.withColumns(
        {axis: F.when(has_coordinates, F.col(axis)) for axis in ("lon", "lat")}
    ).drop("feature")


def read_land_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and materialize both land surveys, assigning ``land_id`` in file order with the national survey first."""
    surveys = [
        parse_land_features(
            read_table(spark, data_dir, f"land_{name}"), price_property
        ).withColumn("survey", F.lit(name))
        for name, price_property in PRICE_PROPERTIES.items()
    ]
    # Materialize first, because row numbering scans its input twice and parsing is the expensive step.
    parsed = materialize(reduce(DataFrame.unionByName, surveys))
    points = with_global_row_number(parsed, ["survey", "feature_no"], "land_id")
    return points.select("land_id", "survey", "feature_no", "price", "lon", "lat")
