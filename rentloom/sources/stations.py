"""Reader for the rail station layer: one platform line per station and route, with yearly ridership."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.sources.schemas import SCHEMAS, STATION_FIELDS
from rentloom.sources.tables import read_with_stored_schema, read_table, require_columns


def read_station_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station layer with readable column names, filling null 2022 ridership with 0.

    The declared schema would silently fill a missing column with nulls, so the stored schema is validated first.
    """
    raw_df = read_with_stored_schema(spark, data_dir, "station_lines")
    require_columns(raw_df, SCHEMAS["station_lines"].names, "the station layer")
    column_mapping = {code: name for code, (name, _) in STATION_FIELDS.items()}
    return (
        read_table(spark, data_dir, "station_lines")
        .withColumnsRenamed(column_mapping)
        .fillna({"count2022": 0})
    )
