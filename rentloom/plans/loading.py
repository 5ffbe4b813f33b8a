"""Jobs that load and validate the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators.tags import build_tag_dictionary
from rentloom.operators.validation import with_failed_checks
from rentloom.sources.land import read_land_points
from rentloom.sources.stations import read_station_layer
from rentloom.sources.tables import read_listings, read_table, union_source_tables
from rentloom.storage.outputs import Outputs


def tag_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tag in the tag master table to its feature name and source column in the listings."""
    return build_tag_dictionary(read_table(spark, data_dir, "tag_master"))


def station_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station layer with descriptive column names, failing if a required column is missing."""
    return read_station_layer(spark, data_dir)


def land_survey_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both land price surveys into a single table of prices and coordinates with sequential IDs."""
    return read_land_points(spark, data_dir)


def listing_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine listings that fail validation and return one row per listing and failed check.

    Invalid listings are written with all columns to ``validation/<source>_quarantine``, and valid listings to
    ``validation/<source>_sound``.
    """
    validated_dfs = {
        source: with_failed_checks(df)
        for source, df in read_listings(spark, data_dir).items()
    }
    is_valid = F.size("failed_checks") == 0
    stored_dfs = Outputs.of(spark, data_dir, output_dir).write_all(
        "validation",
        **{
            f"{source}_quarantine": df.filter(~is_valid)
            for source, df in validated_dfs.items()
        },
        **{
            f"{source}_sound": df.filter(is_valid).drop("failed_checks")
            for source, df in validated_dfs.items()
        },
    )
    columns = ["listing_id", "explode(failed_checks) AS failed_check", "building_id"]
    return union_source_tables(
        **{
            source: stored_dfs[f"{source}_quarantine"].selectExpr(columns)
            for source in validated_dfs
        }
    )
