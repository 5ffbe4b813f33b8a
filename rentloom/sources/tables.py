"""Readers for the input tables, stored as ``<name>.parquet`` files or folders in one data folder."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.sources.schemas import SCHEMAS, TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both listing tables, keyed by source name ('train' and 'test')."""
    return {
        source: read_table(spark, data_dir, f"{source}_listings")
        for source in ("train", "test")
    }


def union_source_tables(**tables: DataFrame) -> DataFrame:
    """Union tables with the same columns, recording each row's source in a leading ``source_table`` column."""
    tagged_dfs = [
        df.select(F.lit(source).alias("source_table"), "*")
        for source, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise a ValueError listing any missing columns. Matching is case-insensitive, as in Spark."""
    existing_columns = {name.lower() for name in df.columns}
    if missing := [
        name for name in required_columns if name.lower() not in existing_columns
    ]:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


def compute_tables_fingerprint(
    spark: SparkSession, data_dir: str, names: Iterable[str] = TABLES
) -> str:
    """Return a short hash that changes whenever a file of these tables changes. Only file metadata is read."""
    pattern = table_path(data_dir, "{" + ",".join(names) + "}")
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    return files_df.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
