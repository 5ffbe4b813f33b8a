"""Helpers for SQL identifiers and literals that are only known at runtime."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name with backticks. Safe for names that contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, without interpreting special characters."""
    return F.col(quoted(name))


def text_literal(text: str) -> str:
    """Return an escaped SQL string literal. Dollar signs are escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def create_cross_product_df(
    spark: SparkSession, **values_by_column: Sequence
) -> DataFrame:
    """Return the Cartesian product of a few small value lists, so that a report can include empty groups."""
    df = spark.range(1, numPartitions=1)
    for name, values in values_by_column.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df.drop("id")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of known size from a few driver-side rows, such as model parameters."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
