"""Streaming file sources for the listing tables. Each new Parquet file in a table is one delivery."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.sources.schemas import SCHEMAS
from rentloom.sources.tables import table_path

FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table with its declared schema, reading at most ``files_per_batch`` files per micro-batch."""
    # The file source requires a folder or a glob. The braces make the path a glob, which can also match a single file.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
