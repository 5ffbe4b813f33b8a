"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.operators.wide import repartition_small_scan
from rentloom.sources.tables import read_with_stored_schema


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_small_scan(
        read_with_stored_schema(spark, data_dir, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return repartition_small_scan(
        read_with_stored_schema(spark, data_dir, "pages"), "page_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``item_id`` and ``text`` of the benchmark items that must be excluded from training data."""
    return read_with_stored_schema(spark, data_dir, "benchmark")
