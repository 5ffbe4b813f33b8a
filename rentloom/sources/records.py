"""Splittable readers for multiline CSV and GeoJSON, which let many tasks parse one large file in parallel.

Spark's built-in readers need one task per file when records span lines, since a task cannot tell whether its block
(file split) starts inside quotes or brackets. Here, a first pass summarizes each block as one row describing how it
changes that parser state. Prefix sums over those rows give each block's initial state and first record number, so
each task can split its own block into records. Only the records that cross a block boundary are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentloom.session import session_settings
from rentloom.sources import scanners
from rentloom.sources.scanners import Block, blocks
from rentloom.storage.scratch import materialize

# Broadcast threshold for block states (under 100 bytes each). At Spark's default split size, this covers 250 TB.
MAX_BROADCAST_BLOCKS = 2_000_000

_RECORDS = (
    "file_name string, block bigint, record_no bigint, text binary, fragment binary"
)


def _pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits identical across passes, even if executors are added or removed in between."""
    key = "spark.sql.files.minPartitionNum"
    return session_settings(
        spark,
        {key: spark.conf.get(key, None) or str(spark.sparkContext.defaultParallelism)},
    )


def _pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read files as binary segments split after each separator. ``block`` is the file split's byte offset."""
    return spark.read.text(path, lineSep=separator).select(
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("block"),
        F.concat("value", F.lit(separator)).cast("binary").alias("piece"),
    )


def _before(aggregate: Column, default: object = 0) -> Column:
    """Evaluate an aggregate over the preceding blocks of the same file, falling back to ``default`` if null."""
    window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(aggregate.over(window), F.lit(default))


def _with_block_position(block_stats: DataFrame) -> DataFrame:
    is_last = (
        F.lead("block").over(Window.partitionBy("file_name").orderBy("block")).isNull()
    )
    return block_stats.withColumns(
        {"in_string": _before(F.sum("n_quotes")) % 2 == 1, "is_last": is_last}
    ).drop("n_quotes")


def _join_block_states(segments: DataFrame, states: DataFrame) -> DataFrame:
    """Join each segment to its block's parser state, keeping a block's segments in one partition and in order."""
    file_key = F.xxhash64("file_name").alias("file_key")
    states = materialize(states.select("*", file_key).drop("file_name"))
    segments = segments.select("*", file_key)
    if states.count() <= MAX_BROADCAST_BLOCKS:
        return segments.join(F.broadcast(states), ["file_key", "block"], "left").drop(
            "file_key"
        )
    joined = segments.withColumn("place", F.monotonically_increasing_id()).join(
        states, ["file_key", "block"], "left"
    )
    ordered = joined.repartition("file_key", "block").sortWithinPartitions(
        "file_key", "block", "place"
    )
    return ordered.drop("file_key", "place")


def _scan_blocks(
    segments: DataFrame,
    scan_fn: Callable[[Block, Iterator[bytes]], Block],
    stats_ddl: str,
) -> DataFrame:
    """Return one row per block, with its existing columns and the statistics computed by ``scan_fn``."""
    schema = StructType(
        [*segments.drop("piece").schema.toNullable(), *StructType.fromDDL(stats_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            [block | scan_fn(block, chunks) for block, chunks in blocks(batches)],
            arrow_schema,
        )

    return segments.mapInArrow(summarize_blocks, schema)


def _extract_records(
    segments: DataFrame, split_fn: Callable[[Block, Iterator[bytes]], Iterable[Block]]
) -> DataFrame:
    """Split blocks with known parser state into materialized rows of ``file_name``, ``record_no`` and ``text``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORDS))

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, chunks in blocks(batches):
            for columns in split_fn(block, chunks):
                n_rows = len(columns["text"])
                source_columns = {
                    "file_name": [unquote(block["file_name"])] * n_rows,
                    "block": [block["block"]] * n_rows,
                }
                yield pa.RecordBatch.from_pydict(source_columns | columns, arrow_schema)

    record_parts = materialize(segments.mapInArrow(split_blocks, _RECORDS))
    sorted_fragments = F.sort_array(
        F.collect_list(
            F.struct("block", F.col("fragment").cast("string").alias("text"))
        )
    )
    fragments_by_record = record_parts.where("fragment IS NOT NULL").groupBy(
        "file_name", "record_no"
    )
    complete_records = record_parts.where("fragment IS NULL").select(
        "file_name", "record_no", F.col("text").cast("string")
    )
    return complete_records.union(
        materialize(
            fragments_by_record.agg(
                F.array_join(sorted_fragments["text"], "").alias("text")
            )
        )
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read RFC 4180 records as ``file_name``, ``record_no`` and ``fields``, leaving the fields' quotes intact.

    The header is record 0. Lines may end in LF or CRLF, and empty lines are skipped.
    """
    lines = _pieces(spark, path, "\n")
    with _pin_file_splits(spark):
        block_stats = _scan_blocks(
            lines,
            scanners.survey_csv,
            "n_bytes bigint, n_quotes bigint, n_ended array<bigint>",
        )
        states = _with_block_position(block_stats).withColumn(
            "first_no", _before(F.expr("sum(n_ended[int(in_string)])"))
        )
        records = _extract_records(
            _join_block_states(lines, states.drop("n_ended")), scanners.cut_csv
        )
    fields = F.regexp_extract_all(
        F.regexp_replace("text", r"\r?\n\z", ","), F.lit('((?:"[^"]*+")++|[^,]*+),')
    )
    return records.select("file_name", "record_no", fields.alias("fields"))


def _compute_geojson_block_states(segments: DataFrame) -> DataFrame:
    """Compute each GeoJSON block's parser state in two passes, since finding top-level keys needs the nesting depth."""
    stats_ddl = "n_bytes bigint, n_lines bigint, n_quotes bigint, rises array<bigint>"
    depth_states = _with_block_position(
        _scan_blocks(segments, scanners.survey_json, stats_ddl)
    )
    depth_states = depth_states.withColumn(
        "depth", _before(F.expr("sum(rises[int(in_string)])"))
    ).drop("rises")

    stats_ddl = (
        "n_members array<bigint>, ends_under_features boolean, is_collection boolean"
    )
    is_collection = F.min_by(
        "is_collection", F.expr("nvl2(is_collection, block, NULL)")
    ).over(Window.partitionBy("file_name"))
    return (
        _scan_blocks(
            _join_block_states(segments, depth_states),
            scanners.survey_members,
            stats_ddl,
        )
        .withColumn("is_collection", F.coalesce(is_collection, F.lit(False)))
        .withColumn(
            "under_features",
            _before(F.last("ends_under_features", ignorenulls=True), False),
        )
        .withColumn(
            "first_no",
            1
            + _before(
                F.expr(
                    "sum(if(is_collection, n_members[int(under_features)], n_lines))"
                )
            ),
        )
        .drop("n_members", "n_lines", "ends_under_features")
    )


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON features as ``file_name``, a 1-based ``record_no`` and the JSON string ``feature``.

    If a file's first value has the top-level ``type`` FeatureCollection, only the elements of its top-level
    ``features`` array are returned. Any other file is read as newline-delimited features, skipping blank lines.
    """
    segments = _pieces(spark, path, "[")
    with _pin_file_splits(spark):
        records = _extract_records(
            _join_block_states(segments, _compute_geojson_block_states(segments)),
            scanners.cut_geojson,
        )
    feature = F.btrim("text", F.lit(" \t\r\n")).alias("feature")
    return records.select("file_name", "record_no", feature).where("feature != ''")
