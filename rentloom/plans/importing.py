"""Ingest the raw source files into the Parquet tables that all other jobs read."""

import logging
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentloom.functions.sql import create_literal_df, quoted
from rentloom.session import run_concurrently, apply_codegen_limits
from rentloom.settings import RENT
from rentloom.sources import raw_files
from rentloom.sources.land import PRICE_PROPERTIES, parse_land_features
from rentloom.sources.records import read_geojson_features
from rentloom.sources.schemas import SCHEMAS, STUDY_TABLE
from rentloom.sources.tables import read_with_stored_schema, table_path
from rentloom.storage import files
from rentloom.storage.outputs import Outputs

log = logging.getLogger(__name__)

# Files or directories supplied by many providers, mapped to their target tables. Data errors in these are reported.
FEEDS = {
    "train.csv": "train_listings",
    "test.csv": "test_listings",
    "land_national.geojson": "land_national",
    "land_prefectural.geojson": "land_prefectural",
}
# Reference files maintained by a single team. Any data error in these fails the import.
REFERENCE_FILES = {
    "rent_corrections.csv": "rent_corrections",
    "tag_master.csv": "tag_master",
    "letting_terms.csv": "letting_terms",
    "submission_template.csv": "submission_template",
    "stations.geojson": "station_lines",
    "pet_study.csv": STUDY_TABLE,
}

_RECORDS_SCHEMA = (
    "file_no bigint, record_no bigint, yen bigint, building_id string, lon double, lat double, "
    "empty_contents string, n_values int, n_bad int"
)
_BAD_VALUES_SCHEMA = (
    "file_no bigint, record_no bigint, column_name string, raw_text string"
)
_HEADERS_SCHEMA = "source string, file_name string, missing_columns array<string>"


class _ImportResult(NamedTuple):
    """The imported records and data quality report inputs for one feed."""

    records: DataFrame
    bad_values: DataFrame | None = None
    headers: DataFrame | None = None


def _assign_file_numbers(
    spark: SparkSession, data_dir: str
) -> dict[str, dict[str, int]]:
    """Map each source in ``data_dir`` to its file names and file numbers.

    Uses the file stems if they are all distinct integers; otherwise numbers the files from 0 in name order.
    """

    def list_visible_entries(directory: str) -> list[str]:
        return [
            name
            for name in files.list_folder_entries(spark, directory)
            if not name.startswith(("_", "."))
        ]

    source_files = [
        (source, name)
        for source in list_visible_entries(data_dir)
        for name in list_visible_entries(f"{data_dir}/{source}")
    ]
    stem_numbers = [
        int(stem)
        for _, name in source_files
        if (stem := name.partition(".")[0]).removeprefix("-").isdecimal()
    ]
    file_numbers: dict[str, dict[str, int]] = {}
    for (source, name), file_no in zip(
        source_files,
        (
            stem_numbers
            if len(set(stem_numbers)) == len(source_files)
            else range(len(source_files))
        ),
    ):
        file_numbers.setdefault(source, {})[name] = file_no
    return file_numbers


def _write_and_reload(rows: DataFrame, output_dir: str, table: str) -> DataFrame:
    rows.write.parquet(table_path(output_dir, table))
    return read_with_stored_schema(rows.sparkSession, output_dir, table)


def _read_reference_file(
    spark: SparkSession, path: str, table: str, lossless: bool
) -> DataFrame:
    if table == "submission_template":
        return raw_files.read_template_csv(spark, path)
    if table == STUDY_TABLE:
        return raw_files.read_study_csv(spark, path)
    if table != "station_lines":
        return raw_files.read_strict_csv(spark, path, SCHEMAS[table], lossless)
    if (features_df := read_geojson_features(spark, path)).isEmpty():
        raise ValueError(f"{path} has no features")
    return raw_files.parse_station_features(features_df)


def _import_listings(
    spark: SparkSession,
    path: str,
    table: str,
    file_numbers: Mapping[str, int],
    output_dir: str,
    lossless: bool,
) -> _ImportResult:
    """Import listings, keying test rows by ``index`` and training rows by ``listing_id``, or row number if missing."""
    key_column = "index" if table == "test_listings" else "listing_id"
    schema = StructType([StructField(key_column, LongType()), *SCHEMAS[table][1:]])
    parsed_df, headers_df = raw_files.read_csv_table(
        spark, path, schema, optional=["listing_id"], lossless=lossless
    )
    listing_id = (
        F.col(key_column) if key_column == "index" else F.coalesce(key_column, "row_no")
    )
    data_columns = [name for name in schema.names if name != "listing_id"]
    numbered_df = raw_files.with_row_numbers(parsed_df, file_numbers, "row_no")
    columns = [
        listing_id.alias("listing_id"),
        *data_columns,
        "file_no",
        "record_no",
        "bad_values",
    ]
    stored_df = _write_and_reload(numbered_df.select(columns), output_dir, table)
    records_df = stored_df.selectExpr(
        "*",
        f"{RENT if RENT in data_columns else 'bigint(NULL)'} AS yen",
        f"size(array_remove(array({', '.join(f'{quoted(name)} IS NULL' for name in data_columns)}), true)) AS n_values",
        "size(bad_values) AS n_bad",
    )
    return _ImportResult(
        records_df,
        stored_df.select("file_no", "record_no", F.inline("bad_values")),
        headers_df,
    )


def _import_land(
    spark: SparkSession,
    path: str,
    table: str,
    file_numbers: Mapping[str, int],
    output_dir: str,
) -> _ImportResult:
    features_df = raw_files.with_row_numbers(
        read_geojson_features(spark, path), file_numbers, "feature_no"
    )
    points_df = parse_land_features(
        features_df.withColumn("text", F.col("feature")),
        PRICE_PROPERTIES[table.removeprefix("land_")],
    )
    columns = [
        "feature_no",
        "text AS feature",
        "price",
        "lon",
        "lat",
        "file_no",
        "record_no",
    ]
    return _ImportResult(
        _write_and_reload(
            points_df.selectExpr(columns), output_dir, table
        ).withColumnRenamed("price", "yen")
    )


def import_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    strict: bool = False,
    lossless: bool = False,
) -> DataFrame:
    """Convert the CSV and GeoJSON files in ``data_dir`` to tables and return every imported listing and land price.

    Data quality reports are written under ``reports``: ``bad_values`` lists the values that were set to null, and
    ``unusable_files`` lists the rejected files with a reason. Each unusable file appears once in the result, as
    record 0. With ``strict``, any bad value or unusable file raises an error after the reports are written.
    ``lossless`` preserves quoted empty strings, NaN and infinities. Existing tables are never overwritten.
    """
    if not files.exists(spark, data_dir):
        raise FileNotFoundError(data_dir)
    files_by_source = _assign_file_numbers(spark, data_dir)

    def import_feed(source: str) -> _ImportResult:
        args = (
            spark,
            f"{data_dir}/{source}",
            FEEDS[source],
            files_by_source[source],
            output_dir,
        )
        if source.endswith(".geojson"):
            return _import_land(*args)
        result = _import_listings(*args, lossless)
        return result._replace(
            headers=result.headers.withColumn("source", F.lit(source))
        )

    with apply_codegen_limits(spark):
        reference_paths = {
            table: f"{data_dir}/{source}"
            for source, table in REFERENCE_FILES.items()
            if source in files_by_source
        }
        reference_dfs = run_concurrently(
            spark,
            [
                partial(_read_reference_file, spark, path, table, lossless)
                for table, path in reference_paths.items()
            ],
        )
        run_concurrently(
            spark,
            [
                partial(_write_and_reload, df, output_dir, table)
                for table, df in zip(reference_paths, reference_dfs)
            ],
        )
        feed_results = run_concurrently(
            spark,
            [
                partial(import_feed, source)
                for source in FEEDS
                if source in files_by_source
            ],
        )

    def union_feed_results(field_name: str, schema: str) -> DataFrame:
        empty_df = create_literal_df(spark, [], schema)
        dfs = [
            df
            for result in feed_results
            if (df := getattr(result, field_name)) is not None
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs, empty_df
        ).select(empty_df.columns)

    records_df = union_feed_results("records", _RECORDS_SCHEMA)
    file_rows = [
        (source, *file)
        for source in files_by_source
        if source not in REFERENCE_FILES
        for file in files_by_source[source].items()
    ]
    reason = (
        F.when(~F.col("source").isin(*FEEDS), "unknown dataset")
        .when(
            F.size("missing_columns") > 0,
            F.concat(F.lit("lacks "), F.array_join("missing_columns", ", ")),
        )
        .otherwise("no records")
    )
    all_files_df = create_literal_df(
        spark, file_rows, "source string, file_name string, file_no bigint"
    )
    unusable_files_df = (
        all_files_df.join(records_df.select("file_no").distinct(), "file_no", "anti")
        .join(
            union_feed_results("headers", _HEADERS_SCHEMA),
            ["source", "file_name"],
            "left",
        )
        .select("file_no", "source", "file_name", reason.alias("reason"))
    )
    reports = Outputs(spark, output_dir).write_all(
        "reports",
        files=all_files_df,
        bad_values=union_feed_results("bad_values", _BAD_VALUES_SCHEMA),
        unusable_files=unusable_files_df,
    )
    n_bad = reports["bad_values"].count()
    n_unusable = reports["unusable_files"].count()
    if n_bad or n_unusable:
        summary = f"{n_bad} bad values and {n_unusable} unusable files; see {output_dir}/reports"
        if strict:
            raise ValueError(summary)
        log.warning(summary)
    return records_df.unionByName(
        reports["unusable_files"].selectExpr("file_no", "0L AS record_no"),
        allowMissingColumns=True,
    )
