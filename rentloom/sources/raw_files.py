"""Readers for the raw published CSV and GeoJSON files. A path may be a single file or a directory of files."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from rentloom.functions.sql import create_literal_df, quoted, text_literal
from rentloom.operators.joins import attach
from rentloom.operators.ordering import with_exclusive_prefix_sum
from rentloom.sources.csv_files import read_csv, read_csv_inferred, with_line_numbers
from rentloom.sources.records import read_csv_records
from rentloom.sources.schemas import SCHEMAS, STATION_FIELDS
from rentloom.storage.scratch import materialize

# Maps schema column names to the header aliases used in the published files.
PUBLISHED_HEADERS = {"tag_id": "タグID", "tag_name": "タグ内容", "scope_note": "補足"}

_INTEGER_PATTERN = r"\A([+-]?[0-9]+)(\.0*)?\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_FILES_PER_BLOCK = 10_000


class CsvTable(NamedTuple):
    """Typed ``rows`` with ``file_name``, ``record_no`` and ``bad_values``; ``headers`` lists missing columns per file."""

    rows: DataFrame
    headers: DataFrame


def _cast_sql(text_sql: str, data_type: DataType, lossless: bool = False) -> str:
    """Return SQL that casts a string to ``data_type``, or to null if invalid. Integers may end in ``.``, ``.0``, etc."""
    if isinstance(data_type, LongType):
        return f"try_cast(regexp_extract({text_sql}, r'{_INTEGER_PATTERN}') AS BIGINT)"
    if isinstance(data_type, DoubleType):
        double_sql = f"try_cast({text_sql} AS DOUBLE)"
        is_finite_decimal = f"{text_sql} RLIKE r'{_DECIMAL_PATTERN}' AND abs({double_sql}) < double('inf')"
        return (
            double_sql if lossless else f"if({is_finite_decimal}, {double_sql}, NULL)"
        )
    return text_sql


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def _header_position_sql(name: str) -> str:
    """Return SQL for the 1-based position of a column's name or published alias in the ``names`` array; 0 if absent."""
    name_literal = text_literal(name)
    alias_literal = text_literal(PUBLISHED_HEADERS.get(name, name))
    return f"greatest(array_position(names, {name_literal}), array_position(names, {alias_literal}))"


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Collection[str] = (),
    lossless: bool = False,
) -> CsvTable:
    """Read the schema's columns from CSV files, resolving them by each file's header. Extra columns are ignored.

    Empty fields become null. A number that is not an ASCII decimal or does not fit its type also becomes null and is
    listed in the row's ``bad_values``, as is any record with the wrong field count. A file missing a required column
    yields no rows. Use ``lossless`` for exported tables: it preserves quoted empty strings, NaN and infinities.
    """
    records = read_csv_records(spark, path)
    positions_sql = ", ".join(map(_header_position_sql, schema.names))
    required_sql = ", ".join(
        "NULL" if name in optional else text_literal(name) for name in schema.names
    )
    headers = materialize(
        records.filter("record_no = 0")
        .select("file_name", F.transform("fields", _unquote).alias("names"))
        .selectExpr(
            "file_name",
            "size(names) AS n_fields",
            f"CAST(array({positions_sql}) AS ARRAY<INT>) AS places",
        )
        .withColumn(
            "missing_columns",
            F.expr(
                f"array_compact(filter(array({required_sql}), (name, n) -> places[n] = 0))"
            ),
        )
    )

    def parse_field(field: Column) -> Column:
        return F.when(~field.isin([""] if lossless else ["", '""']), _unquote(field))

    valid_headers = headers.filter("size(missing_columns) = 0")
    field_values = F.transform(
        F.transform("places", lambda position: F.get("fields", position - 1)),
        parse_field,
    )
    rows = attach(
        records.filter("record_no > 0"),
        valid_headers,
        ["file_name"],
        how="inner",
        spread_by=["record_no"],
    )
    cast_exprs = [
        f"{_cast_sql(f'texts[{i}]', field.dataType, lossless)} AS {quoted(field.name)}"
        for i, field in enumerate(schema)
    ]
    error_exprs = [
        f"if(texts[{i}] != '' AND {quoted(field.name)} IS NULL, struct({text_literal(field.name)}, texts[{i}]), NULL)"
        for i, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    error_exprs.append(
        "if(size(fields) != n_fields, struct(string(NULL), array_join(fields, ',')), NULL)"
    )
    bad_values = F.expr(f"array_compact(array({', '.join(error_exprs)}))").cast(
        "array<struct<column_name: string, raw_text: string>>"
    )
    rows = (
        rows.withColumn("texts", field_values)
        .selectExpr("*", *cast_exprs)
        .withColumn("bad_values", bad_values)
    )
    return CsvTable(
        rows.select(*schema.names, "file_name", "record_no", "bad_values"),
        headers.select("file_name", "missing_columns"),
    )


def read_strict_csv(
    spark: SparkSession, path: str, schema: StructType, lossless: bool = False
) -> DataFrame:
    """Like ``read_csv_table``, but raise on any missing column, invalid value or malformed record.

    In a rule table, coercing an invalid value to null would make the rule match more rows than intended.
    """
    rows, headers = read_csv_table(spark, path, schema, lossless=lossless)
    if bad_header := headers.filter("size(missing_columns) > 0").first():
        raise ValueError(
            f"{bad_header.file_name} lacks the columns {', '.join(bad_header.missing_columns)}"
        )
    if bad_row := rows.select("file_name", "record_no", F.inline("bad_values")).first():
        raise ValueError(
            f"{bad_row.file_name}, record {bad_row.record_no}: cannot read {bad_row.raw_text!r} as {bad_row.column_name or 'a record'}"
        )
    return rows.select(schema.names)


def with_row_numbers(
    df: DataFrame, file_numbers: Mapping[str, int], name: str
) -> DataFrame:
    """Replace ``file_name`` with ``file_no`` and add a 0-based global row number, ordered by file and record."""
    file_numbers_df = create_literal_df(
        df.sparkSession, list(file_numbers.items()), "file_name string, file_no bigint"
    )
    file_stats = (
        df.groupBy("file_name")
        .agg(F.max("record_no").alias("n_rows"))
        .join(file_numbers_df, "file_name")
    )
    file_stats = file_stats.selectExpr(
        "*", "0 AS whole", f"file_no div {_FILES_PER_BLOCK} AS block"
    )
    file_stats = materialize(
        with_exclusive_prefix_sum(
            file_stats,
            F.col("n_rows"),
            name,
            group="whole",
            block="block",
            place="file_no",
        )
    )
    joined = attach(
        df,
        file_stats.select("file_name", "file_no", name),
        ["file_name"],
        spread_by=["record_no"],
        key_sizes=file_stats,
    )
    return joined.withColumn(name, F.col(name) + F.col("record_no") - 1).drop(
        "file_name"
    )


def read_template_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the submission template, a headerless CSV with an ID and a placeholder rent on each line."""
    return read_csv(spark, path, SCHEMAS["submission_template"], header=False)


def read_study_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a study CSV with schema inference. If ``study_id`` is missing, generate it from 0 in file order."""
    units = read_csv_inferred(spark, path)
    if "study_id" in units.columns:
        return units
    return (
        with_line_numbers(units)
        .selectExpr("line_no - 1 AS study_id", "*")
        .drop("line_no")
    )


def parse_station_features(features: DataFrame) -> DataFrame:
    """Parse the published station layer's GeoJSON features, whose property keys are capitalized, into typed columns."""
    properties_ddl = ", ".join(
        f"{code.capitalize()}: string" for code in STATION_FIELDS
    )
    schema = f"properties struct<{properties_ddl}>, geometry struct<coordinates: array<array<double>>>"
    cast_exprs = [
        f"{_cast_sql(f'feature.properties.{code.capitalize()}', data_type)} AS {code}"
        for code, (_, data_type) in STATION_FIELDS.items()
    ]
    parsed = features.select(F.from_json("feature", schema).alias("feature"))
    return parsed.selectExpr(*cast_exprs, "feature.geometry.coordinates")
