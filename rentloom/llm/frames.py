"""DataFrame helpers that preserve input columns and avoid shuffling long texts."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.sql import column
from rentloom.operators.joins import split_by_bloom_filter
from rentloom.session import session_settings
from rentloom.storage.scratch import is_broadcastable, materialize

ORIGINAL_ROW_COL = "row"

# Keep Arrow batches small while materializing a stage, and delete its shuffle files as soon as it finishes.
_LARGE_STAGE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(text: str | Column) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text_col = column(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text_col.cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same name."""
    temp_col = uuid.uuid4().hex
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: column(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def nest_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in the ``ORIGINAL_ROW_COL`` struct to avoid name collisions with the working columns."""
    return df.select(
        F.struct("*").alias(ORIGINAL_ROW_COL),
        *[expr.alias(name) for name, expr in working_cols.items()]
    )


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``nest_input_columns`` and keep ``result_cols``, which replace input columns with the same name."""
    input_cols = [
        name
        for name in df.schema[ORIGINAL_ROW_COL].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col(ORIGINAL_ROW_COL)[name].alias(name) for name in input_cols],
        *result_cols
    )


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so Spark does not inline them into later expressions.

    A regular column would be inlined into every filter on it, and into lambdas that then recompute it per element.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in exprs.items()]))
        ),
    )


def materialize_large_stage(df: DataFrame) -> DataFrame:
    """Materialize a stage that sends long texts to Python workers or shuffles roughly as much data as the corpus."""
    with session_settings(df.sparkSession, _LARGE_STAGE_CONF):
        return materialize(df)


def prefiltered_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Inner, left or anti join wide rows with a materialized lookup table that matches only some of them.

    Only rows that pass ``split_by_bloom_filter`` on the first join key enter the join. They are shuffled unless the
    lookup table is small enough to broadcast.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, join_keys[:1])
    joined_df = candidates_df.join(
        F.broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df,
        list(join_keys),
        how,
    )
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )
