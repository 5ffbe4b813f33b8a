"""Column profiling. Each statistic takes a single pass and returns one row per column, even for empty input."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.numeric import finite_or_null
from rentloom.functions.sql import quoted, text_literal
from rentloom.operators.quantiles import exact_quantiles

QUARTILES = {"q1_value": 0.25, "median_value": 0.5, "q3_value": 0.75}


def aggregate_per_column(
    df: DataFrame,
    build_agg_sql: Callable[[str], str],
    columns_per_scan: int | None = None,
) -> DataFrame:
    """Aggregate all columns at once and return one row per column, keyed by ``column_name`` and ``column_no``.

    ``build_agg_sql`` returns the aliased SQL aggregates for one column. Their types must match across columns.
    A wide materialized table is faster to read in separate scans of ``columns_per_scan`` columns each.
    """
    aliases = [f"c{index}" for index in range(len(df.columns))]
    struct_exprs = [
        f"struct({text_literal(name)} AS column_name, {column_no} AS column_no, {build_agg_sql(alias)})"
        for column_no, (name, alias) in enumerate(zip(df.columns, aliases), start=1)
    ]
    batch_dfs = [
        df.toDF(*aliases).agg(F.expr(f"array({', '.join(batch)}) AS columns"))
        for batch in batched(struct_exprs, columns_per_scan or len(struct_exprs))
    ]
    return reduce(DataFrame.union, batch_dfs).select(F.inline("columns"))


def count_nulls(df: DataFrame, columns_per_scan: int | None = None) -> DataFrame:
    """Return ``n_rows``, ``n_nulls`` and ``null_share`` per column. Empty strings and NaN do not count as null."""
    counts = aggregate_per_column(
        df,
        lambda name: f"count(*) AS n_rows, count(*) - count({name}) AS n_nulls",
        columns_per_scan,
    )
    return counts.withColumn("null_share", F.try_divide("n_nulls", "n_rows"))


def estimate_distinct_counts(df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return the exact ``n_values`` and a HyperLogLog ``approx_distinct`` (about 1% error) per column."""

    def build_agg_sql(name: str) -> str:
        # The HLL sketch ignores empty strings, so hash the values first.
        sketch = (
            f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {sketch_bits})"
        )
        return f"count({name}) AS n_values, hll_sketch_estimate({sketch}) AS approx_distinct"

    return aggregate_per_column(df, build_agg_sql).drop("column_no")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles. NaN and infinities count as null."""
    numeric_df = df.select(
        [finite_or_null(quoted(name)).cast("double").alias(name) for name in columns]
    )
    summary_stats = aggregate_per_column(
        numeric_df,
        lambda name: f"""
            count({name}) AS n_values, count(*) - count({name}) AS n_nulls, avg({name}) AS mean_value,
            stddev_samp({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value""",
    )
    unpivoted_df = numeric_df.unpivot([], None, "column_name", "number")
    quartiles = exact_quantiles(
        unpivoted_df, ["column_name"], F.col("number"), QUARTILES
    )
    return summary_stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "n_values",
        "n_nulls",
        "mean_value",
        "stddev_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
