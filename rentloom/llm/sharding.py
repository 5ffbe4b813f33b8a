"""Split a corpus into training shards that preserve its source distribution, by proportional stratified interleaving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from rentloom.functions.sql import column
from rentloom.llm.frames import restore_input_columns, nest_input_columns
from rentloom.operators.joins import attach
from rentloom.operators.ordering import with_global_row_number
from rentloom.storage.scratch import with_size_statistics

_NUM_PHASES = 1 << 32


def with_shards(
    docs_df: DataFrame,
    n_shards: int = 8,
    seed: int = 0,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive 0-based position within its shard.

    Each source is randomly permuted using the seed, and its k-th row of n gets the sort key (k + phase) / n. The
    phase is a per-source offset between 0 and 1 that keeps small sources from clustering in the middle. Rows are
    sorted by that key and split into shards whose row counts differ by at most one. Every contiguous range of that
    order, and therefore every shard and every batch read from it, has the source distribution of the full corpus.

    Both sorts are range-partitioned, so a large source is spread across many tasks. They shuffle all columns, so
    pass only those you need. The result does not depend on the input partitioning.

    Null is treated as a separate source. Duplicate rows, and rows with a null or duplicate id, each get their own
    slot, and ties on the sort key are broken by source order. Text length does not affect shard balancing. Empty
    input gives empty output. The two new columns replace existing columns of the same name.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    atomic_cols = [
        column(field.name)
        for field in docs_df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    content_hash = F.xxhash64(F.lit(seed), *atomic_cols)
    random_key = F.when(column(id_col).isNull(), content_hash).otherwise(
        F.xxhash64(F.lit(seed), column(id_col))
    )
    keyed_df = nest_input_columns(
        docs_df, source=column(source_col), draw=random_key, tie=content_hash
    )
    ranked_df = with_global_row_number(
        keyed_df, ["source", "draw", "tie"], "rank"
    ).drop("draw", "tie")

    source_stats_df = with_size_statistics(
        ranked_df.groupBy("source").agg(
            F.min("rank").alias("first_rank"), F.count("*").alias("n_rows")
        )
    )
    phase = F.pmod(F.xxhash64(F.lit(seed), "source"), _NUM_PHASES) / _NUM_PHASES
    positioned_df = attach(
        ranked_df,
        source_stats_df,
        ["source"],
        spread_by=["rank"],
        key_sizes=source_stats_df,
    ).withColumn(
        "fraction", (F.col("rank") - F.col("first_rank") + phase) / F.col("n_rows")
    )
    interleaved_df = with_global_row_number(
        positioned_df.drop("source", "first_rank", "n_rows"),
        ["fraction", "rank"],
        "place",
    )

    total_rows = max(ranked_df.count(), 1)
    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"int((place - 1) * {n_shards} div {total_rows})")
    )
    slot = F.expr(
        f"place - 1 - (shard * {total_rows}L + {n_shards - 1}) div {n_shards}"
    )
    return restore_input_columns(sharded_df.withColumn("slot", slot), "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``with_shards`` to a new directory, partitioned by shard.

    A shard may span multiple Parquet files. Reading them in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
