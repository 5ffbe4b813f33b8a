"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.storage.scratch import is_broadcastable

# A key gets one salt bucket per this many rows, capped at four buckets per shuffle partition.
ROWS_PER_SLICE = 1_000
# Maximum number of hot keys to salt. Any key beyond this limit has less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 20_000
# Key frequencies of a stream are not known in advance, so every key gets this many salt buckets.
STREAM_SLICES = 16
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 18


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def attach(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "left",
    spread_by: Sequence[str] = ("listing_id",),
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the columns of ``lookup`` to ``df`` with a null-safe join.

    A small enough lookup is broadcast to avoid shuffling ``df``; pass aggregates through
    ``with_size_statistics`` first so that their size is known. Otherwise a salted shuffle join is used:
    the rows of a hot key are distributed across tasks by hashing the ``spread_by`` columns, which must
    uniquely identify rows, and only the lookup rows of hot keys are replicated.

    Hot keys are detected by scanning the key columns of ``df``. Pass ``key_sizes``, with the keys and
    their ``n_rows``, to skip that scan. Inaccurate sizes affect performance but never the result.
    """
    if is_broadcastable(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    sizes = _with_unit_row_count(df) if key_sizes is None else key_sizes
    salted = _with_salt_counts(df, keys, sizes).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), "_slices")
    )
    replicated = _with_salt_counts(lookup, keys, sizes).withColumn(
        "_salt", F.expr("explode(sequence(0L, _slices - 1))")
    )
    return join_null_safe(
        salted.drop("_slices"), replicated.drop("_slices"), [*keys, "_salt"], how
    ).drop("_salt")


def join_lookups(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Join several (lookup, keys) pairs with ``attach``. Hot keys are detected on the input, before any join."""
    sizes = _with_unit_row_count(df)
    for lookup, keys in lookups:
        df = attach(df, lookup, keys, key_sizes=sizes)
    return df


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and rows whose key is not.

    Uses a broadcast Bloom filter of bounded size, so the false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(keys_df.schema[key].dataType) for key in keys]
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), SIEVE_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")


def _with_unit_row_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_rows", F.lit(1))


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame
) -> DataFrame:
    """Add ``_slices``, the number of salt buckets for the row's key."""
    if sizes.isStreaming:
        return df.withColumn("_slices", F.lit(STREAM_SLICES))
    # Broadcast hashes instead of raw keys, so the broadcast is bounded in bytes as well as in rows.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(sizes.schema[key].dataType) for key in keys]
    )
    hot_keys = (
        sizes.groupBy(key_hash.alias("_key_hash"))
        .agg(F.ceil(F.sum("n_rows") / ROWS_PER_SLICE).alias("_slices"))
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"), "_key_hash")
        .limit(HOT_KEYS)
    )
    max_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = df.join(
        F.broadcast(hot_keys), key_hash == F.col("_key_hash"), "left"
    ).drop("_key_hash")
    return joined.withColumn(
        "_slices", F.expr(f"least(coalesce(_slices, 1), {max_buckets})")
    )
