"""Detect benchmark contamination in a corpus. Benchmark items are shipped to executors in size-bounded partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm.arrays import merge_spans, concat_ranges
from rentloom.llm.batches import (
    Columns,
    broadcast,
    make_chunked_udf,
    flatten_struct_lists,
    build_list_array,
    build_span_list_array,
)
from rentloom.llm.frames import (
    ORIGINAL_ROW_COL,
    restore_input_columns,
    nest_input_columns,
    sanitize_text,
)
from rentloom.llm.hash_arrays import (
    distribute_directories,
    mmap_object,
    qualify_path,
    write_object,
)
from rentloom.llm.separators import WHITESPACE_AND_PUNCTUATION
from rentloom.llm.words import Words
from rentloom.llm.wu_manber import PatternTable
from rentloom.operators.joins import attach, split_by_bloom_filter
from rentloom.storage.scratch import materialize, create_scratch_folder

# Benchmark text per index, which may be exceeded by at most one item. An index is about 20x the size of its text.
PART_BYTES = 4 << 20
# The number of indexes searched per corpus scan, and the maximum disk space they may use on each executor.
PARTS_PER_PASS, MAX_INDEX_BYTES = 64, 64 << 30

RESULTS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
_SPANS = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ContaminationRule:
    """The n-gram length required for a match, and the percentage of matched words that flags a document."""

    window_words: int = 13
    min_hit_percent: int = 5


class _ItemIndex:
    """An n-gram index of benchmark items: one pattern table per n-gram length, with each pattern's source items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.of(
            items["text"].combine_chunks(), WHITESPACE_AND_PUNCTUATION, lower=True
        )
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.tables = []
        lengths = np.minimum(words.counts(), window_words)
        for length in np.unique(lengths[lengths > 0]):
            selected = np.flatnonzero(lengths == length)
            n_windows = words.counts()[selected] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)
            patterns, inverse = np.unique(
                windows[concat_ranges(words.bounds[selected], n_windows)],
                axis=0,
                return_inverse=True,
            )
            pattern_idx, item_idx = np.divmod(
                np.unique(inverse * len(items) + np.repeat(selected, n_windows)),
                len(items),
            )
            self.tables.append(
                (
                    PatternTable.of(patterns),
                    np.searchsorted(pattern_idx, np.arange(len(patterns) + 1)),
                    item_idx,
                )
            )

    def occurrences(
        self, words: Words
    ) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray, pa.Array]:
        """Return matching spans as (text index, start, end), and the text index and id of each matched item."""
        token_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        spans = []
        matches = [np.zeros(0, np.int64)]
        n_items = max(len(self.item_ids), 1)
        for table, item_offsets, item_idx in self.tables:
            n_patterns, length = table.patterns.shape
            starts, pattern_idx = table.search(token_ids)
            text_idx = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + length <= words.bounds[text_idx + 1]
            text_idx, starts, pattern_idx = (
                text_idx[in_bounds],
                (starts - words.bounds[text_idx])[in_bounds],
                pattern_idx[in_bounds],
            )
            spans.append((text_idx, starts, starts + length))
            text_idx, pattern_idx = np.divmod(
                np.unique(text_idx * n_patterns + pattern_idx), n_patterns
            )
            counts = item_offsets[pattern_idx + 1] - item_offsets[pattern_idx]
            matches.append(
                np.repeat(text_idx, counts) * n_items
                + item_idx[concat_ranges(item_offsets[pattern_idx], counts)]
            )
        text_idx, item_idx = np.divmod(np.unique(np.concatenate(matches)), n_items)
        return spans, text_idx, self.item_ids.take(item_idx)


def _search_chunk(indexes: Sequence[_ItemIndex], chunk: pa.StructArray) -> Columns:
    """Tokenize a chunk of (text, previous spans) once, and return the merged spans and the newly matched items."""
    words = Words.of(chunk.field("text"), WHITESPACE_AND_PUNCTUATION, lower=True)
    spans, text_idx, item_ids = zip(*(index.occurrences(words) for index in indexes))
    row_idx, starts, ends = merge_spans(
        *map(
            np.concatenate,
            zip(flatten_struct_lists(chunk.field("hit_spans")), *chain(*spans)),
        )
    )
    order = np.argsort(text_idx := np.concatenate(text_idx))
    return {
        "n_words": words.counts(),
        "n_hit": np.bincount(row_idx, ends - starts, len(chunk)).astype(np.int64),
        "hit_spans": build_span_list_array(row_idx, starts, ends, len(chunk)),
        "item_ids": build_list_array(
            pa.concat_arrays(item_ids).take(order), text_idx[order], len(chunk)
        ),
    }


class _ScanPass(NamedTuple):
    """The benchmark items searched for in one corpus scan. Each item's ``part`` column is a value in ``parts``."""

    items: DataFrame
    parts: range


def _plan_scan_passes(benchmark: DataFrame) -> list[_ScanPass]:
    """Hash-partition the benchmark until each partition fits in one task, and group them into one or more passes."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    total_bytes, max_item_bytes = (
        value or 0
        for value in items_df.agg(F.sum(item_bytes), F.max(item_bytes)).first()
    )
    n_parts = total_bytes // PART_BYTES + 1

    def assign_partitions() -> DataFrame:
        return items_df.withColumn(
            "part", F.pmod(F.xxhash64("item_id", "text"), n_parts)
        )

    while n_parts > 1:
        sizes_df = (
            assign_partitions().groupBy("part").agg(F.sum(item_bytes).alias("size"))
        )
        if sizes_df.filter(F.col("size") > PART_BYTES + max_item_bytes).isEmpty():
            break
        n_parts += n_parts // 4 + 1
    part_ranges = [
        range(n_parts)[start : start + PARTS_PER_PASS]
        for start in range(0, n_parts, PARTS_PER_PASS)
    ]
    return [
        _ScanPass(
            assign_partitions().filter(F.col("part").between(parts[0], parts[-1])),
            parts,
        )
        for parts in part_ranges
    ]


def _make_index_loader(
    scan_pass: _ScanPass, window_words: int
) -> Callable[[], list[_ItemIndex]]:
    """Return a loader for a pass's indexes. One index is broadcast; several are built by tasks and memory-mapped."""
    spark = scan_pass.items.sparkSession
    if len(scan_pass.parts) == 1 or scan_pass.items.isEmpty():
        return broadcast(spark, [_ItemIndex(scan_pass.items.toArrow(), window_words)])
    folder = qualify_path(spark, create_scratch_folder(spark))

    def write_index(items: pa.Table) -> pa.Table:
        write_object(
            folder, name := f"items-{items['part'][0]}", _ItemIndex(items, window_words)
        )
        return pa.table({"name": [name]})

    grouped = scan_pass.items.repartition(len(scan_pass.parts), "part").groupBy("part")
    names = sorted(
        row.name for row in grouped.applyInArrow(write_index, "name string").collect()
    )
    if not distribute_directories(spark, [folder], MAX_INDEX_BYTES):
        raise ValueError(
            f"windows of {window_words} words make an index of over {MAX_INDEX_BYTES} bytes"
        )
    return lambda: [mmap_object(folder, name) for name in names]


def _run_scan_pass(df: DataFrame, scan_pass: _ScanPass, window_words: int) -> DataFrame:
    load_indexes = _make_index_loader(scan_pass, window_words)
    schema = f"n_words long, n_hit long, hit_spans {_SPANS}, item_ids array<string>"
    search_udf = make_chunked_udf(
        lambda: partial(_search_chunk, load_indexes()), schema
    )
    item_ids = F.sort_array(
        F.array_compact(F.array_union("item_ids", "found.item_ids"))
    )
    return df.withColumn("found", search_udf(F.struct("text", "hit_spans"))).select(
        ORIGINAL_ROW_COL,
        "text",
        "found.n_words",
        "found.n_hit",
        "found.hit_spans",
        item_ids.alias("item_ids"),
    )


def _with_multi_pass_hits(
    df: DataFrame, passes: Sequence[_ScanPass], window_words: int
) -> DataFrame:
    """Populate ``hit_spans`` and ``item_ids`` over several passes, loading only one pass's indexes at a time.

    Each pass materializes only its hits, deduplicated by text hash. A Bloom filter limits the join to candidate rows.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    array_cols = ("hit_spans", "item_ids")
    hits_per_pass = [
        materialize(
            _run_scan_pass(df, scan_pass, window_words)
            .filter("n_hit > 0")
            .groupBy(digest, *array_cols)
            .count()
        )
        for scan_pass in passes
    ]
    hits_df = materialize(
        reduce(DataFrame.unionByName, hits_per_pass)
        .groupBy("digest")
        .agg(
            *[F.flatten(F.collect_list(name)).alias(name) for name in array_cols],
            F.max("count").alias("n_rows"),
        )
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df.select("*", digest, F.spark_partition_id().alias("task")),
        hits_df,
        ["digest"],
    )
    joined_df = attach(
        candidates_df.drop(*array_cols),
        hits_df,
        ["digest"],
        spread_by=["task"],
        key_sizes=hits_df,
    ).drop("n_rows")
    return joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_cols}
    ).unionByName(unmatched_df)


def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, text_col: str
) -> DataFrame:
    if rule.window_words < 1:
        raise ValueError("a window needs at least one word")
    empty_array = F.array()
    df = nest_input_columns(
        docs,
        text=sanitize_text(text_col),
        hit_spans=empty_array.cast(_SPANS),
        item_ids=empty_array.cast("array<string>"),
    )
    *earlier_passes, last_pass = _plan_scan_passes(benchmark)
    if earlier_passes:
        df = _with_multi_pass_hits(df, earlier_passes, rule.window_words)
    df = _run_scan_pass(df, last_pass, rule.window_words)
    return df.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {rule.min_hit_percent} * n_words"),
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``RESULTS`` columns, replacing any with the same name. ``benchmark`` needs ``item_id`` and ``text``.

    ASCII letters are lowercased, and text is split on whitespace and ASCII punctuation. Each item contributes its
    n-grams of ``rule.window_words`` words, or its full text if it is shorter. A document word is a hit if it falls
    within a matching n-gram. ``hit_spans`` holds the zero-based word ranges of the hits, and ``item_ids`` holds
    the distinct ids of the matched items as sorted strings.

    Null text has no words and never matches. An item with a null id can match but is omitted from ``item_ids``.
    Duplicate documents get the same result, and duplicate items count once. An empty benchmark matches nothing.
    ``docs`` is scanned once for a benchmark of up to ``PARTS_PER_PASS`` partitions. Larger benchmarks need multiple
    passes, so ``docs`` should then be materialized. Long texts and items are never truncated, and the
    ``rule.min_hit_percent`` threshold is inclusive.
    """
    return restore_input_columns(
        _flag_contaminated(docs, benchmark, rule, text_col), *RESULTS
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``with_contamination`` does not flag, with the input columns unchanged."""
    return restore_input_columns(
        _flag_contaminated(docs, benchmark, rule, text_col).filter("NOT contaminated")
    )
