"""Exact reverse BM25 search: index the query items, then stream the corpus through that index.

1. Tokenize the corpus in one pass, storing each document's length and its counts for the terms that pass a
   size-bounded bitset filter of item terms. Corpus statistics and term weights are aggregated from that table.
2. Broadcast the items' inverted index in size-bounded parts. Each task scores its documents against a part and
   keeps a top-k heap per item.
3. Merge the heaps in two stages. Document texts and their term counts are never shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.sql import column, create_literal_df
from rentloom.llm.batches import Columns, broadcast, iter_chunks, map_batches
from rentloom.llm.frames import materialize_large_stage, sanitize_text
from rentloom.llm.item_index import (
    BLOCK_CELLS,
    TopKDocuments,
    Bm25,
    ItemIndex,
    count_terms,
)
from rentloom.operators.joins import attach
from rentloom.operators.ordering import with_exclusive_prefix_sum
from rentloom.storage.scratch import materialize

# Budget of postings and heap slots per index part, exceeded by at most one item. A posting takes up to 32 bytes.
PART_ENTRIES = 1_000_000
# Maximum size of the item term bitset, which has one 64-bit word per posting. It never affects the result.
FILTER_WORDS = 1 << 21
# Number of groups in the first stage of merging an item's per-task heaps.
MERGE_GROUPS = 256

_TERM_COUNTS = "terms array<long>, counts array<long>, n_terms long, id long"
_HITS = "item long, doc_id long, score long"


def _compute_term_counts(
    texts: DataFrame, term_filter: np.ndarray | None = None
) -> DataFrame:
    """Apply ``count_terms`` to rows of (text, id) and materialize the result."""
    get_term_filter = broadcast(texts.sparkSession, term_filter)

    def count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bitset = get_term_filter()
        return (
            {"id": chunk["id"], **count_terms(chunk["text"], bitset)}
            for chunk in iter_chunks(batches)
        )

    return materialize_large_stage(
        map_batches(
            texts.toDF("text", "id"), count_partition_terms, _TERM_COUNTS
        ).filter("n_terms > 0")
    )


def _build_postings(items_df: DataFrame, k: int) -> DataFrame:
    """Build postings of (part, item, term, repeats), assigning items to index parts by a prefix sum of their sizes."""
    term_counts_df = _compute_term_counts(items_df.select("text", "item")).selectExpr(
        "*", "0 AS whole", "id div 100000 AS block"
    )
    offsets_df = with_exclusive_prefix_sum(
        term_counts_df,
        F.size("terms") + k,
        "before",
        group="whole",
        block="block",
        place="id",
    )
    return materialize(
        offsets_df.selectExpr(
            f"before div {PART_ENTRIES} AS part",
            "id AS item",
            "inline(arrays_zip(terms, counts)) AS (term, repeats)",
        )
    )


def _build_bitset(postings_df: DataFrame, n_words: int) -> np.ndarray:
    by_word = postings_df.groupBy(
        F.pmod(F.shiftright("term", 6), n_words).alias("word")
    )
    nonzero_words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(term & 63))) AS bits")
    ).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _with_idf_weights(
    postings_df: DataFrame, corpus_df: DataFrame, n_docs: int
) -> DataFrame:
    """Weight each posting by IDF times its term frequency in the item, dropping those that cannot affect a score."""
    doc_freq_df = materialize(
        corpus_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    weight = F.expr(
        f"repeats * floor(1000 * ln({2 * n_docs + 2}D / (2 * count + 1)))"
    ).alias("weight")
    matched_df = attach(
        postings_df, doc_freq_df, ["term"], how="inner", spread_by=["item"]
    )
    return materialize(
        matched_df.select("part", "item", "term", weight).filter("weight > 0")
    )


def _top_k_per_task(
    corpus_df: DataFrame,
    index: ItemIndex,
    bm25: Bm25,
    k: int,
    n_docs: int,
    n_terms: int,
) -> DataFrame:
    """Score the documents against the index and return each task's top ``k`` per item."""
    get_index = broadcast(corpus_df.sparkSession, index)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_index = get_index()
        top_k = TopKDocuments(local_index.items, k)
        for chunk in iter_chunks(batches, BLOCK_CELLS):
            terms_per_doc = chunk["terms"].value_lengths().to_numpy()
            doc_ids = chunk["id"].to_numpy()
            norms = bm25.length_norms(chunk["n_terms"].to_numpy(), n_docs, n_terms)
            saturated_tf = bm25.saturated(
                chunk["counts"].flatten().to_numpy(), np.repeat(norms, terms_per_doc)
            )
            for block, scores in local_index.scores(
                terms_per_doc, chunk["terms"].flatten().to_numpy(), saturated_tf
            ):
                top_k.offer(doc_ids[block], scores)
        yield top_k.rows()

    return map_batches(
        corpus_df.filter("id IS NOT NULL AND size(terms) > 0"), score_partition, _HITS
    )


def _merged(task_hits_df: DataFrame, k: int) -> DataFrame:
    def keep_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("score"), "doc_id")
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)

    salted_df = task_hits_df.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
    return materialize_large_stage(
        keep_top_k(keep_top_k(salted_df, "item", "group"), "item").drop("group")
    )


def search_top_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items_df`` must have ``item_id`` and ``text``. ASCII letters are lowercased, and terms are split on ASCII
    whitespace and punctuation. Terms are compared by 64-bit hash and weighted by their frequency in the item. Ranks
    start at 1, and ties go to the smaller document id, which must be an integer.

    A null or empty text has no terms, so it never matches and is excluded from the corpus statistics. Long texts
    are not truncated. A document with a null id contributes to the statistics but is not returned, and duplicate
    documents are ranked separately. Items are deduplicated, but different texts with the same or a null item id are
    ranked separately. Other columns are ignored, and empty input gives empty output.
    """
    if k < 1:
        raise ValueError("at least one document per item must be asked for")
    distinct_items_df = items_df.select(
        "item_id", sanitize_text("text").alias("text")
    ).distinct()
    numbered_items_df = materialize(
        distinct_items_df.withColumn("item", F.monotonically_increasing_id())
    )
    postings_df = _build_postings(numbered_items_df, k)
    term_filter = _build_bitset(postings_df, min(postings_df.count() + 1, FILTER_WORDS))
    corpus_df = _compute_term_counts(
        docs_df.select(sanitize_text(text_col), column(id_col).cast("long")),
        term_filter,
    )
    n_docs, n_terms = corpus_df.agg(F.count("*"), F.sum("n_terms")).first()
    weighted_df = _with_idf_weights(postings_df, corpus_df, n_docs)

    hit_dfs = [create_literal_df(docs_df.sparkSession, [], f"{_HITS}, rank int")]
    for (part,) in weighted_df.select("part").distinct().collect():
        index = ItemIndex.of(
            weighted_df.filter(F.col("part") == part).drop("part").toArrow()
        )
        hit_dfs.append(
            _merged(_top_k_per_task(corpus_df, index, bm25, k, n_docs, n_terms), k)
        )
    return (
        reduce(DataFrame.union, hit_dfs)
        .join(numbered_items_df, "item")
        .select("item_id", "rank", "doc_id", "score")
    )
