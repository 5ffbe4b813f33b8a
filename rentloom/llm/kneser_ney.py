"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for corpus-scale perplexity scoring.

Training counts the words, then the highest-order n-grams, and derives each lower order from the one above with one
more shuffle. Tasks pre-aggregate their counts before every shuffle, and the n-grams of a frequent context are spread
across all shards. Scoring needs no shuffle as long as every worker can memory-map the tables. Tables above a size
threshold stay partitioned and the lookups are shuffled to them instead; both paths give the same scores.

Each shard is aggregated in memory by one task, so the shard count grows with the corpus. Partitioning directly by
shard would produce ever smaller shuffle blocks and ever more files. Counts are partitioned by shard range instead,
and the task that receives a range splits it into shards and writes one file per table.
"""

import logging
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.llm.batches import Columns, make_chunked_udf, map_batches
from rentloom.llm.excerpts import fetch_excerpts, assign_batches, map_with_excerpts
from rentloom.llm.frames import (
    ORIGINAL_ROW_COL,
    restore_input_columns,
    nest_input_columns,
    materialize_large_stage,
    sanitize_text,
    with_struct_fields,
)
from rentloom.llm.hash_arrays import (
    MmapTableReader,
    TableReader,
    distribute_directories,
    create_directory,
    qualify_path,
)
from rentloom.llm.ngram_tables import FIRST_WORD, LanguageModel, ShardLayout
from rentloom.llm.packed import unpack_blocks
from rentloom.storage import files
from rentloom.storage.scratch import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)

# Target bytes of input text per n-gram shard. Small corpora use smaller shards to keep all cores busy.
SHARD_TEXT_BYTES = 7 << 20
MIN_SHARD_TEXT_BYTES = 1 << 19
# Maximum number of shard ranges that counts are split into per shuffle, and maximum number of shards per file.
FAN_OUT = 256
# A word is considered frequent if it alone could fill more than this fraction of a shard.
FREQUENT_SHARE = 1 / 8
# Lookups run in sorted order, so larger chunks touch each page of the tables less often.
SCORING_CHUNK_BYTES = 3 << 20
# Default size limit for memory-mapping the full tables on every executor. Each needs disk space for a local copy.
MAX_MAPPED_BYTES = 64 << 30

MANIFEST = "model.json"
RESULTS = ("n_tokens", "n_known", "base_score", "score", "perplexity")
_SCORES = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BLOCKS = "kind string, n int, shard int, block binary"


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate an order's three discounts from its counts of counts 1 to 4, using fixed defaults for sparse data."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = tuple(
            count
            - (count + 1)
            * scale
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        )
        if min(discounts) > 0:
            return discounts
    log.warning(
        "the n-gram counts %s give no usable discounts, so %s are used",
        list(counts_of_counts),
        _FALLBACK_DISCOUNTS,
    )
    return _FALLBACK_DISCOUNTS


def _create_model_dir(spark: SparkSession, model_dir: str | None) -> str:
    if model_dir is None:
        model_dir = create_scratch_folder(spark)
    elif files.exists(spark, f"{model_dir}/{MANIFEST}"):
        raise FileExistsError(f"{model_dir} already holds a model")
    return qualify_path(spark, model_dir)


def plan_shuffle_range_widths(n_shards: int) -> list[int]:
    """Return the shards per range for each shuffle. One covers ``FAN_OUT`` ** 2 shards; two cover ``FAN_OUT`` ** 3."""
    widths = [min(math.ceil(n_shards / FAN_OUT), FAN_OUT)]
    while widths[0] * FAN_OUT < n_shards:
        widths.insert(0, widths[0] * FAN_OUT)
    return widths


def _shuffle_and_write_shards(
    blocks: DataFrame, layout: ShardLayout, schema: str
) -> DataFrame:
    """Shuffle the blocks to the tasks that write their files, and return the output of ``ShardLayout.store``."""
    partition_cols = ["kind", "n", "shard"]
    for width, next_width in pairwise([*layout.widths, 1]):
        # A range that will be shuffled again need not be co-located, so salt it with one bucket per output file.
        salt_cols = (
            [F.pmod(F.xxhash64("block"), F.lit(n_files))]
            if (n_files := width // layout.widths[-1]) > 1
            else []
        )
        blocks = blocks.repartition(*partition_cols, *salt_cols).sortWithinPartitions(
            partition_cols
        )
        if width > 1:
            blocks = map_batches(
                blocks, partial(layout.deal_on, width=next_width), _BLOCKS
            )
    return map_batches(
        blocks.sortWithinPartitions(partition_cols), layout.store, schema
    )


def train(
    docs: DataFrame,
    order: int = 3,
    model_dir: str | None = None,
    *,
    text_col: str = "text",
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> LanguageModel:
    """Train a model on all n-grams in ``docs`` and save it to ``model_dir``, which must be accessible to all executors.

    By default the model is kept in shared scratch storage until the application or enclosing ``scratch_scope`` ends.
    Text is ASCII-lowercased, split on whitespace and terminated with an end token. Null text is treated as empty, and
    duplicate rows are counted each time. Empty input produces a model that assigns probability 1 to every text.

    A vocabulary larger than ``max_mapped_bytes`` is not replicated to the executors. The resulting model is the same.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text(text_col).alias("text"))
    n_texts, n_bytes = texts.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    min_shards = min(
        spark.sparkContext.defaultParallelism, n_bytes // MIN_SHARD_TEXT_BYTES
    )
    n_shards = max(n_bytes // SHARD_TEXT_BYTES + 1, min_shards)
    model_path = _create_model_dir(spark, model_dir)
    # Spark identifies distributed directories by basename only, so the name must be unique.
    layout = ShardLayout(
        f"{model_path}/{uuid.uuid4().hex}",
        order,
        n_shards,
        n_shards // 4 + 1,
        plan_shuffle_range_widths(n_shards),
    )
    create_directory(spark, layout.words_folder)
    create_directory(spark, layout.grams_folder)

    word_counts = map_batches(texts, layout.count_words, _BLOCKS)
    spectrum = _shuffle_and_write_shards(
        word_counts, layout, "shard int, count long, n_words long"
    )
    n_words, n_distinct, n_frequent = _compute_vocabulary_stats(spectrum, n_shards)
    layout = replace(layout, frequent_ids=FIRST_WORD + layout.word_shards * n_frequent)

    counts_of_counts = _build_ngram_tables(texts, layout, max_mapped_bytes)
    discounts = [
        estimate_discounts(counts_of_counts.get(n, [0])) for n in range(1, order + 1)
    ]

    model = LanguageModel(
        layout, n_texts, n_words + n_texts, n_distinct + (n_texts > 0), discounts
    )
    files.write_json(spark, f"{model_path}/{MANIFEST}", asdict(model))
    return model


@scratch_scope()
def _build_ngram_tables(
    texts: DataFrame, layout: ShardLayout, max_mapped_bytes: int
) -> dict[int, list[int]]:
    """Write the n-gram tables, highest order first, and return each order's counts of counts 1 to 4."""
    if distribute_directories(
        texts.sparkSession, [layout.words_folder], max_mapped_bytes
    ):
        blocks = map_batches(
            texts,
            lambda batches: layout.count_grams(batches, MmapTableReader()),
            _BLOCKS,
        )
    else:
        batched = assign_batches(texts, F.col("text"))
        word_excerpts = fetch_excerpts(
            batched, layout.catalog, layout.word_shards, layout.word_lookups
        )
        blocks = map_with_excerpts(
            batched,
            layout.catalog,
            word_excerpts,
            lambda batch, tables: layout.count_grams([batch], tables),
            _BLOCKS,
        )
    for _ in range(layout.order + 1):
        blocks = materialize_large_stage(
            _shuffle_and_write_shards(blocks, layout, _BLOCKS)
        )
    # Only one block remains, holding the four counts of counts for each order.
    last_block = blocks.select("block").toArrow()["block"]
    return (
        {n: counts for n, *counts in unpack_blocks(last_block).T.tolist()}
        if len(last_block)
        else {}
    )


@scratch_scope()
def _compute_vocabulary_stats(
    spectrum: DataFrame, n_shards: int
) -> tuple[int, int, int]:
    """Return the total word count, the vocabulary size, and the maximum number of frequent words in any shard."""
    spectrum = materialize_large_stage(spectrum)
    n_words, n_distinct = spectrum.agg(
        F.expr("sum(count * n_words)"), F.sum("n_words")
    ).first()
    frequent = spectrum.filter(
        F.col("count") > FREQUENT_SHARE * (n_words or 0) / n_shards
    )
    max_frequent_per_shard = (
        frequent.groupBy("shard")
        .agg(F.sum("n_words").alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )
    return n_words or 0, n_distinct or 0, max_frequent_per_shard or 0


def load(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load the model that ``train`` saved to ``model_dir``."""
    model_path = qualify_path(spark, model_dir)
    if (manifest := files.read_json(spark, f"{model_path}/{MANIFEST}")) is None:
        raise FileNotFoundError(f"{model_dir} holds no finished model")
    if "widths" not in manifest["layout"]:
        raise ValueError(
            f"the files of the model in {model_dir} have no index; train it again"
        )
    layout = ShardLayout(**manifest.pop("layout"))
    layout = replace(layout, stem=f"{model_path}/{layout.stem.rpartition('/')[2]}")
    return LanguageModel(layout, **manifest)


def _score_with_excerpts(
    docs: DataFrame, model: LanguageModel, text_col: str
) -> DataFrame:
    """Fetch the word ids and then the n-grams that each batch of texts needs, and score it from those entries only."""
    layout = model.layout
    text = sanitize_text(F.col(ORIGINAL_ROW_COL)[text_col])
    rows = assign_batches(nest_input_columns(docs), text)
    batched = rows.select(text.alias("text"), "row_no", "batch")
    word_excerpts = fetch_excerpts(
        batched, layout.catalog, layout.word_shards, layout.word_lookups
    )
    ngram_excerpts = fetch_excerpts(
        batched, layout.catalog, layout.n_shards, layout.gram_lookups, word_excerpts
    )

    def score_batch(batch: pa.RecordBatch, tables: TableReader) -> Iterator[Columns]:
        yield {"row_no": batch["row_no"], **model.score(batch["text"], tables)}

    scores = map_with_excerpts(
        batched,
        layout.catalog,
        word_excerpts.union(ngram_excerpts),
        score_batch,
        f"row_no long, {_SCORES}",
    )
    return restore_input_columns(
        rows.join(materialize_large_stage(scores), "row_no"), *RESULTS
    )


def with_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Add or overwrite the columns ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram model with add-0.1
    smoothing. All out-of-vocabulary words map to one token. Null text is treated as empty and has only the end token;
    long texts are not truncated. Duplicate rows get identical scores, and empty input gives an empty result. Texts
    from the training set score far better than unseen ones.

    A model larger than ``max_mapped_bytes`` is not replicated to the executors. The texts and their n-grams are
    shuffled instead, which gives the same scores.
    """
    if not distribute_directories(
        docs.sparkSession,
        [model.layout.words_folder, model.layout.grams_folder],
        max_mapped_bytes,
    ):
        return _score_with_excerpts(docs, model, text_col)

    def make_scorer() -> Callable[[pa.Array], Columns]:
        return partial(model.score, tables=MmapTableReader())

    return with_struct_fields(
        docs,
        make_chunked_udf(make_scorer, _SCORES, SCORING_CHUNK_BYTES)(
            sanitize_text(text_col)
        ),
    )
