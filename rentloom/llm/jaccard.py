"""Exact Jaccard similarity self-join on word shingle sets, using size-banded tiles and bitmap signatures.

1. Deduplicate identical sets and apply prefix filtering: similar sets must share one of their rarest shingles.
2. Pick one document per prefix shingle as its pivot. Two similar sets therefore have a pivot in common, and their
   sizes fall in the same or adjacent bands. Each (pivot, band) blocking key defines a cell. A positional filter
   excludes a set from a common shingle's cell if too few shingles follow that one to reach the threshold.
3. Split cells into tiles of bounded size. Within a tile, the Hamming distance between two signatures gives an upper
   bound on their overlap. Only candidate texts are fetched and verified by intersecting their sorted shingle arrays.

No step materializes all pairs of a cell. A large cluster of near-duplicates is first connected in probe tiles that
share a few replicated documents; only members outside its largest component are then compared with all the others.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.sql import column
from rentloom.llm.arrays import coalesce_arrays, find_run_boundaries
from rentloom.llm.batches import (
    Columns,
    broadcast,
    iter_chunks,
    map_batches,
    map_groups,
)
from rentloom.llm.components import connected_components, find_exact_duplicates
from rentloom.llm.frames import (
    ORIGINAL_ROW_COL,
    prefiltered_join,
    restore_input_columns,
    nest_input_columns,
    materialize_large_stage,
    sanitize_text,
)
from rentloom.llm.jaccard_tiles import (
    SHINGLES_PER_SPARE,
    SPARE_SHINGLES,
    TILE_COLUMNS,
    Similarity,
    all_links,
    partition_postings,
    screen,
    shared_postings,
    iter_shingle_sets,
    signatures,
    spanning_links,
)
from rentloom.operators.joins import attach
from rentloom.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maximum number of common shingles to broadcast, at 12 bytes each. Affects performance only, never the result.
COMMON_SHINGLES = 1_000_000
# Shingles per counting batch. A shingle is only detected as common if it repeats within a batch.
COUNTED_TOGETHER = 2_000_000
# A tile holds one or two blocks of a cell. These are the target block sizes; long documents mean fewer per block.
BLOCK_DOCUMENTS = 4096
BLOCK_SHINGLES = 1_000_000
# Ratio of block size to probe tile size, and the approximate maximum number of documents per probe tile.
_SCOUTING_TILES_PER_BLOCK = 4
_SCOUTING_DOCUMENTS = 128
_DOCUMENTS_PER_SCOUT = 8
# Target number of rare prefix shingle postings sorted per shard.
SHARD_POSTINGS = 500_000

_SIGNATURES = (
    "id long, size long, digest binary, bitmap binary, n_needed int, n_leading int, n_rare int, "
    "rare array<long>, common array<long>"
)


def _find_common_shingles(
    texts: DataFrame, width: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and their log-scale document frequency levels."""

    def count_repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shingle_sets = (
            shingles
            for batch in batches
            for shingles in iter_shingle_sets(batch["text"].unique(), width)
        )
        for shingles in coalesce_arrays(shingle_sets, COUNTED_TOGETHER):
            shingles.sort()
            repeats = shingles[1:][shingles[1:] == shingles[:-1]]
            bounds = find_run_boundaries(repeats)
            yield {"shingle": repeats[bounds[:-1]], "n": np.diff(bounds) + 1}

    partial_counts = map_batches(
        texts.select("text"), count_repeated_shingles, "shingle long, n long"
    )
    counts = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    # Subdivide each log2 bucket by the low hash bits so that the cutoff can land close to the limit.
    level = F.floor(F.log2("n")) * 64 + F.pmod("shingle", 64)
    levels = materialize_large_stage(
        counts.filter("n > 3").select("shingle", level.cast("int").alias("level"))
    )
    cutoff_level, running_total = 0, 0
    for value, n in sorted(levels.groupBy("level").count().collect(), reverse=True):
        if (running_total := running_total + n) > limit:
            cutoff_level = value
            break
    selected = levels.filter(F.col("level") > cutoff_level).toArrow().sort_by("shingle")
    return selected["shingle"].to_numpy(), (selected["level"].to_numpy() // 64).astype(
        np.uint8
    )


class _SimilarityJoin:
    """Holds a corpus's materialized signatures, its exact duplicates, and the cell assignments of its distinct sets."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        id_col: str,
        text_col: str,
        common_shingles: int,
    ):
        self.similarity = similarity
        self.texts = docs.select(
            sanitize_text(text_col).alias("text"),
            column(id_col).cast("long").alias("id"),
        )
        get_common_shingles = broadcast(
            docs.sparkSession,
            _find_common_shingles(
                self.texts, similarity.shingle_words, common_shingles
            ),
        )

        def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            common, levels = get_common_shingles()
            return (
                signatures(chunk, similarity, common, levels)
                for chunk in iter_chunks(batches)
            )

        self.sets = materialize_large_stage(
            map_batches(self.texts, compute_signatures, _SIGNATURES)
        )
        valid_sets = self.sets.filter("id IS NOT NULL AND size > 0")
        self.copies = find_exact_duplicates(valid_sets.select("id", "digest")).filter(
            "id > first_id"
        )
        self.members = self._cell_members(
            prefiltered_join(valid_sets, self.copies, ["id", "digest"], "left_anti")
        )

    def _pivot_members(self, sets: DataFrame) -> DataFrame:
        """Return (pivot, id, size, leads, is_close) rows. ``leads`` marks sets that can be the smaller of a pair here.

        In a similar pair, the set whose prefix ends first shares more prefix shingles than it has spare ones.
        ``is_close`` flags such sets, to prune chance collisions, which become more frequent as the corpus grows.
        """
        n_postings = self.sets.agg(F.sum("n_rare")).first()[0] or 0
        n_shards = max(
            int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            n_postings // SHARD_POSTINGS,
        )
        blocks = map_batches(
            sets.select("rare", "id", "size", "n_needed", "n_leading"),
            lambda batches: (
                partition_postings(chunk, n_shards)
                for chunk in iter_chunks(batches, SHARD_POSTINGS)
            ),
            "block binary, shard int",
        )
        rare_postings = map_groups(
            blocks,
            "shard",
            shared_postings,
            "pivot long, id long, size long, leads boolean",
        )

        grouped_postings = rare_postings.unionByName(
            self._common_postings(sets)
        ).groupBy("pivot", "id", "size")
        max_unshared = F.expr(f"size * {100 - self.similarity.percent} div 100")
        min_shared = F.least(
            F.expr(f"{SPARE_SHINGLES + 1} + size div {SHINGLES_PER_SPARE}"),
            F.col("size") - max_unshared,
        )
        return (
            grouped_postings.agg(
                F.max("leads").alias("leads"), F.count("*").alias("n_shared")
            )
            .withColumn(
                "is_close",
                F.sum("n_shared").over(Window.partitionBy("id")) >= min_shared,
            )
            .dropna(subset=["pivot", "leads"])
        )

    def _common_postings(self, sets: DataFrame) -> DataFrame:
        """Return (pivot, id, size, leads) rows for the common prefix shingles, salting hot keys in the join.

        Applies a positional filter, since two sets have no overlap before their first shared shingle. ``leads`` is
        null if a set has too few shingles left to reach the threshold, even assuming the minimum size and position
        among the sets that lead with that shingle.
        """
        postings = (
            sets.select("*", F.posexplode("common"))
            .withColumn("place", F.expr("n_rare + pos"))
            .withColumn(
                "leads", F.expr("if(place < n_needed, place < n_leading, NULL)")
            )
            .selectExpr("col AS shingle", "id", "size", "place", "leads")
        )
        min_columns = {"pivot": "id", "least_size": "size", "least_place": "place"}
        pivots = postings.groupBy("shingle").agg(
            *[
                F.expr(f"min(if(leads, {source_col}, NULL)) AS {alias}")
                for alias, source_col in min_columns.items()
            ],
            F.count("*").alias("n_rows"),
        )
        pivots = materialize(pivots.filter("n_rows > 1"))
        max_overlap = F.col("size") - F.col("place")
        size_sum = F.col("size") + F.greatest(
            "least_size", max_overlap + F.col("least_place")
        )
        return attach(
            postings,
            pivots,
            ["shingle"],
            how="inner",
            spread_by=["id"],
            key_sizes=pivots,
        ).select(
            "pivot",
            "id",
            "size",
            F.when(
                self.similarity.reached(max_overlap, size_sum), F.col("leads")
            ).alias("leads"),
        )

    def _cell_members(self, sets: DataFrame) -> DataFrame:
        """Return (cell, id, leads, capacity, n_rows) rows. Each set is also replicated to the next lower size band."""
        max_set_size = F.pow(
            F.lit(100 / self.similarity.percent + 1e-6), F.col("cell_band") + 2
        )
        assignments = materialize_large_stage(
            self._pivot_members(sets)
            .withColumn(
                "band",
                F.floor(
                    F.log("size") / (math.log(100 / self.similarity.percent) + 1e-6)
                ),
            )
            .withColumn("cell_band", F.explode(F.array("band", F.col("band") - 1)))
            .select(
                F.xxhash64("pivot", "cell_band").alias("cell"),
                "id",
                F.expr("leads AND cell_band = band").alias("leads"),
                "is_close",
                F.least(
                    F.ceil(BLOCK_SHINGLES / max_set_size), F.lit(BLOCK_DOCUMENTS)
                ).alias("capacity"),
            )
        )
        cells = assignments.groupBy("cell").agg(
            F.count("*").alias("n_rows"),
            (F.max("leads") & F.max("is_close")).alias("may_link"),
        )
        cells = materialize(cells.filter("may_link AND n_rows > 1").drop("may_link"))
        return materialize(
            attach(
                assignments,
                cells,
                ["cell"],
                how="inner",
                spread_by=["id"],
                key_sizes=cells,
            )
        )

    def compare(
        self, tiles: DataFrame, verify: Callable[..., Iterator[Columns]], schema: str
    ) -> DataFrame:
        """Prefilter tile rows by bitmap signature, then fetch the texts of the remaining candidates and verify them."""
        tiles = materialize(tiles)
        if log.isEnabledFor(logging.INFO):
            log.info("screening %d signatures in tiles", tiles.count())
        tile_signatures = prefiltered_join(self.sets, tiles, ["id"], "inner").select(
            "bitmap", "size", *TILE_COLUMNS
        )
        tile_schema = "tile long, id long, leads boolean, side long, label long"
        candidates = materialize_large_stage(
            map_groups(
                tile_signatures,
                "tile",
                partial(screen, similarity=self.similarity),
                tile_schema,
            )
        )
        candidate_texts = prefiltered_join(
            self.texts, candidates, ["id"], "inner"
        ).select("text", *TILE_COLUMNS)
        return map_groups(
            candidate_texts, "tile", partial(verify, similarity=self.similarity), schema
        )

    def components(self) -> DataFrame:
        """Map each ``id`` to the minimum id of its connected component as ``label``, omitting the minimum itself."""
        edges = self.compare(
            _build_probe_tiles(self.members), spanning_links, "id long, label long"
        )
        labels = connected_components(edges.union(self.copies.select("id", "first_id")))
        split_cell_members = self.members.filter(_n_probe_tiles() > 1)
        if split_cell_members.isEmpty():
            return labels
        tiles = _build_block_pair_tiles(
            _with_largest_component(split_cell_members, labels)
        )
        return connected_components(
            labels.union(self.compare(tiles, spanning_links, "id long, label long"))
        )


def _n_probe_tiles() -> Column:
    return F.expr(
        f"ceil(n_rows / least(capacity / {_SCOUTING_TILES_PER_BLOCK}, {_SCOUTING_DOCUMENTS}))"
    )


def _build_probe_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each cell into tiles and replicate a few rows to all. Single-tile cells need no second pass."""
    n_blocks = _n_probe_tiles()
    id_hash = F.xxhash64("id")
    is_replicated = F.pmod(id_hash, _DOCUMENTS_PER_SCOUT * n_blocks) == 0
    blocks = F.when(is_replicated, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(F.pmod(id_hash, n_blocks))
    )
    return members.withColumn("block", F.explode(blocks)).selectExpr(
        "xxhash64(cell, block) AS tile", "id", "leads", "id AS side", "id AS label"
    )


def _with_largest_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label``, ``in_main`` (whether the row is in its cell's largest component) and that size as ``n_main``."""
    labelled = materialize(
        members.join(labels, "id", "left").withColumn(
            "label", F.coalesce("label", "id")
        )
    )
    cells = materialize(
        labelled.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "label")).alias("main"),
            F.sum("count").alias("n_rows"),
        )
    )
    return attach(
        labelled, cells.drop("n_rows"), ["cell"], spread_by=["id"], key_sizes=cells
    ).withColumns(
        {
            "in_main": F.col("label") == F.col("main.label"),
            "n_main": F.col("main.count"),
        }
    )


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a cell, except the pairs within its largest component."""
    return (
        members.filter("n_main < n_rows")
        .selectExpr(
            "*",
            "ceil((n_rows - n_main) / capacity) AS loose_blocks",
            "ceil(n_main / capacity) AS main_blocks",
        )
        .selectExpr(
            "*",
            "if(in_main, loose_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), loose_blocks)) AS block",
            "explode(sequence(0L, loose_blocks + if(in_main, 0, main_blocks) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(cell, least(block, other), greatest(block, other)) AS tile",
            "id",
            "leads",
            "if(block = other, id, block) AS side",
            "label",
        )
    )


def find_similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_shingles: int = COMMON_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum id of the connected component) per input row.

    Text is ASCII-lowercased and split on whitespace. Shingles are compared by 64-bit hash. A text shorter than
    the shingle width counts as a single shingle. A null or blank text has no shingles and matches nothing.

    Ids must be integers. A row with a null id matches nothing and gets a null component. Rows with the same id
    belong to the same component. Other columns are ignored, and empty input gives an empty result. ``docs`` is
    scanned several times, so it should be materialized.
    """
    join = _SimilarityJoin(docs, similarity, id_col, text_col, common_shingles)
    return (
        join.sets.select("id", "size")
        .join(join.components(), "id", "left")
        .selectExpr(
            "id AS doc_id", "size AS n_shingles", "coalesce(label, id) AS component_id"
        )
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_shingles: int = COMMON_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the exact duplicates that each set represents.

    Pairs are (``doc_id``, ``other_id``, ``n_shared``, ``n_union``); n near-duplicates can produce n^2 / 2 of them.
    Duplicates are (``doc_id``, ``first_id``). Edge cases are handled as in ``find_similar_groups``.
    """
    join = _SimilarityJoin(docs, similarity, id_col, text_col, common_shingles)
    tiles = _build_block_pair_tiles(
        join.members.selectExpr("*", "id AS label", "false AS in_main", "0 AS n_main")
    )
    pairs = join.compare(
        tiles, all_links, "doc_id long, other_id long, n_shared long, n_union long"
    )
    return (
        pairs.distinct(),
        join.copies.selectExpr("id AS doc_id", "first_id").distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_shingles: int = COMMON_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_similar_groups`` component, with its columns unchanged.

    Ties on id are broken by text order. Rows with a null id are always kept.
    """
    groups = find_similar_groups(
        docs,
        similarity,
        id_col=id_col,
        text_col=text_col,
        common_shingles=common_shingles,
    )
    id_counts = (
        groups.dropna().groupBy(F.col("doc_id").alias("id"), "component_id").count()
    )
    duplicate_ids = materialize(
        id_counts.filter("id > component_id OR count > 1").selectExpr(
            "id", "id = component_id AS stays"
        )
    )
    rows = nest_input_columns(docs, id=column(id_col).cast("long"))
    deduplicated = prefiltered_join(rows, duplicate_ids, ["id"], "left_anti").select(
        ORIGINAL_ROW_COL
    )
    if not (tied_ids := duplicate_ids.filter("stays")).isEmpty():
        first_row = F.min_by(
            ORIGINAL_ROW_COL,
            F.struct(F.col(ORIGINAL_ROW_COL)[text_col], F.to_json(ORIGINAL_ROW_COL)),
        ).alias(ORIGINAL_ROW_COL)
        deduplicated = deduplicated.union(
            prefiltered_join(rows, tied_ids, ["id"], "inner")
            .groupBy("id")
            .agg(first_row)
            .select(ORIGINAL_ROW_COL)
        )
    return restore_input_columns(deduplicated)
