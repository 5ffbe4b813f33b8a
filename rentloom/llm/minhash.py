"""Near-duplicate detection using LSH over min-max signatures, with every link verified on the full shingle sets.

1. Identical sets are deduplicated. Sets that match in a band share a bucket and become candidate pairs.
2. Each candidate is assigned to one bounded-size block along with its most likely matches. A tile is either one
   block or two blocks that share a bucket, so each pair falls in one tile no matter how many bands it shares.
3. Texts within a tile are compared exactly, and the tile emits a spanning forest instead of all matching pairs.

Bucket sizes are not capped. Before tiling, large buckets are reduced in two ways that lose no links: sets with too
many unique shingles are pruned, and clusters of near-duplicates are merged block by block so that their members
need not be compared with each other again.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.sql import column
from rentloom.llm.batches import Columns, iter_chunks, map_batches, map_groups
from rentloom.llm.components import connected_components, find_exact_duplicates
from rentloom.llm.frames import (
    prefiltered_join,
    restore_input_columns,
    nest_input_columns,
    materialize_large_stage,
    sanitize_text,
)
from rentloom.llm.jaccard_tiles import Similarity
from rentloom.llm.minmax_hashing import (
    Banding,
    confirmed_links,
    compute_set_signatures,
    shingle_holders,
)
from rentloom.operators.joins import attach, split_by_bloom_filter
from rentloom.storage.scratch import materialize

log = logging.getLogger(__name__)

NEAR_DUPLICATE = Similarity(shingle_words=5, percent=85)
# Buckets with more sets than this are treated as large. Like the block sizes, this only affects performance.
CROWD = 64
# Target number of shingles and approximate maximum number of documents per block.
BLOCK_SHINGLES = 500_000
BLOCK_DOCUMENTS = 4096


def _with_group_aggregates(
    df: DataFrame, key: str, *aggregates: str, having: str = "true"
) -> DataFrame:
    """Join group aggregates onto each row, keeping only groups that satisfy ``having``. Large groups are salted."""
    groups = materialize_large_stage(
        df.groupBy(key)
        .agg(F.count("*").alias("n_rows"), *map(F.expr, aggregates))
        .filter(having)
    )
    return attach(
        df,
        groups.drop("n_rows"),
        [key],
        how="inner",
        spread_by=["id"],
        key_sizes=groups,
    )


def _join_document_columns(members: DataFrame, doc_attributes: DataFrame) -> DataFrame:
    """Left join ``doc_attributes``, which must be unique on ``id``, once per document rather than once per bucket."""
    memberships = F.collect_list(F.struct(members.drop("id").columns)).alias("places")
    documents = (
        members.groupBy("id").agg(memberships).join(doc_attributes, "id", "left")
    )
    return documents.select(*doc_attributes.columns, F.inline("places"))


def _find_candidate_buckets(sets: DataFrame) -> DataFrame:
    """Return (bucket, id, size, label) rows for multi-set buckets, with ``n_rows`` and the minimum id as ``anchor``.

    Near-duplicates match in many bands, so small buckets with identical members are deduplicated.
    """
    entries = sets.select(
        F.explode("buckets").alias("bucket"), "id", "size", F.col("id").alias("label")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("anchor"), F.count("*").alias("n_rows")
    )
    buckets = materialize_large_stage(buckets.filter("n_rows > 1"))
    candidates, _ = split_by_bloom_filter(entries, buckets, ["bucket"])
    members = materialize_large_stage(
        attach(
            candidates,
            buckets,
            ["bucket"],
            how="inner",
            spread_by=["id"],
            key_sizes=buckets,
        )
    )
    small_buckets = (
        members.filter(F.col("n_rows") <= CROWD)
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct(members.columns[1:]))).alias("listed")
        )
        .groupBy("listed")
        .agg(F.min("bucket").alias("bucket"))
    )
    return materialize_large_stage(
        small_buckets.select("bucket", F.inline("listed")).union(
            members.filter(F.col("n_rows") > CROWD)
        )
    )


def _assign_primary_buckets(members: DataFrame) -> DataFrame:
    """Return one row per document. ``home`` is the minimum anchor of its largest buckets, to co-locate similar ones."""
    primary_bucket = F.expr(
        "min_by(anchor, struct(-floor(log(16, n_rows)), anchor)) AS home"
    )
    return materialize(
        members.groupBy("id", "label").agg(primary_bucket, F.max("size").alias("size"))
    )


def _assign_blocks(primary_buckets: DataFrame) -> DataFrame:
    """Hash-partition the documents of each primary bucket into blocks, returning (id, label, block) rows."""
    total_size_sql = f"sum(greatest(size, {BLOCK_SHINGLES // BLOCK_DOCUMENTS}))"
    with_block_counts = _with_group_aggregates(
        primary_buckets,
        "home",
        f"ceil({total_size_sql} / {BLOCK_SHINGLES}) AS n_blocks",
    )
    return with_block_counts.selectExpr(
        "id", "label", "xxhash64(home, pmod(xxhash64(id), n_blocks)) AS block"
    )


def _build_representative_tiles(members: DataFrame, seed: int) -> DataFrame:
    """Build single-block tiles from one representative document per bucket and component."""
    representative = F.min_by(
        F.struct("id", "size", "anchor", "n_rows"), F.xxhash64("id", F.lit(seed))
    ).alias("chosen")
    representatives = (
        members.groupBy("bucket", "label")
        .agg(representative)
        .select("label", "chosen.*")
    )
    return _assign_blocks(_assign_primary_buckets(representatives)).withColumn(
        "tile", F.col("block")
    )


def _build_covering_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of documents in the same bucket but different components.

    Large components get dedicated blocks. A bucket's largest component is only paired with blocks that contain
    documents from other components.
    """
    primary_buckets = _with_group_aggregates(
        _assign_primary_buckets(members), "label", "count(*) AS n_united"
    )
    primary_buckets = primary_buckets.withColumn(
        "home", F.expr(f"if(n_united > {CROWD}, xxhash64(home, label), home)")
    )
    assignments = members.select("bucket", "id").join(
        _assign_blocks(primary_buckets), "id"
    )
    component_sizes = members.groupBy("bucket", "label", "n_rows").count()
    largest_components = materialize(
        component_sizes.groupBy("bucket", "n_rows").agg(
            F.expr("max(struct(count, label)).label AS main")
        )
    )
    assignments = materialize_large_stage(
        attach(
            assignments,
            largest_components,
            ["bucket"],
            spread_by=["id"],
            key_sizes=largest_components,
        ).selectExpr("bucket", "id", "label", "block", "label = main AS in_main")
    )
    target_blocks = assignments.groupBy("bucket", F.col("block").alias("host")).agg(
        F.min("in_main").alias("only_main")
    )
    target_blocks = materialize(
        target_blocks.selectExpr(
            "bucket",
            "host",
            "explode(if(only_main, array(false), array(false, true))) AS in_main",
        )
    )
    block_pairs = attach(
        assignments, target_blocks, ["bucket", "in_main"], how="inner", spread_by=["id"]
    )
    tile_sql = "xxhash64(least(block, host), greatest(block, host)) AS tile"
    return block_pairs.selectExpr("id", "label", "block", tile_sql).distinct()


class _ComponentLinker:
    """Tracks the current component ``labels`` and the ``members`` of buckets that may still produce a link."""

    def __init__(self, texts: DataFrame, sets: DataFrame, similarity: Similarity):
        self.texts = texts
        self.sets = sets
        self.similarity = similarity
        valid_sets = sets.filter("id IS NOT NULL AND size > 0")
        duplicates = find_exact_duplicates(valid_sets.select("id", "digest")).filter(
            "id > first_id"
        )
        self.labels = duplicates.selectExpr("id", "first_id AS label")
        self.members = _find_candidate_buckets(
            prefiltered_join(valid_sets, duplicates, ["id", "digest"], "left_anti")
        )

    def components(self) -> DataFrame:
        """Return each ``id`` that is not the minimum of its component, with that minimum as ``label``."""
        if not self._crowded().isEmpty():
            self._dismiss_loners()
            self._unite_families()
        self._link(_build_covering_tiles(self.members))
        return self.labels

    def _crowded(self) -> DataFrame:
        return self.members.filter(F.col("n_rows") > CROWD)

    def _link(self, tiles: DataFrame) -> None:
        tiles = materialize_large_stage(tiles)
        if log.isEnabledFor(logging.INFO):
            log.info("comparing %d texts in tiles", tiles.count())
        tile_texts = prefiltered_join(self.texts, tiles, ["id"], "inner").select(
            "text", "tile", "block", "label"
        )
        links = map_groups(
            tile_texts,
            "tile",
            partial(confirmed_links, similarity=self.similarity),
            "id long, label long",
        )
        self.labels = connected_components(self.labels.union(links))

    def _dismiss_loners(self) -> None:
        """Prune sets that cannot reach the similarity threshold with even the best possible match in their bucket.

        Boilerplate inflates buckets with texts that have little else in common. A shingle that is unique among the
        sets in large buckets cannot appear in any intersection between them, which bounds their overlap. The bound
        applies to any bucket made up entirely of those sets.
        """
        ids = materialize(self._crowded().select("id").distinct())
        texts = prefiltered_join(self.texts, ids, ["id"], "inner").select("text", "id")
        find_owners = partial(shingle_holders, width=self.similarity.shingle_words)
        by_shingle = map_batches(texts, find_owners, "shingle long, id long").groupBy(
            "shingle"
        )
        unique_counts = (
            by_shingle.agg(F.expr("if(count(*) = 1, min(id), NULL) AS id"))
            .groupBy("id")
            .agg(F.count("*").alias("n"))
        )
        row_counts = (
            prefiltered_join(self.sets.select("id"), ids, ["id"], "inner")
            .groupBy("id")
            .count()
        )
        # Use 0 for duplicate ids, since their unique-shingle count cannot be attributed to any single row.
        unique_counts = materialize_large_stage(
            row_counts.join(unique_counts, "id", "left").selectExpr(
                "id", "if(count = 1, coalesce(n, 0), 0) AS n_own"
            )
        )
        bound_exprs = (
            "min(size) AS least_size",
            "min(n_own) AS least_own",
            "count(n_own) < count(*) AS has_outsider",
        )
        with_bounds = _with_group_aggregates(
            _join_document_columns(self.members, unique_counts), "bucket", *bound_exprs
        )
        max_overlap = F.col("size") - F.col("n_own")
        min_size_sum = F.col("size") + F.greatest(
            "least_size", max_overlap + F.col("least_own")
        )
        candidates = with_bounds.filter(
            F.col("has_outsider") | self.similarity.reached(max_overlap, min_size_sum)
        )
        self.members = materialize_large_stage(candidates.select(self.members.columns))

    def _unite_families(self) -> None:
        """Link large buckets' representatives in single-block tiles, repeating while each round halves their count."""
        previous_count = math.inf
        for iteration in count():
            n_representatives = (
                self._crowded().select("bucket", "label").distinct().count()
            )
            if not 0 < n_representatives < previous_count / 2:
                return
            self._link(_build_representative_tiles(self._crowded(), iteration))
            large_buckets, small_buckets = map(
                self._relabelled,
                (self._crowded(), self.members.filter(F.col("n_rows") <= CROWD)),
            )
            unmerged_buckets = _with_group_aggregates(
                large_buckets,
                "bucket",
                "min(label) < max(label) AS is_divided",
                having="is_divided",
            )
            self.members, previous_count = (
                materialize_large_stage(
                    small_buckets.unionByName(unmerged_buckets.drop("is_divided"))
                ),
                n_representatives,
            )

    def _relabelled(self, members: DataFrame) -> DataFrame:
        return _join_document_columns(members.drop("label"), self.labels).withColumn(
            "label", F.coalesce("label", "id")
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    banding: Banding = Banding(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the connected component, and that document is the one kept. The threshold
    is inclusive. There are no false positives. The false negative rate per link is ``banding.miss_chance``: by
    default 2e-7 at the threshold and 2e-12 at a similarity of 0.9. Lower thresholds need more or shorter bands.

    ASCII letters are lowercased, and text is split on whitespace. Shingles are compared by 64-bit hash. A text
    shorter than the shingle width forms a single shingle, long texts are not truncated, and null or blank texts have
    no shingles or links. Ids must be integers. Rows with a null id have no links or component and are kept. Rows
    with the same id, including exact duplicates, share a component. Other columns are ignored, and empty input
    produces an empty result. ``docs`` is scanned several times, so it should be materialized.
    """
    if (miss_probability := banding.miss_chance(similarity.percent / 100)) > 1e-3:
        log.warning(
            "%s misses a link at the threshold with a chance of %.2g",
            banding,
            miss_probability,
        )
    texts = docs.select(
        sanitize_text(text_col).alias("text"), column(id_col).cast("long").alias("id")
    )

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            compute_set_signatures(chunk, similarity.shingle_words, banding)
            for chunk in iter_chunks(batches)
        )

    sets = materialize_large_stage(
        map_batches(
            texts,
            compute_signatures,
            "id long, size long, digest binary, buckets array<long>",
        )
    )
    return (
        sets.select("id", "size")
        .join(_ComponentLinker(texts, sets, similarity).components(), "id", "left")
        .selectExpr(
            "id AS doc_id", "size AS n_shingles", "coalesce(label, id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def deduplicate(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    banding: Banding = Banding(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with the input columns unchanged."""
    groups = find_near_duplicate_groups(
        docs, similarity, banding, id_col=id_col, text_col=text_col
    )
    duplicate_ids = materialize(groups.filter("NOT kept").selectExpr("doc_id AS id"))
    return restore_input_columns(
        prefiltered_join(
            nest_input_columns(docs, id=column(id_col).cast("long")),
            duplicate_ids,
            ["id"],
            "left_anti",
        )
    )
