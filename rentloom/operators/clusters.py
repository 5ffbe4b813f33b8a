"""Hierarchical clustering of dense grid cells, so that a radius search need not scan all of their points.

Each cluster stores its point count and bounding radius. Using the triangle inequality, a query can prune clusters
that are out of range, and count in bulk those that are fully in range but too far away to contain one of its
nearest neighbours. Only clusters on the search boundary or near the query location are expanded.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.joins import attach
from rentloom.operators.metrics import DistanceMetric
from rentloom.storage.scratch import is_broadcastable, materialize

# Point counts above which a cell, and then each of its clusters, is split.
CROWDED_CELL, CROWDED_CLUSTER = 1024, 64
# Distances are ranked in whole metres, so smaller clusters would be indistinguishable.
MIN_CELL_SIZE = 1.0
# Tolerance in metres, used to widen bounds against rounding errors.
_MARGIN = 1e-3


def join_nodes(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join query rows to a lookup with ``attach``, materializing them first if a salted join would read them twice."""
    return attach(
        df if is_broadcastable(lookup_df) else materialize(df),
        lookup_df,
        keys,
        how=how,
        spread_by=df.columns,
    )


@dataclass(frozen=True)
class Clusters:
    """A cluster tree: per level, each split ``_node`` with its child ``_clusters``, and all points by leaf node."""

    levels: Sequence[DataFrame]
    points: DataFrame
    radius: float
    metric: DistanceMetric

    @classmethod
    def build(
        cls,
        cells_df: DataFrame,
        keys: Sequence[str],
        radius: float,
        metric: DistanceMetric,
        k: int,
    ) -> "Clusters | None":
        """Recursively split dense cells for ``k``-nearest-neighbour search. Return None if no cell is dense."""
        points_df = cells_df.withColumn("_node", F.xxhash64(*keys)).drop(*keys)
        dense_cells_df = (
            points_df.groupBy("_node")
            .agg(F.count("*").alias("n_rows"))
            .filter(F.col("n_rows") > CROWDED_CELL)
        )
        if dense_cells_df.isEmpty():
            return None
        dense_cells_df = materialize(dense_cells_df)
        points_df = materialize(
            attach(
                points_df,
                dense_cells_df,
                ["_node"],
                spread_by=["there"],
                key_sizes=dense_cells_df,
            )
        )
        levels = []
        leaf_dfs = []
        cell_size = radius / 2
        should_split = F.col("n_rows").isNotNull()
        while True:
            leaf_dfs.append(
                points_df.filter(~should_split).drop("here", "n_rows", "_parent")
            )
            if (points_df := points_df.filter(should_split)).isEmpty():
                return cls(
                    levels,
                    materialize(reduce(DataFrame.unionByName, leaf_dfs)),
                    radius,
                    metric,
                )
            points_df = _assign_grid_nodes(points_df.drop("here", "n_rows"), cell_size)
            levels.append(_clusters(points_df, metric, k))
            cell_size /= 4
            should_split = (F.col("n_rows") > CROWDED_CLUSTER) & F.lit(
                cell_size >= MIN_CELL_SIZE
            )

    def visit(self, queries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return, for each query, a row per candidate point and a row with null ``there`` per bulk-counted cluster."""
        frontier_df = queries_df.withColumns(
            {
                "_node": F.xxhash64(*keys),
                "_bound": F.lit(float("inf")),
                "_whole": F.lit(0),
            }
        )
        separation = self.metric.separation
        distance = self.metric.distance
        is_within_radius = f"{separation} + there.reach < {self.radius - _MARGIN}D"
        # For a cluster fully in range, distance + core is an upper bound on the k-th nearest neighbour's distance.
        upper_bounds = f"transform(_clusters, there -> if({is_within_radius}, {distance} + there.core, NULL))"
        is_bulk_counted = (
            f"{is_within_radius} AND {distance} - there.span > _bound + {1 + _MARGIN}D"
        )
        for level_df in self.levels:
            frontier_df = (
                join_nodes(frontier_df, level_df, ["_node"], "left")
                .withColumn(
                    "_bound", F.expr(f"least(_bound, array_min({upper_bounds}))")
                )
                .withColumn("there", F.explode_outer("_clusters"))
                .filter(
                    f"there IS NULL OR {separation} - there.reach < {self.radius + _MARGIN}D"
                )
                .withColumn(
                    "_whole", F.expr(f"if({is_bulk_counted}, there.n_points, _whole)")
                )
                .withColumn(
                    "_node",
                    F.expr(f"if({is_bulk_counted}, NULL, coalesce(there.node, _node))"),
                )
                .drop("_clusters", "there")
            )
        candidates_df = join_nodes(frontier_df, self.points, ["_node"], "left").filter(
            "there IS NOT NULL OR _whole > 0"
        )
        return candidates_df.withColumn(
            "n_points", F.coalesce("n_points", "_whole")
        ).drop("_node", "_bound", "_whole")


def _assign_grid_nodes(points_df: DataFrame, cell_size: float) -> DataFrame:
    """Assign each point to a child node by grid cell, adding the node's ``n_rows`` and most central point, ``here``."""
    grid_coords = [F.floor(F.col(f"there.{axis}") / cell_size) for axis in "xy"]
    distance_to_centre = F.hypot(
        *[F.pmod(f"there.{axis}", F.lit(cell_size)) - cell_size / 2 for axis in "xy"]
    )
    assigned_df = points_df.withColumns(
        {"_parent": F.col("_node"), "_node": F.xxhash64("_node", *grid_coords)}
    )
    centres_df = assigned_df.groupBy("_node").agg(
        F.min_by("there", distance_to_centre).alias("here"),
        F.count("*").alias("n_rows"),
    )
    centres_df = materialize(centres_df)
    return materialize(
        attach(
            assigned_df,
            centres_df,
            ["_node"],
            spread_by=["there"],
            key_sizes=centres_df,
        )
    )


def _clusters(points_df: DataFrame, metric: DistanceMetric, k: int) -> DataFrame:
    """Return one row per parent node, listing each child cluster's centre, point count and bounding radii.

    ``reach`` is the radius under ``metric.separation`` and ``span`` the radius under ``metric.distance``. At least
    ``k`` points lie within ``core`` of the centre: the nearest point from each of ``k`` hash buckets.
    """
    bucket_sql = f"pmod(xxhash64(there), {k})"
    min_distances_sql = ", ".join(
        f"min(if({bucket_sql} = {n}, {metric.distance}, double('inf')))"
        for n in range(k)
    )
    clusters_df = points_df.groupBy("_parent", "_node", "here").agg(
        F.sum("n_points").alias("n_points"),
        F.expr(f"max({metric.separation}) AS reach"),
        F.expr(f"max({metric.distance}) AS span"),
        F.expr(
            f"least(array_max(array({min_distances_sql})), if(count(*) >= {k}, max({metric.distance}), NULL)) AS core"
        ),
    )
    cluster_struct = F.expr(
        "struct(here.*, _node AS node, n_points, reach, span, core)"
    )
    children_df = clusters_df.select(
        F.col("_parent").alias("_node"), cluster_struct.alias("cluster")
    )
    return materialize(
        children_df.groupBy("_node").agg(F.collect_list("cluster").alias("_clusters"))
    )
