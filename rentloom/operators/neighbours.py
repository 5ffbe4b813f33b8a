"""Radius joins and k-nearest-neighbour searches, implemented as equi-joins on square grid cells."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from rentloom.functions.geometry import has_valid_location
from rentloom.operators.clusters import Clusters, join_nodes
from rentloom.operators.joins import attach
from rentloom.operators.metrics import PROJECTED_METRIC, DistanceMetric
from rentloom.storage.scratch import materialize

N_NEAREST = 3

_CELL_AXES = {"_cell_x": "x", "_cell_y": "y"}


def get_building_locations(listings: DataFrame) -> DataFrame:
    """Return each distinct valid (``building_id``, ``lon``, ``lat``) with its ``n_listings``."""
    located = listings.filter(F.col("building_id").isNotNull() & has_valid_location())
    return located.groupBy("building_id", "lon", "lat").agg(
        F.count("*").alias("n_listings")
    )


def collapse_colocated_points(
    points: DataFrame, point_id_col: str, k: int = N_NEAREST
) -> DataFrame:
    """Keep the ``k`` lowest ids at each coordinate, since only those can rank among the k nearest.

    The first row holds the coordinate's total count in ``n_points``, so counts stay exact while a heavily
    duplicated coordinate produces at most k pairs per neighbour.
    """
    located = points.filter(has_valid_location())
    row_number = F.row_number().over(
        Window.partitionBy("lon", "lat").orderBy(point_id_col)
    )
    top_k = located.withColumn("_place", row_number).filter(F.col("_place") <= k)
    with_counts = top_k.join(located.groupBy("lon", "lat").count(), ["lon", "lat"])
    return with_counts.withColumn("n_points", F.expr("if(_place = 1, count, 0)")).drop(
        "_place", "count"
    )


@dataclass(frozen=True)
class PointGrid:
    """A grid-based spatial index for radius searches, reusable across location tables.

    The cell width equals the search diameter, and each point is replicated to the four cells its search circle
    overlaps. A location therefore joins only on its own cell and matches every point in range exactly once.
    """

    cells: DataFrame
    radius: float
    metric: DistanceMetric
    clusters: Clusters | None

    @classmethod
    def build(
        cls, points: DataFrame, radius: float, metric: DistanceMetric = PROJECTED_METRIC
    ) -> "PointGrid":
        """Index the points that have a valid ``lon`` and ``lat``, preserving their other columns.

        The optional ``n_points`` column gives the number of points each row represents (1 by default).
        """
        if "n_points" not in points.columns:
            points = points.withColumn("n_points", F.lit(1))
        cells = (
            metric.locate(points.filter(has_valid_location()))
            .withColumnRenamed("here", "there")
            .drop("lon", "lat")
        )
        for name, axis in _CELL_AXES.items():
            first, last = (
                f"floor((there.{axis} + {offset}D) / {2 * radius}D)"
                for offset in (-radius, radius)
            )
            cells = cells.withColumn(
                name, F.expr(f"explode(sequence({first}, {last}))")
            )
        cells = materialize(cells)
        return cls(
            cells,
            radius,
            metric,
            Clusters.build(cells, list(_CELL_AXES), radius, metric, N_NEAREST),
        )

    def pairs(self, locations: DataFrame, entity_col: str) -> DataFrame:
        """Return one row per (location, point) pair strictly within the radius, with the rounded ``distance``."""
        candidates = join_nodes(
            self._located(locations, entity_col), self.cells, list(_CELL_AXES), "inner"
        )
        return self._in_range(candidates)

    def leading_pairs(self, locations: DataFrame, entity_col: str) -> DataFrame:
        """Return the ``pairs`` that ``select_k_nearest`` needs. Null-distance rows count the rest in ``n_points``."""
        if self.clusters is None:
            return self.pairs(locations, entity_col)
        return self._in_range(
            self.clusters.visit(self._located(locations, entity_col), list(_CELL_AXES))
        )

    def _located(self, locations: DataFrame, entity_col: str) -> DataFrame:
        cell_cols = {
            name: F.expr(f"floor(here.{axis} / {2 * self.radius}D)")
            for name, axis in _CELL_AXES.items()
        }
        return self.metric.locate(
            locations.select(entity_col, "lon", "lat").filter(has_valid_location())
        ).withColumns(cell_cols)

    def _in_range(self, candidates: DataFrame) -> DataFrame:
        # The coalesce keeps cluster summary rows, which have no position. It also stops Spark from inferring a null
        # check and pushing it down to the scan, which would project every listing instead of every distinct location.
        return (
            candidates.filter(f"coalesce({self.metric.separation}, 0) < {self.radius}D")
            .withColumn("distance", F.expr(f"bigint(rint({self.metric.distance}))"))
            .drop("here", "there", *_CELL_AXES)
        )


def keep_closest_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate (entity, point) pairs, keeping the minimum distance across the entity's locations."""
    return pairs.groupBy(*pairs.drop("lon", "lat", "distance").columns).agg(
        F.min("distance").alias("distance")
    )


def select_k_nearest(
    pairs: DataFrame, entity_col: str, point_id_col: str, k: int = N_NEAREST
) -> DataFrame:
    """Return each entity's ``k`` nearest pairs with their ``distance_rank`` and the total count ``n_in_range``.

    Ties are broken by the lower point id. A single aggregation maintains a top-k heap and a count, so the pairs
    are computed only once and each task shuffles at most k of them per entity.
    """
    sort_cols = ["distance", point_id_col]
    payload_cols = [
        name
        for name in pairs.columns
        if name not in (entity_col, *sort_cols, "lon", "lat", "n_points")
    ]
    pair = F.when(F.col("distance").isNotNull(), F.struct(*sort_cols, *payload_cols))
    top_k = F.sort_array(InternalFunction.collect_top_k(pair, k, reverse=True))
    return (
        pairs.groupBy(entity_col)
        .agg(top_k.alias("leading"), F.sum("n_points").alias("n_in_range"))
        .select(
            entity_col, "n_in_range", F.posexplode("leading").alias("place", "pair")
        )
        .selectExpr(entity_col, "pair.*", "place + 1 AS distance_rank", "n_in_range")
    )


def ranked_column_names(*patterns: str, k: int = N_NEAREST) -> list[str]:
    """Expand patterns such as 'price_{}' into column names for ranks 1 to ``k``, ordered by rank."""
    return [pattern.format(rank) for rank in range(1, k + 1) for pattern in patterns]


def pivot_nearest(
    ranked: DataFrame, entity_col: str, columns: Sequence[str], k: int = N_NEAREST
) -> DataFrame:
    """Pivot ``select_k_nearest`` output to ``<column>_1`` .. ``<column>_<k>`` and ``n_in_range``, and materialize."""
    pivot_exprs = [
        F.expr(f"max(if(distance_rank = {rank}, {name}, NULL)) AS {name}_{rank}")
        for rank in range(1, k + 1)
        for name in columns
    ]
    return materialize(
        ranked.groupBy(entity_col).agg(
            *pivot_exprs, F.max("n_in_range").alias("n_in_range")
        )
    )


def join_nearest_features(
    listings: DataFrame, features: DataFrame, entity_col: str
) -> DataFrame:
    """Join per-entity features to listings. ``n_in_range`` is 0 if nothing is in range, null if the key is null."""
    enriched = attach(listings, features, [entity_col])
    return enriched.withColumn(
        "n_in_range", F.expr(f"if({entity_col} IS NULL, NULL, coalesce(n_in_range, 0))")
    )
