"""Document clustering by exact duplicates and connected components."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm.frames import materialize_large_stage
from rentloom.operators.joins import attach
from rentloom.storage.scratch import materialize


def find_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return the rows whose ``digest`` is shared by multiple ``id`` values, adding the smallest as ``first_id``."""
    groups_df = df.groupBy("digest").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("n_rows"),
    )
    groups_df = materialize(groups_df.filter("first_id < last_id").drop("last_id"))
    return materialize(
        attach(
            df,
            groups_df.drop("n_rows"),
            ["digest"],
            how="inner",
            spread_by=["id"],
            key_sizes=groups_df,
        )
    )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that violate the star structure: those with a smaller neighbour and degree above one."""
    endpoints_df = edges.select(
        F.explode(F.array("node", "parent")).alias("junction"), "parent"
    )
    nodes_df = endpoints_df.groupBy("junction").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("n_rows")
    )
    return materialize(nodes_df.filter("lowest < junction AND n_rows > 1"))


def _with_min_neighbor(
    edges: DataFrame, junctions: DataFrame, join_key: str
) -> DataFrame:
    lookup_df = junctions.withColumnRenamed("junction", join_key)
    return attach(
        edges,
        lookup_df.drop("n_rows"),
        [join_key],
        spread_by=["node", "parent"],
        key_sizes=lookup_df,
    )


def _large_star(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    return _with_min_neighbor(edges, junctions, "parent").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    return _with_min_neighbor(edges, junctions, "node").selectExpr(
        "if(parent > lowest, parent, node) AS node",
        "coalesce(lowest, parent) AS parent",
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given (``id``, ``label``) edges, return each ``id`` with the smallest ID in its component as ``label``.

    The smallest ID of each component is omitted from the result. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until every component is a star. Each step's edges are materialised in the shared directory,
    and high-degree nodes are salted to avoid skew.
    """
    edges = pairs_df.selectExpr(
        "greatest(id, label) AS node", "least(id, label) AS parent"
    ).filter("node > parent")
    star_steps = cycle([_large_star, _small_star])
    while True:
        edges = materialize_large_stage(edges.distinct())
        if (junctions := _find_non_star_nodes(edges)).isEmpty():
            return edges.toDF("id", "label")
        edges = next(star_steps)(edges, junctions)
