"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.frames import prepare_skew_join
from tapeloom.llm.scratch import ScratchDir


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Each step is an aggregation and a join, so no single task collects all
    neighbours of a high-degree node, and a path graph converges in a logarithmic number of steps.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = scratch.table(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = scratch.table(_small_star(_large_star(edges)))
        scratch.drop(previous_edges)
    return edges


def _find_min_roots(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest neighbour, if the neighbour is smaller."""
    joined_df = edges.join(
        _find_min_roots(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(_find_min_roots(edges), "node")
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node has exactly one root, and no root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) as (id, as_node, as_root)"
    )
    return (
        roles.groupBy("id")
        .agg((F.sum("as_node") + F.max("as_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
