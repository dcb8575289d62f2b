"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.joins import lookup_join
from lakeworks.sources.workspace import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("is_parent").alias("is_root"), F.count("*").alias("edges")
    )
    return (
        node_stats.filter((F.col("is_root") == 0) & (F.col("edges") > 1)).count() == 0
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for the graph with undirected edges ``(first, second)``.

    Each component is identified by its smallest node, which has no row of its own. The number of iterations is
    logarithmic in the length of the longest path.
    """
    directed = pairs.select(
        F.greatest("first", "second").alias("node"),
        F.least("first", "second").alias("parent"),
    )
    edges = materialize(directed.filter(F.col("node") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct())
    return edges.withColumnRenamed("parent", "component")
