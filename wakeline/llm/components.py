"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and skew from high-degree nodes is handled with partial aggregation
and salted joins. Every step is checkpointed to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import checkpoint_to_storage
from wakeline.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest reachable node.

    The smallest node of each component is omitted. Self-loops and edges with a null endpoint are ignored.
    """
    links = _canonicalize_edges(edges)
    while True:
        neighbourhoods = checkpoint_to_storage(_aggregate_neighbourhoods(links))
        if neighbourhoods.filter("least < parent AND degree > 1").count() == 0:
            return links.toDF("node", "component")
        large_star = lookup(
            links, neighbourhoods.select("parent", "least"), ["parent"], "inner"
        )
        links = _small_star(_canonicalize_edges(large_star.select("node", "least")))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, orienting each from the larger ``node`` to the smaller ``parent``."""
    valid = edges.toDF("one", "other").filter("one != other")
    return checkpoint_to_storage(
        valid.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )


def _aggregate_neighbourhoods(links: DataFrame) -> DataFrame:
    """Return each node (as ``parent``), the minimum of itself and its neighbours, and its degree."""
    endpoints = links.select(
        F.explode(F.array("node", "parent")).alias("end"), "parent"
    )
    return (
        endpoints.groupBy("end")
        .agg(F.min("parent"), F.count("*"))
        .toDF("parent", "least", "degree")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its parents to its smallest parent."""
    min_parents = links.groupBy("node").agg(
        F.min("parent").alias("least"), F.count("*").alias("n_parents")
    )
    joined = lookup(
        links,
        checkpoint_to_storage(min_parents.filter("n_parents > 1").drop("n_parents")),
        ["node"],
    )
    new_endpoint = F.when(F.col("parent") > F.col("least"), F.col("least")).otherwise(
        F.col("node")
    )
    return _canonicalize_edges(joined.select(new_endpoint, "parent"))
