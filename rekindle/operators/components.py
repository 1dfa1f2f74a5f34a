"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.operators.joins import lookup_join
from rekindle.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in two-column ``edges`` with the minimum node id of its ``component``."""
    endpoint_cols = edges.columns
    canonical_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    canonical_edges = materialize(
        canonical_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    # Most nodes are leaves attached to one lower node. Exclude them from the iterations and reattach them afterwards.
    leaf_nodes = _count_lower_neighbours(canonical_edges).filter(F.col("links") == 1)
    flagged_edges = materialize(
        lookup_join(canonical_edges, leaf_nodes, "high", how="left")
    )
    leaf_edges = flagged_edges.filter(F.col("links").isNotNull()).select("high", "low")
    core_edges = flagged_edges.filter(F.col("links").isNull()).select("high", "low")
    while not _count_lower_neighbours(core_edges).filter(F.col("links") > 1).isEmpty():
        core_edges = materialize(_small_star(_large_star(core_edges)))
    star_edges = materialize(_large_star(core_edges.union(leaf_edges)))
    return star_edges.union(star_edges.select("low", "low").distinct()).toDF(
        "node", "component"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    parents = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("parent")
    )
    return lookup_join(edges, parents, "low", how="left").select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, parents, "high")
        .select(child.alias("high"), F.col("parent").alias("low"))
        .distinct()
    )


def _count_lower_neighbours(edges: DataFrame) -> DataFrame:
    """Return the degree (``links``) of each node that has a lower neighbour. If all are 1, only stars remain."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high_end", "high"))
        .groupBy("high")
        .agg(F.max("is_high_end").alias("has_lower"), F.count("*").alias("links"))
        .filter(F.col("has_lower") == 1)
    )
