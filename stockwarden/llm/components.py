"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.operators.skew import join_lookup
from stockwarden.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in a two-column edge list.

    The root is the smallest node of the component. Neighbours are aggregated to their minimum and
    never collected into a list, so there is no limit on node degree.
    """
    pairs_df = edges_df.toDF("one", "other").filter("one != other")
    directed_df = materialize(
        pairs_df.select(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("root"),
        )
    )
    while not _is_star_forest(directed_df):
        directed_df = materialize(_small_star(materialize(_large_star(directed_df))))
    return directed_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node points to one root and no root has an outgoing edge."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("up")).union(
        edges_df.select("root", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("up").alias("up"), F.count("*").alias("degree")
    )
    return degrees_df.filter("up > 0 AND degree > 1").count() == 0


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(
        edges_df, _find_min_neighbours(edges_df).toDF("root", "least"), ["root"]
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_lookup(edges_df, _find_min_neighbours(edges_df), ["node"])
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
