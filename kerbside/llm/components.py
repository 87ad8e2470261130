"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from kerbside.operators.joins import join_lookup
from kerbside.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to `root`, its component's minimum node.

    The iteration count is logarithmic in the longest path length. Each iteration is materialized,
    and a node's neighbours are never collected in a single task.
    """
    edges_df = pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = _large_stars(_small_stars(edges_df))
    return edges_df.withColumnRenamed("other", "root")


def _small_stars(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_lookup(
        edges_df, _min_neighbours(edges_df), ["node"], "inner", spread_by="other"
    )
    relinked_df = joined_df.selectExpr("if(other = least, node, other)", "least")
    return materialize(relinked_df.toDF("node", "other").distinct())


def _large_stars(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if smaller than the node."""
    min_neighbours_df = _min_neighbours(edges_df).toDF("other", "least")
    joined_df = join_lookup(edges_df, min_neighbours_df, ["other"], spread_by="node")
    return materialize(
        joined_df.selectExpr("node", "coalesce(least, other) AS other").distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour, as `least`, of each `node` that has smaller neighbours."""
    return edges_df.groupBy("node").agg(F.min("other").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, other, false) AS (node, points)"
    )
    violation_flags_df = endpoints_df.groupBy("node").agg(
        expr("any(points) AND count(*) > 1").alias("crowded")
    )
    return not violation_flags_df.agg(bool_or("crowded")).first()[0]
