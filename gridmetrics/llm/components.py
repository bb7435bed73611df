"""Connected components via distributed union-find over an edge table, using only DataFrame operations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.skew import broadcast_or_salted_join
from gridmetrics.llm.staging import StagedTable

_EDGES_PER_TASK = 100_000


def find_roots(edges_df: DataFrame) -> StagedTable:
    """Map each non-root ``node`` in the graph to its ``root``, the smallest node in its connected component.

    ``edges_df`` has long columns ``left`` and ``right``. Duplicates, self-loops and edges to null are ignored.

    In each iteration, every node takes its smallest neighbour as its parent (union), its edge to the parent is
    redirected to the grandparent (path halving), and its other edges are redirected to their endpoints' parents.
    The edge count never increases, and even a chain converges in about log n iterations.
    """
    current = StagedTable(
        _orient_edges(edges_df, F.col("left"), F.col("right")).distinct()
    )
    while True:
        num_partitions = max(1, math.ceil(current.count / _EDGES_PER_TASK))
        parents = StagedTable(
            current.rows.groupBy("node")
            .agg(F.min("neighbour").alias("root"))
            .coalesce(num_partitions)
        )
        relinked_df = (
            _relink_to_parents(current.rows, parents)
            .groupBy("node", "neighbour")
            .agg(F.max("moved").alias("moved"))
        )
        previous = current
        current = StagedTable(
            relinked_df.coalesce(num_partitions), moved=F.count_if("moved")
        )
        previous.discard()
        if not current.totals["moved"]:
            current.discard()
            return parents
        parents.discard()


def _relink_to_parents(edges_df: DataFrame, parents: StagedTable) -> DataFrame:
    """Redirect every edge one step towards the roots."""
    for join_key, other_endpoint in (("node", "neighbour"), ("neighbour", "node")):
        parents_df = parents.rows.toDF(join_key, f"{join_key}_parent")
        edges_df = broadcast_or_salted_join(
            edges_df,
            parents_df,
            parents.count,
            join_key,
            "left",
            spread_by=other_endpoint,
        )
    is_parent_edge = F.col("neighbour") == F.col("node_parent")
    moved = ~is_parent_edge | F.col("neighbour_parent").isNotNull()
    new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("node_parent"))
    return _orient_edges(
        edges_df,
        new_src,
        F.coalesce("neighbour_parent", "neighbour"),
        moved.alias("moved"),
    )


def _orient_edges(
    edges_df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    """Drop self-loops and direct each edge from its larger endpoint to its smaller one."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    return edges_df.filter(src != dst).select(*endpoints, *extra_cols)
