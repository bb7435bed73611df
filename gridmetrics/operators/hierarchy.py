"""Traverse a hierarchy of ``node_id`` and ``parent_id`` edges without materializing its transitive closure.

Level k of a :class:`Hierarchy` stores each node's ancestors at distances of 0 to 7 times 8^k. Any distance takes
one jump per level, so a depth of d needs log8(d) tables with one row per node. Missing parents and cycles
are tolerated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.operators.joins import fits_broadcast, lookup_join
from gridmetrics.session import stage_to_parquet

_RADIX = 8
# A path segment has ``length`` nodes up to ``last``, and either a ``next`` node ID or a terminal status (``end``).
# ``least`` is its smallest node ID, and ``visits`` is 2 if the segment revisits that node.
_PATH_SEGMENT_COLUMNS = ("node_id", "next", "end", "last", "length", "least", "visits")


class Hierarchy:
    """Ancestor jump tables built from child-to-parent edges."""

    def __init__(self, edges: DataFrame):
        node = F.col("node_id")
        parent = F.col("parent_id")
        initial_columns = (
            node,
            parent,
            F.when(parent.isNull(), "ok"),
            node,
            F.lit(1).cast("long"),
            node,
            F.lit(1),
        )
        segments = edges.select(*initial_columns).toDF(*_PATH_SEGMENT_COLUMNS)
        use_broadcast = fits_broadcast(segments)
        self._levels = []
        while not self._levels or _any_row_matches(
            segments, F.col("end").isNull() & F.col("loop_id").isNull()
        ):
            segments = stage_to_parquet(_extend_path_segments(segments, use_broadcast))
            self._levels.append(segments)

    def roots(self) -> DataFrame:
        """Resolve the root of each node.

        ``status`` is 'ok' if the path reaches a node with no parent, 'orphan' if it reaches a missing parent, and
        'loop' if it enters a cycle. ``root_id`` and ``depth`` (the number of edges to the root) are set only for 'ok'.
        """
        has_root = F.col("end") == "ok"
        return self._levels[-1].select(
            "node_id",
            F.coalesce("end", F.lit("loop")).alias("status"),
            F.when(has_root, F.col("last")).alias("root_id"),
            F.when(has_root, F.col("length") - 1).cast("int").alias("depth"),
        )

    def add_up(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the non-key columns over each node and its descendants by ``keys``, counting each node once.

        ``df`` must have one row per ``node_id`` and keys. At each level, a row's sums propagate to at most seven
        ancestors and are combined before the shuffle, so there is never more than one row per node and keys.
        """
        sums = [
            F.sum(name).alias(name)
            for name in df.columns
            if name not in ("node_id", *keys)
        ]
        *lower_levels, top_level = self._levels
        node, loop_id = F.col("node_id"), F.col("loop_id")

        # Levels can be applied in any order. The first also adds rows that lead into a cycle to that cycle's total.
        targets = F.when(loop_id.isNull(), F.col("ahead")).otherwise(
            F.array_append("ahead", None)
        )
        propagated = df.join(
            top_level.select(node, "ahead", loop_id), "node_id"
        ).withColumn("node_id", F.explode(targets))
        initial_totals = stage_to_parquet(
            propagated.groupBy(
                node, F.when(node.isNull(), loop_id).alias("loop_id"), *keys
            ).agg(*sums)
        )
        totals = initial_totals.filter(node.isNotNull()).drop("loop_id")
        for level in lower_levels:
            propagated = totals.join(level.select(node, "ahead"), "node_id").withColumn(
                "node_id", F.explode("ahead")
            )
            totals = propagated.groupBy(node, *keys).agg(*sums)

        # Sums propagated around a cycle are invalid, so every node in the cycle gets the cycle's total instead.
        loop_nodes = (
            top_level.filter(loop_id.isNotNull())
            .select(F.col("next").alias("node_id"), loop_id)
            .distinct()
        )
        loop_totals = loop_nodes.join(initial_totals.drop("node_id"), "loop_id").drop(
            "loop_id"
        )
        return totals.join(loop_nodes, "node_id", "anti").unionByName(loop_totals)

    def meeting_points(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``node_id`` and ``depth`` of the lowest common ancestor (inclusive) for each group of ``keys``.

        ``df`` must have both columns, and a group's nodes must share a root. Nodes are lifted to the same depth,
        then advanced together at each level by the largest jump that does not make them converge.
        """
        keys, depth = list(keys), F.col("depth")
        df = _with_group_values(
            df.select(*keys, "node_id", depth), keys, {"top": F.min(depth)}
        )
        for power, level in enumerate(self._levels):
            jumps = F.floor((depth - F.col("top")) / _RADIX**power) % _RADIX
            df = _jump(
                df.join(level.select("node_id", "ahead"), "node_id"), jumps, power
            ).distinct()

        ancestors = [F.get("ahead", step) for step in range(_RADIX)]
        num_divergent = sum(
            F.coalesce(F.min(ancestor) != F.max(ancestor), F.lit(False)).cast("int")
            for ancestor in ancestors
        )
        for power in reversed(range(1, len(self._levels))):
            with_ancestors = df.join(
                self._levels[power].select("node_id", "ahead"), "node_id"
            )
            with_jumps = _with_group_values(
                stage_to_parquet(with_ancestors),
                keys,
                {"jumps": F.greatest(num_divergent - 1, F.lit(0))},
            )
            df = _jump(with_jumps, F.col("jumps"), power).drop("jumps").distinct()
        common_ancestor = F.array(*map(F.min, ancestors), F.min("next"))[num_divergent]
        return (
            df.join(self._levels[0].select("node_id", "ahead", "next"), "node_id")
            .groupBy(*keys)
            .agg(
                common_ancestor.alias("node_id"),
                (F.min(depth) - num_divergent).cast("int").alias("depth"),
            )
        )


def find_roots(edges: DataFrame) -> DataFrame:
    """See :meth:`Hierarchy.roots`."""
    return Hierarchy(edges).roots()


def _extend_path_segments(segments: DataFrame, use_broadcast: bool) -> DataFrame:
    """Concatenate up to eight consecutive segments, recording their start nodes (``ahead``) and any ``loop_id``."""
    lookup_df = segments.select(
        F.col("node_id").alias("at"), F.struct(*_PATH_SEGMENT_COLUMNS).alias("part")
    )
    paths = lookup_df.select(
        F.col("at").alias("node_id"),
        F.array("part").alias("parts"),
        F.col("part.next").alias("at"),
    )
    for _ in range(_RADIX - 1):
        joined = (
            paths.join(F.broadcast(lookup_df), "at", "left")
            if use_broadcast
            else _join_next_segment(paths, lookup_df)
        )
        extended_parts = F.when(F.col("part").isNull(), F.col("parts")).otherwise(
            F.concat("parts", F.array("part"))
        )
        paths = joined.select(
            "node_id", extended_parts.alias("parts"), F.col("part.next").alias("at")
        )
        if not use_broadcast:
            paths = stage_to_parquet(paths)
            if not _any_row_matches(paths, F.col("at").isNotNull()):
                break

    parts = F.col("parts")
    tail = F.element_at("parts", -1)
    end_status = F.coalesce(tail["end"], F.when(F.size(parts) < _RADIX, "orphan"))
    min_node = F.array_min(parts["least"])
    visits = _array_sum(
        F.filter(parts, lambda part: part["least"] == min_node)["visits"]
    )
    segment_columns = (
        F.col("node_id"),
        F.when(end_status.isNull(), tail["next"]),
        end_status,
        tail["last"],
        _array_sum(parts["length"]),
        min_node,
    )
    # A segment that visits its smallest node twice has traversed a full cycle. That node identifies the cycle.
    loop_id = F.when(tail["visits"] > 1, tail["least"])
    columns = (
        *segment_columns,
        F.least(visits, F.lit(2)).cast("int"),
        parts["node_id"],
        loop_id,
    )
    return paths.select(*columns).toDF(*_PATH_SEGMENT_COLUMNS, "ahead", "loop_id")


def _join_next_segment(paths: DataFrame, lookup_df: DataFrame) -> DataFrame:
    has_next = F.col("at").isNotNull()
    joined = lookup_join(
        paths.filter(has_next), lookup_df, ["at"], "left", spread_by="node_id"
    )
    return joined.unionByName(paths.filter(~has_next), allowMissingColumns=True)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _jump(df: DataFrame, jumps: Column, power: int) -> DataFrame:
    updates = {
        "node_id": F.col("ahead")[jumps.cast("int")],
        "depth": F.col("depth") - jumps * _RADIX**power,
    }
    return df.withColumns(updates).drop("ahead")


def _with_group_values(
    df: DataFrame, keys: list[str], aggregations: Mapping[str, Column]
) -> DataFrame:
    groups = stage_to_parquet(
        df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
    )
    return lookup_join(df, groups, keys, spread_by="node_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` (``node_id``, ``other_id``) with the smallest node ID in its component.

    Each iteration attaches every group to its smallest neighbour and contracts the resulting trees into
    their roots, until no edges remain between groups. The result has ``node_id`` and ``group_id``.
    """
    node, other = F.col("node_id"), F.col("other_id")
    symmetric_edges = F.inline(
        F.array(
            F.struct(node, other),
            F.struct(other.alias("node_id"), node.alias("other_id")),
        )
    )
    edges = stage_to_parquet(edges.select(symmetric_edges))
    groups = edges.select(node, node.alias("group_id")).distinct()
    while _any_row_matches(edges, node != other):
        roots = find_roots(
            stage_to_parquet(
                edges.groupBy(node).agg(
                    F.min(F.when(other < node, other)).alias("parent_id")
                )
            )
        )
        groups = _relabel(groups, "group_id", roots, spread_by="node_id")
        partially_relabelled = _relabel(edges, "node_id", roots, spread_by="other_id")
        relabelled = _relabel(
            partially_relabelled.distinct(), "other_id", roots, spread_by="node_id"
        )
        edges = stage_to_parquet(relabelled.distinct())
    return groups


def _relabel(df: DataFrame, column: str, roots: DataFrame, spread_by: str) -> DataFrame:
    root_lookup = roots.select(F.col("node_id").alias(column), "root_id")
    joined = lookup_join(df, root_lookup, [column], "left", spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("root_id", column)).drop("root_id")


def _any_row_matches(df: DataFrame, condition: Column) -> bool:
    return not df.filter(condition).isEmpty()
