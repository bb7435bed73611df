"""Approximate nearest neighbour search by dot product, without an all-pairs comparison.

Random-projection trees (Dasgupta and Freund, 2008) partition the items into leaves of bounded size,
and each leaf is searched exactly by one task. Neighbours separated in one tree can share a leaf in another.
The number of trees needed depends on the data, so trees are added until the target recall is reached
on a sample of probes, whose ground truth is computed in one scan.

Trees are built the same way at any scale: the root is split using a sample of its rows, and any
oversized leaf is split again in the same way.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridmetrics.operators.joins import lookup_join
from gridmetrics.session import materialize, get_parallelism

LEAF_SIZE = 4096
MAX_TREES = 128

_TREES_PER_PASS = 4
_NUM_PROBES = 512
# Rows sampled per split. Splitting stops when a node has too few samples left to be bisected evenly.
_SAMPLE_ROWS = 2048
_MIN_SPLIT_SAMPLES = 24
_SHARD_ROWS = 16_384
# Leaf sizes are only estimated during splitting, so target a size below the limit.
_LEAF_FILL_FACTOR = 0.7
_BLOCK_CELLS = 1 << 22
_JITTER_SCALE = 1e-9
_PAIR_SCHEMA = "item string, peer string, similarity double"
_ROUTED_SCHEMA = pa.schema(
    {
        "item": pa.string(),
        "vector": pa.list_(pa.float64()),
        "jitter": pa.float64(),
        "leaf": pa.int64(),
        "branch": pa.int64(),
    }
)


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    sure_above: float = -math.inf,
    leaf_size: int = LEAF_SIZE,
    max_trees: int = MAX_TREES,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``item`` by its unit-length ``vector``.

    The result has ``item``, rank (``place``), ``peer`` and their exact ``similarity``. It meets the target
    ``recall`` on the probes, counting only true neighbours with similarity above ``sure_above``.
    Raises ``RuntimeError`` if the target is not reached within ``max_trees`` trees.
    """
    items = materialize(with_jitter(vectors))
    num_items = items.count()
    probes = items.orderBy("jitter", "item").limit(_NUM_PROBES).toArrow()
    ground_truth = _rank_neighbours(_brute_force_search(items, probes, k), k).where(
        F.col("similarity") > sure_above
    )
    thresholds = (
        ground_truth.groupBy("item")
        .agg(F.count("*").alias("wanted"), F.min("similarity").alias("bar"))
        .toArrow()
    )
    num_expected = pc.sum(thresholds["wanted"]).as_py() or 0
    thresholds = F.broadcast(vectors.sparkSession.createDataFrame(thresholds))
    is_hit = F.col("similarity") >= F.col("bar") - _JITTER_SCALE

    top_k = None
    for first_tree in range(0, max_trees, _TREES_PER_PASS):
        candidates = _search_leaves(
            assign_leaves(
                items,
                num_items,
                range(first_tree, first_tree + _TREES_PER_PASS),
                leaf_size,
            ),
            k,
        )
        top_k = materialize(
            _rank_neighbours(
                (
                    candidates
                    if top_k is None
                    else candidates.unionByName(top_k.drop("place"))
                ),
                k,
            )
        )
        num_pairs, num_hits = (
            top_k.join(thresholds, "item", "left")
            .agg(F.count("*"), F.count_if(is_hit))
            .first()
        )
        if num_hits >= recall * num_expected and num_pairs == num_items * min(
            k, num_items - 1
        ):
            return top_k
    raise RuntimeError(
        f"{max_trees} trees did not reach a recall of {recall}; allow more trees or larger leaves"
    )


def with_jitter(vectors: DataFrame) -> DataFrame:
    """Return ``item``, ``vector`` and a deterministic per-item ``jitter`` that lets trees split identical vectors."""
    return vectors.select(
        "item",
        "vector",
        (F.pmod(F.xxhash64("item"), F.lit(1 << 40)) / (1 << 40)).alias("jitter"),
    )


def assign_leaves(
    items: DataFrame, num_items: int, tree_ids: Sequence[int], leaf_size: int
) -> DataFrame:
    """Assign each item to one ``leaf`` per tree, with at most ``leaf_size`` items per leaf."""
    if leaf_size < 2 * _MIN_SPLIT_SAMPLES:
        raise ValueError(f"leaf_size must be at least {2 * _MIN_SPLIT_SAMPLES}")
    pending = items.withColumn("leaf", F.explode(F.lit(list(tree_ids)))).withColumn(
        "size", F.lit(num_items)
    )
    finished = []
    while True:
        assigned = materialize(_split_leaves(pending, leaf_size))
        oversized = materialize(
            assigned.groupBy("leaf")
            .agg(F.count("*").alias("size"))
            .where(F.col("size") > leaf_size)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, assigned)
        with_sizes = lookup_join(
            assigned, oversized, ["leaf"], "left", spread_by="item"
        )
        finished.append(with_sizes.where(F.col("size").isNull()).drop("size"))
        pending = with_sizes.where(F.col("size").isNotNull())


def _split_leaves(df: DataFrame, leaf_size: int) -> DataFrame:
    """Split each ``leaf`` of ``size`` rows. A leaf is processed in shards that all receive the same sample."""
    num_shards = F.ceil(F.col("size") / _SHARD_ROWS)
    sharded = df.withColumn("shard", F.pmod(F.xxhash64("jitter"), num_shards))
    sample = df.where(F.pmod(F.xxhash64("item", "leaf"), "size") < _SAMPLE_ROWS).select(
        *(
            F.col(name).alias(f"sampled_{name}")
            for name in ("leaf", "item", "vector", "jitter")
        ),
        F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("sampled_shard"),
    )
    cogrouped = sharded.groupBy("leaf", "shard").cogroup(
        sample.groupBy("sampled_leaf", "sampled_shard")
    )
    routed = cogrouped.applyInArrow(
        partial(_route_to_leaves, leaf_size=leaf_size),
        from_arrow_schema(_ROUTED_SCHEMA),
    )
    return routed.withColumn("leaf", F.xxhash64("leaf", "branch")).drop("branch")


def _route_to_leaves(shard: pa.Table, sample: pa.Table, *, leaf_size: int) -> pa.Table:
    """Route the shard's rows by repeatedly splitting at the sample median along the line between two sampled points."""
    leaf_id = shard["leaf"][0].as_py()
    size = shard["size"][0].as_py()
    sample = sample.rename_columns(
        [name.removeprefix("sampled_") for name in sample.column_names]
    ).sort_by("item")
    combined = pa.concat_tables(
        [table.select(["vector", "jitter"]) for table in (sample, shard)]
    )
    points = _to_matrix(combined)
    jitter = combined["jitter"].to_numpy()
    rng = np.random.default_rng(leaf_id % 2**64)

    branches = np.zeros(len(points), np.int64)
    stack = [(1, np.arange(len(points)))]
    while stack:
        node_id, indices = stack.pop()
        sample_indices = indices[indices < sample.num_rows]
        fits_in_leaf = (
            node_id > 1
            and len(sample_indices) * size
            <= _LEAF_FILL_FACTOR * leaf_size * sample.num_rows
        )
        if fits_in_leaf or len(sample_indices) < _MIN_SPLIT_SAMPLES:
            branches[indices] = node_id
            continue
        pivot_a, pivot_b = points[rng.choice(sample_indices, 2, replace=False)]
        projections = points[indices] @ (pivot_a - pivot_b) + _JITTER_SCALE * (
            jitter[indices] * rng.uniform(1e3, 1e6) % 1
        )
        above_median = projections > np.median(projections[: len(sample_indices)])
        stack += [
            (2 * node_id, indices[~above_median]),
            (2 * node_id + 1, indices[above_median]),
        ]
    return (
        shard.append_column("branch", pa.array(branches[sample.num_rows :]))
        .select(_ROUTED_SCHEMA.names)
        .cast(_ROUTED_SCHEMA)
    )


def _search_leaves(df: DataFrame, k: int) -> DataFrame:
    """Find each item's nearest neighbours within each of its leaves."""

    def search(leaf: pa.Table) -> pa.Table:
        return _top_k_pairs(leaf, leaf, k)

    # Leaf searches are expensive relative to their input size, so AQE must not coalesce these partitions.
    repartitioned = df.repartition(get_parallelism(df.sparkSession), "leaf")
    return repartitioned.groupBy("leaf").applyInArrow(search, _PAIR_SCHEMA)


def _brute_force_search(items: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    """Return each probe's top matches per batch of items, a superset of its true nearest neighbours."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_pairs(probes, batch, k).to_batches()

    return items.mapInArrow(search, _PAIR_SCHEMA)


def _top_k_pairs(
    queries: pa.Table, peers: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's most similar peers, keeping up to ``k + 1`` to allow for a self-match."""
    query_matrix = _to_matrix(queries)
    peer_matrix = _to_matrix(peers)
    num_matches = min(k + 1, len(peer_matrix))
    peer_indices, similarities = [], []
    for block in np.array_split(
        query_matrix, math.ceil(len(query_matrix) * len(peer_matrix) / _BLOCK_CELLS)
    ):
        dot_products = block @ peer_matrix.T
        top_indices = np.argpartition(dot_products, -num_matches, axis=1)[
            :, -num_matches:
        ]
        peer_indices.append(top_indices.ravel())
        similarities.append(
            np.take_along_axis(dot_products, top_indices, axis=1).ravel()
        )
    return pa.table(
        {
            "item": queries["item"].take(
                np.repeat(np.arange(len(query_matrix)), num_matches)
            ),
            "peer": peers["item"].take(np.concatenate(peer_indices)),
            "similarity": np.concatenate(similarities),
        }
    )


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["vector"])).reshape(table.num_rows, -1)


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    similarity_window = Window.partitionBy("item").orderBy(F.desc("similarity"), "peer")
    return (
        pairs.where(F.col("item") != F.col("peer"))
        .repartition("item")
        .dropDuplicates(["item", "peer"])
        .withColumn("place", F.row_number().over(similarity_window))
        .where(F.col("place") <= k)
    )
