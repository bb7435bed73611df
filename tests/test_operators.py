"""Test skew-safe operators against plain Python references, using tables dominated by one hot key."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmetrics.functions.numeric import moments
from gridmetrics.operators.hierarchy import Hierarchy, connected_components, find_roots
from gridmetrics.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
)
from gridmetrics.operators.neighbours import (
    assign_leaves,
    nearest_neighbours,
    with_jitter,
)
from gridmetrics.operators.ranks import nearest_rank_percentile, rank_distinct_values
from gridmetrics.operators.series import OrderedSeries
from gridmetrics.operators.skew import MIN_SLICE_ROWS_SETTING, find_skewed_keys
from gridmetrics.session import TASK_ROWS_SETTING
from tests.builders import make_df
from tests.compare import collect_sorted


def generate_steps():
    """Generate sorted (key, time, id, step) rows with many tied times and a run of zeros spanning several slices."""
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabbc"), rng.randint(0, 5), n, rng.choice([-9, 2, 2, 5]))
        for n in range(900)
    ]
    return sorted(
        [*rows, *(("a", 3, n, 0) for n in range(900, 1400)), ("lone", 0, 1400, -1)]
    )


STEPS = generate_steps()
STEPS_BY_KEY = [
    list(rows) for _, rows in itertools.groupby(STEPS, key=lambda row: row[0])
]


@pytest.fixture
def steps(spark):
    return make_df(
        spark,
        random.Random(4).sample(STEPS, len(STEPS)),
        "key string, time int, id int, step bigint",
    )


@pytest.fixture(params=[16, 10**9], ids=["sliced", "whole"])
def series(request, steps, configure):
    configure(MIN_SLICE_ROWS_SETTING, request.param)
    return OrderedSeries(steps, ["key"], ["time", "id"])


@pytest.fixture
def lopsided(spark, configure):
    """Set 16 shuffle partitions and return a skewed DataFrame where key 0 has half the rows, all with the same time."""
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", "false")
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(40_000).select("id", key.alias("key"), F.lit(0).alias("time"))


def largest_task_share(df, column):
    """Return the largest fraction of rows for which a single task computed ``column``."""
    partition_ids = (
        df.select(column, F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_only_skewed_keys_are_sliced(steps):
    skewed_keys = find_skewed_keys(steps, ["key"], ["time", "id"])
    assert skewed_keys.most_cuts >= 8
    assert ("lone",) not in collect_sorted(skewed_keys.cuts, "key")


def test_lag_and_lead_cross_slice_boundaries(series):
    ids_by_key = [[row[2] for row in rows] for rows in STEPS_BY_KEY]
    previous_ids = {
        row_id: prev_id
        for ids in ids_by_key
        for prev_id, row_id in itertools.pairwise([None, *ids])
    }
    next_ids = {
        row_id: next_id
        for ids in ids_by_key
        for row_id, next_id in itertools.pairwise([*ids, None])
    }
    assert collect_sorted(series.with_previous("id"), "id", "previous_id") == sorted(
        previous_ids.items()
    )
    assert collect_sorted(series.with_next("id"), "id", "next_id") == sorted(
        next_ids.items()
    )


def test_window_sums_cross_slice_boundaries(series):
    expected = []
    for rows in STEPS_BY_KEY:
        values = [row[3] for row in rows]
        for i, row in enumerate(rows):
            expected.append(
                (
                    row[2],
                    sum(values[:i]),
                    sum(values[: i + 1]),
                    sum(values[i:]),
                    sum(values),
                )
            )
    window_frames = ["before", "so_far", "onward", "overall"]
    sums_df = series.with_sums(
        **{frame: {frame: F.col("step")} for frame in window_frames}
    )
    assert collect_sorted(sums_df, "id", *window_frames) == sorted(expected)


def test_moments_merge_across_slices_and_are_numerically_stable_with_large_mean(series):
    row_moments = moments(F.lit(1), F.col("step") + 1e9, F.lit(0.0))
    pooled = (
        series.with_moments(before=row_moments, onward=row_moments)
        .select("id", "before.squares", "onward.squares")
        .collect()
    )
    squares_by_id = {row_id: squares for row_id, *squares in pooled}
    for rows in STEPS_BY_KEY:
        values = np.array([row[3] for row in rows])
        for i, row in enumerate(rows):
            expected = [
                len(window) and window.var() * len(window)
                for window in (values[:i], values[i:])
            ]
            assert squares_by_id[row[2]] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_balance_is_clamped_at_zero_after_every_row(spark, series):
    opening_balances = {"a": 40, "lone": 7, "absent": 1}
    expected = []
    for rows in STEPS_BY_KEY:
        balance = opening_balances.get(rows[0][0], 0)
        for *_, row_id, step in rows:
            balance = max(balance + step, 0)
            expected.append((row_id, balance))
    balances_df = series.with_balance(
        "step",
        make_df(spark, list(opening_balances.items()), "key string, opening bigint"),
    )
    assert collect_sorted(balances_df, "id", "balance") == sorted(expected)


def test_runs_are_merged_across_slice_boundaries(series):
    all_runs = [
        list(rows)
        for _, rows in itertools.groupby(STEPS, key=lambda row: (row[0], row[3]))
    ]
    expected = [
        (rows[0][2], len(rows), rows[0][1], rows[-1][1])
        for rows in all_runs
        if len(rows) >= 3
    ]
    runs_df = series.runs(
        compare=["step"],
        breaks=F.col("step") != F.col("previous_step"),
        least={"first": "time"},
        greatest={"last": "time"},
        keep=F.col("rows") >= 3,
    )
    assert collect_sorted(runs_df, "run_id", "rows", "first", "last") == sorted(
        expected
    )


def compute_step_runs(series, run_filter):
    step_changed = F.col("step") != F.col("previous_step")
    return series.runs(
        compare=["step"],
        breaks=step_changed,
        least={},
        greatest={},
        sums=["step"],
        keep=run_filter,
    )


def test_run_filter_applies_to_single_row_runs(series):
    all_runs = [
        list(rows)
        for _, rows in itertools.groupby(STEPS, key=lambda row: (row[0], row[3]))
    ]
    totals = [(rows[0][2], len(rows), sum(row[3] for row in rows)) for rows in all_runs]
    runs_df = compute_step_runs(series, F.col("step") >= 4)
    assert collect_sorted(runs_df, "run_id", "rows", "step") == sorted(
        run for run in totals if run[2] >= 4
    )


def test_run_detection_scales_partitions_with_row_count(steps, configure, capsys):
    configure(TASK_ROWS_SETTING, 100)
    compute_step_runs(
        OrderedSeries(steps, ["key"], ["time", "id"]), F.col("rows") >= 3
    ).explain()
    assert re.findall(
        r"hashpartitioning\(key#\d+, _slice#\d+, (\d+)\)", capsys.readouterr().out
    ) == ["15"]


def test_series_distributes_skewed_key_with_identical_times(lopsided):
    result_df = OrderedSeries(lopsided, ["key"], ["time", "id"]).with_previous("id")
    assert largest_task_share(result_df, "previous_id") < 0.2


def test_shuffle_lookup_join_distributes_skewed_key(spark, lopsided, no_broadcasts):
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert (
        largest_task_share(
            lookup_join(lopsided, lookup_df, ["key"], spread_by="id"), "value"
        )
        < 0.2
    )


@pytest.mark.parametrize("limit", [-1, 10**6], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, steps, configure, how, limit):
    configure(BROADCAST_BYTES_SETTING, limit)
    df = steps.withColumn("key", F.nullif("key", F.lit("b")))
    lookup_df = make_df(
        spark,
        [("a", 1), ("lone", 2), ("absent", 3), (None, 4)],
        "key string, value int",
    )
    assert collect_sorted(
        lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    ) == collect_sorted(df.join(lookup_df, "key", how))


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 1000)
    assert fits_broadcast(make_df(spark, [("x",)] * 20, "label string"))
    assert not fits_broadcast(make_df(spark, [("x" * 1400,)], "label string"))


def test_percentiles_are_exact(steps):
    percents = [1, 50, 99, 100]
    ranked_df = rank_distinct_values(
        steps.withColumn("value", F.col("id") % 400), ["key"], "value"
    )
    result_df = ranked_df.groupBy("key").agg(
        *(nearest_rank_percentile("value", percent) for percent in percents)
    )
    values = {rows[0][0]: [row[2] % 400 for row in rows] for rows in STEPS_BY_KEY}
    assert collect_sorted(result_df) == [
        (key, *np.percentile(values[key], percents, method="inverted_cdf"))
        for key in values
    ]


def generate_parents():
    """Generate a node-to-parent map with a 300-node chain, a long cycle with a tail, a self-loop and random edges."""
    rng = random.Random(5)
    chain = {0: None} | {node: node - 1 for node in range(1, 300)}
    cycles = {node: node + 1 for node in range(300, 340)} | {340: 307, 341: 341}
    return (
        chain
        | cycles
        | {
            node: rng.choice([None, 9999, *range(400, 460), 150, 320])
            for node in range(400, 460)
        }
    )


def walk_ancestors(parents, node):
    """Return the path from ``node`` through its ancestors, and the parent at which traversal stopped."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


def test_find_roots_handles_arbitrary_depth(spark):
    parents, expected = generate_parents(), []
    for node in parents:
        path, end = walk_ancestors(parents, node)
        unresolved = ("loop" if end in parents else "orphan", None, None)
        expected.append(
            (node, *(("ok", path[-1], len(path) - 1) if end is None else unresolved))
        )
    assert (
        collect_sorted(
            find_roots(
                make_df(
                    spark, list(parents.items()), "node_id bigint, parent_id bigint"
                )
            )
        )
        == expected
    )


def make_hierarchy(spark, parents):
    return Hierarchy(
        make_df(spark, list(parents.items()), "node_id bigint, parent_id bigint")
    )


def test_rollup_counts_load_once_per_ancestor_even_with_cycles(spark):
    parents = generate_parents()
    start_nodes = [299, 128, 300, 341, 9999, *range(400, 460)]
    loads_df = make_df(
        spark,
        [(node, node, 1) for node in start_nodes],
        "node_id bigint, start bigint, load bigint",
    )
    expected = [
        (ancestor, node, 1)
        for node in start_nodes
        for ancestor in walk_ancestors(parents, node)[0]
    ]
    assert collect_sorted(
        make_hierarchy(spark, parents).add_up(loads_df, ["start"])
    ) == sorted(expected)


def test_rollup_handles_large_chain_cycle_and_star_graphs(spark):
    chain = {0: None} | {node: node - 1 for node in range(1, 5000)}
    cycle = {10_000 + offset: 10_000 + (offset + 1) % 2000 for offset in range(2000)}
    star = {20_000: None} | dict.fromkeys(range(20_001, 23_000), 20_000)
    parents = chain | cycle | star
    loads_df = make_df(
        spark, [(node, 1) for node in parents], "node_id bigint, load int"
    )
    totals_df = make_hierarchy(spark, parents).add_up(loads_df, [])
    expected = (
        {node: 5000 - node for node in chain}
        | dict.fromkeys(cycle, 2000)
        | dict.fromkeys(star, 1)
    )
    assert dict(collect_sorted(totals_df)) == expected | {20_000: 3000}


def test_finds_lowest_common_ancestor_per_group(spark):
    rng = random.Random(8)
    parents = {0: None} | {
        node: rng.randrange(max(node - 6, 0), node) for node in range(1, 700)
    }
    groups = [
        rng.sample(range(start, start + 40), rng.randint(1, 4))
        for start in range(0, 660, 3)
    ] + [[0, 699]]
    paths = {node: walk_ancestors(parents, node)[0][::-1] for node in parents}
    rows = [
        (group_id, node, len(paths[node]) - 1)
        for group_id, group in enumerate(groups)
        for node in group
    ]
    common_paths = [
        os.path.commonprefix([paths[node] for node in group]) for group in groups
    ]
    members_df = make_df(spark, rows, "group int, node_id bigint, depth int")
    lca_df = make_hierarchy(spark, parents).meeting_points(members_df, ["group"])
    assert collect_sorted(lca_df) == [
        (group_id, path[-1], len(path) - 1)
        for group_id, path in enumerate(common_paths)
    ]


def test_connected_components_are_labelled_by_min_node_id(spark):
    nodes = random.Random(6).sample(range(100), 60)
    components = [nodes[:40], nodes[40:58], nodes[58:]]
    edges_df = make_df(
        spark,
        [edge for component in components for edge in itertools.pairwise(component)],
        "node_id int, other_id int",
    )
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert (
        collect_sorted(connected_components(edges_df), "node_id", "group_id")
        == expected
    )


def generate_vectors(spark, dimensions, copies=0):
    """Generate 2,100 unit vectors in an eight-dimensional subspace, returned as both an array and a DataFrame."""
    rng = np.random.default_rng(7)
    points = (
        rng.normal(size=(2100, 8)) @ np.linalg.qr(rng.normal(size=(dimensions, 8))).Q.T
    )
    points[:copies] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points, make_df(
        spark,
        [(str(n), list(v)) for n, v in enumerate(points)],
        "item string, vector array<double>",
    )


def test_leaf_size_is_bounded_when_one_sample_cannot_split_leaves(spark, monkeypatch):
    monkeypatch.setattr("gridmetrics.operators.neighbours._SAMPLE_ROWS", 64)
    monkeypatch.setattr("gridmetrics.operators.neighbours._SHARD_ROWS", 500)
    points, vectors_df = generate_vectors(spark, 24, copies=700)
    sizes = [
        size
        for _, size in assign_leaves(with_jitter(vectors_df), len(points), [0], 100)
        .groupBy("leaf")
        .count()
        .collect()
    ]
    assert sum(sizes) == len(points)
    assert max(sizes) <= 100


def test_nearest_neighbours_raises_when_target_recall_is_not_reached(spark):
    with pytest.raises(RuntimeError, match="did not reach"):
        nearest_neighbours(
            generate_vectors(spark, 8)[1], 5, recall=1.0, leaf_size=48, max_trees=4
        )


@pytest.mark.parametrize(
    ("dimensions", "copies"), [(8, 0), (8, 700), (24, 0), (192, 0)]
)
def test_nearest_neighbours_has_high_recall_against_brute_force(
    spark, dimensions, copies
):
    points, vectors_df = generate_vectors(spark, dimensions, copies)
    similarities = points @ points.T
    np.fill_diagonal(similarities, -np.inf)

    result = (
        nearest_neighbours(vectors_df, 5, leaf_size=128)
        .toPandas()
        .astype({"item": int, "peer": int})
    )

    assert len(result.drop_duplicates(["item", "peer"])) == 5 * len(points)
    assert np.allclose(result.similarity, similarities[result.item, result.peer])
    assert (
        result.similarity >= np.sort(similarities)[result.item, -5] - 1e-9
    ).mean() >= 0.95
