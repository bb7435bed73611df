"""Tests for union-find and the salted join."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from gridmetrics.llm.components import find_roots
from gridmetrics.llm.skew import salted_join
from gridmetrics.operators.joins import BROADCAST_BYTES_SETTING
from tests.builders import make_df
from tests.compare import collect_sorted
from tests.llm.brute_force import connected_components


@pytest.mark.parametrize(
    ("limit", "length"), [(10**6, 300), (-1, 8)], ids=["broadcast", "shuffled"]
)
def test_root_is_smallest_node_in_chain_star_and_random_graphs(
    spark, configure, limit, length
):
    configure(BROADCAST_BYTES_SETTING, limit)
    rng = random.Random(6)
    edges = [
        *pairwise(range(length)),
        *pairwise(rng.sample(range(-1000, 0), length)),
        (5000, 5000),
    ]
    edges += [(2500, leaf) for leaf in range(2000, 2400)]
    edges += [
        tuple(rng.choices(range(3000, 3000 + length), k=2)) for _ in range(length)
    ]
    roots = find_roots(
        make_df(spark, [*edges, *edges[:9], (7, None)], "left long, right long")
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert dict(collect_sorted(roots.rows)) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_df(
        spark, [(n, [7, None, n % 50][n % 3]) for n in range(3000)], "id long, key long"
    )
    right_df = make_df(
        spark,
        [(key, str(key)) for key in [None, *range(5, 80)]],
        "key long, value string",
    )
    assert collect_sorted(
        salted_join(left_df, right_df, "key", how, spread_by="id")
    ) == collect_sorted(left_df.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 20)
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = salted_join(
        skewed_df, spark.range(60_000).toDF("key"), "key", spread_by="id"
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2 * 60_000 / 20
    )
