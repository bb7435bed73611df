"""Test exact top-k search against brute-force scoring of every pair."""

import math

import numpy as np
import pytest

from gridmetrics.llm.vector_search import IndexBlock, TopKSearch, build_index, top_k
from tests.compare import collect_sorted
from tests.llm.documents import documents

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    non_null_rows = [
        (id_, v)
        for id_, v in rows
        if id_ is not None and v is not None and None not in v
    ]
    quantized = [
        (id_, [math.floor(1024 * x) for x in v])
        for id_, v in non_null_rows
        if all(abs(x) < 1e9 for x in v)
    ]
    scores_by_query = {}
    for query_id, query in (row for row in quantized if row[0] % 10 == 0):
        for vec_id, vector in (row for row in quantized if row[0] != query_id):
            scores, score = scores_by_query.setdefault(query_id, {}), sum(
                x * y for x, y in zip(query, vector)
            )
            scores[vec_id] = max(score, scores.get(vec_id, score))
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in sorted(scores_by_query.items())
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda id_: (-scores[id_], id_))[:k], 1
        )
    ]


def run_top_k(spark, rows, k, block_components=2**18, **options):
    vectors_df = documents(spark, rows, SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    indexes = (
        build_index(df, block_components=block_components)
        for df in (vectors_df, queries_df)
    )
    return collect_sorted(top_k(*indexes, k, **options))


@pytest.mark.parametrize(
    "options",
    [{}, {"block_components": 160, "query_set_bytes": 1500}],
    ids=["whole", "in tiles"],
)
def test_top_k_is_exact_with_ties_duplicates_and_edge_cases(spark, options):
    vectors = np.random.default_rng(14).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    edge_cases = [
        None,
        [],
        [1.0],
        [0.0] * 8,
        [None] * 8,
        [math.nan] * 8,
        [math.inf] * 8,
        [1e30] * 8,
        [-0.5] * 11,
    ]
    rows = [
        *enumerate(vectors.tolist()),
        *((-10 * i, vector) for i, vector in enumerate(edge_cases, 1)),
    ]
    rows += [
        (None, [9.0] * 8),
        rows[3],
        (20, vectors[7].tolist()),
        (700, [1e6] * 8),
        (701, [1e6 + 1 / 1024] * 8),
    ]
    assert run_top_k(spark, rows, 10, **options) == brute_force_top_k(rows, 10)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-2.0]), (2, [3.0])]]
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    assert run_top_k(spark, rows, 10) == brute_force_top_k(rows, 10)


def test_score_bounds_prune_nearly_all_exact_reads(spark):
    vectors = np.random.default_rng(15).normal(size=(3000, 32))
    index = build_index(documents(spark, list(enumerate(vectors.tolist())), SCHEMA))
    blocks = [IndexBlock(row) for row in index.rows.toArrow().to_struct_array()]
    search = TopKSearch(blocks[:1], 10)
    for block in blocks:
        search.scan(block)
    assert search.exact_reads < 0.03 * len(blocks[0].ids) * len(vectors)
