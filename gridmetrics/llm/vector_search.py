"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

The index is a table of blocks. Each stores a quantisation grid of 64 cells per dimension, every vector's cell as one
byte per dimension, and the exact vectors. A search scans the cells to compute an upper bound on each score. It then
reads exact vectors in descending bound order and stops when no bound can beat the k-th result. With the negated
score as the distance, this is equivalent to ascending order of the distance's lower bound.

Nothing is broadcast. Queries are partitioned into sets and blocks into shards, and each (set, shard) pair is
searched independently.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.batches import Batches, find_run_starts
from gridmetrics.llm.staging import StagedTable
from gridmetrics.session import get_parallelism

SCALE = 1024
BLOCK_COMPONENTS = 1 << 18
QUERY_SET_BYTES = 8 * 1024 * 1024

_NUM_CELLS = 64
_BLOCKS_PER_SHARD = 256
_BOUNDS_BATCH_SIZE = 1 << 20
_MIN_SCORE = np.iinfo(np.int64).min + 1
# By Cauchy-Schwarz, vectors whose squared norm is under 2^63 have inner products that fit in a long.
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
# Bounds are computed in floating point. Cells are widened by this relative tolerance to cover rounding error.
_BOUND_TOLERANCE = 1e-9

_BLOCK_SCHEMA = "ids array<long>, dimensions int, edges array<double>, cells binary, exact array<long>"


def build_index(
    vectors: DataFrame,
    *,
    scale: float = SCALE,
    block_components: int = BLOCK_COMPONENTS,
) -> StagedTable:
    """Build a VA-file index from ``vec_id`` and ``embedding``, quantising each component x to ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, a component is null or not finite, or the scaled norm is so
    large that scores could overflow 64 bits. Shorter vectors are treated as zero-padded. Other columns are not read.
    """
    non_null_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).dropna()
    blocks_df = non_null_df.mapInArrow(
        partial(_build_index_blocks, scale=scale, block_components=block_components),
        _BLOCK_SCHEMA,
    )
    return StagedTable(blocks_df, numbers=F.sum(F.size("exact") + F.size("ids")))


def top_k(
    index: StagedTable,
    queries: StagedTable,
    k: int = 10,
    *,
    query_set_bytes: int = QUERY_SET_BYTES,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    Both inputs must come from :func:`build_index` with the same scale. A query never matches its own id. Ties are
    broken by the smaller id, and a query with fewer than ``k`` candidates returns them all. Duplicate ids on either
    side are deduplicated, keeping the highest score. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    parallelism = get_parallelism(index.rows.sparkSession)
    n_sets = max(1, math.ceil(8 * queries.totals["numbers"] / query_set_bytes))
    n_shards = max(
        1,
        math.ceil(index.count / _BLOCKS_PER_SHARD),
        min(index.count, math.ceil(parallelism / n_sets)),
    )

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("ids"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    queries_df = queries.rows.drop("edges", "cells").select(
        "*",
        assign_bucket(n_sets).alias("set"),
        explode_buckets(n_shards).alias("shard"),
    )
    index_df = index.rows.select(
        "*",
        explode_buckets(n_sets).alias("set"),
        assign_bucket(n_shards).alias("shard"),
    )
    candidates_df = (
        index_df.unionByName(queries_df, allowMissingColumns=True)
        .repartition(
            max(parallelism, min(n_sets * n_shards, 16 * parallelism)), "set", "shard"
        )
        .sortWithinPartitions("set", "shard", F.col("cells").isNotNull())
        .mapInArrow(
            partial(_search_shards, k=k), "query_id long, vec_id long, score long"
        )
    )
    deduplicated_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _build_index_blocks(
    batches: Batches, scale: float, block_components: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of vectors with the same dimensionality, each with its own equal-frequency quantisation grid."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimensions in np.unique(lengths).tolist():
            same_dim_rows = batch.filter(lengths == dimensions)
            rows_per_block = max(1, block_components // max(dimensions, 1))
            for start in range(0, same_dim_rows.num_rows, rows_per_block):
                ids, vectors = _scale_vectors(
                    same_dim_rows.slice(start, rows_per_block), dimensions, scale
                )
                if len(ids):
                    yield _encode_block(ids, vectors)


def _scale_vectors(
    batch: pa.RecordBatch, dimensions: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    values = (
        batch["embedding"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(batch.num_rows, dimensions)
    )
    with np.errstate(over="ignore"):
        values = np.floor(values * scale)
        is_valid = np.square(values).sum(axis=1) < _MAX_SQUARED_NORM
    return batch["vec_id"].to_numpy()[is_valid], values[is_valid].astype(np.int64)


def _encode_block(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    edges = np.sort(vectors, axis=0)[
        np.linspace(0, len(ids) - 1, _NUM_CELLS + 1).round().astype(int)
    ].T
    cells = np.empty(vectors.shape, np.uint8)
    for dimension, dim_edges in enumerate(edges):
        cells[:, dimension] = np.searchsorted(dim_edges[1:-1], vectors[:, dimension])
    return pa.record_batch(
        {
            "ids": [ids],
            "dimensions": pa.array([vectors.shape[1]], pa.int32()),
            "edges": [edges.astype(np.float64).ravel()],
            "cells": [cells.tobytes()],
            "exact": [vectors.ravel()],
        }
    )


def _search_shards(batches: Batches, k: int) -> Iterator[pa.RecordBatch]:
    """Run a top-k search for each (set, shard) group. Query blocks must precede index blocks within a group."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, group in groupby(
        rows, lambda row: (row["set"].as_py(), row["shard"].as_py())
    ):
        query_blocks, search = [], None
        for row in group:
            block = IndexBlock(row)
            if not row["cells"].is_valid:
                query_blocks.append(block)
            elif query_blocks:
                search = search or TopKSearch(query_blocks, k)
                search.scan(block)
        if search:
            yield search.results()


class IndexBlock:
    """A view of one row of the index."""

    def __init__(self, row: pa.StructScalar):
        self._row = row
        self.ids = row["ids"].values.to_numpy()
        self.exact = (
            row["exact"]
            .values.to_numpy()
            .reshape(len(self.ids), row["dimensions"].as_py())
        )

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and half-width of each vector's cell, using only the approximation."""
        edges = self._row["edges"].values.to_numpy()
        cells = np.frombuffer(self._row["cells"].as_py(), np.uint8).reshape(
            self.exact.shape
        )
        edge_idx = cells + np.arange(self.exact.shape[1]) * (_NUM_CELLS + 1)
        low, high = edges[edge_idx], edges[edge_idx + 1]
        return (low + high) / 2, (high - low) / 2 + _BOUND_TOLERANCE * (
            np.abs(low) + np.abs(high)
        )


class TopKSearch:
    """Running top-k results for a set of queries. ``exact_reads`` counts the exact vectors read for scoring."""

    def __init__(self, queries: list[IndexBlock], k: int):
        max_dims = max(block.exact.shape[1] for block in queries)
        self._query_ids = np.concatenate([block.ids for block in queries])
        self._queries = np.concatenate(
            [
                np.pad(b.exact, ((0, 0), (0, max_dims - b.exact.shape[1])))
                for b in queries
            ]
        )
        self._scores = np.full((len(self._queries), k), _MIN_SCORE)
        self._ids = np.zeros_like(self._scores)
        self.exact_reads = 0

    def scan(self, block: IndexBlock) -> None:
        """Scan an index block and update each query's top-k results."""
        shared_dims = min(self._queries.shape[1], block.exact.shape[1])
        boxes = np.hstack([part[:, :shared_dims] for part in block.boxes()])
        batch_size = max(1, _BOUNDS_BATCH_SIZE // len(block.ids))
        for start in range(0, len(self._queries), batch_size):
            rows = np.arange(start, min(start + batch_size, len(self._queries)))
            queries = self._queries[rows, :shared_dims].astype(np.float64)
            upper_bounds = np.hstack([queries, np.abs(queries)]) @ boxes.T
            upper_bounds[self._query_ids[rows, None] == block.ids] = -np.inf
            self._refine(rows, upper_bounds, block.ids, block.exact[:, :shared_dims])

    def results(self) -> pa.RecordBatch:
        """Return the results for all queries, in no particular order."""
        has_result = self._scores > _MIN_SCORE
        query_ids = np.repeat(self._query_ids, has_result.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self._ids[has_result],
                "score": self._scores[has_result],
            }
        )

    def _refine(
        self,
        rows: np.ndarray,
        upper_bounds: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score exact vectors by descending upper bound, in growing batches, until no more can enter the top k."""
        batch_size = 2 * self._scores.shape[1]
        while (
            has_candidates := upper_bounds.max(axis=1) >= self._scores[rows, -1]
        ).any():
            rows = rows[has_candidates]
            upper_bounds = upper_bounds[has_candidates]
            batch_size = min(
                batch_size,
                len(ids),
                max(1, _BOUNDS_BATCH_SIZE // (len(rows) * max(vectors.shape[1], 1))),
            )
            query_idx = np.repeat(np.arange(len(rows)), batch_size)
            vector_idx = np.argpartition(upper_bounds, -batch_size, axis=1)[
                :, -batch_size:
            ].ravel()
            is_candidate = (
                upper_bounds[query_idx, vector_idx] >= self._scores[rows[query_idx], -1]
            )
            upper_bounds[query_idx, vector_idx] = -np.inf
            query_idx = rows[query_idx[is_candidate]]
            vector_idx = vector_idx[is_candidate]
            scores = np.einsum(
                "ij,ij->i",
                self._queries[query_idx, : vectors.shape[1]],
                vectors[vector_idx],
            )
            self.exact_reads += len(scores)
            self._admit(query_idx, ids[vector_idx], scores)
            batch_size *= 2

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored candidates into each query's top-k results, deduplicating by id."""
        kth_score = self._scores[query_idx, -1]
        kth_id = self._ids[query_idx, -1]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        rows = np.unique(query_idx[is_better])
        k = self._scores.shape[1]
        query_idx = np.concatenate([query_idx[is_better], np.repeat(rows, k)])
        ids = np.concatenate([ids[is_better], self._ids[rows].ravel()])
        scores = np.concatenate([scores[is_better], self._scores[rows].ravel()])

        id_order = np.lexsort((-scores, ids, query_idx))
        is_duplicate = (query_idx[id_order[1:]] == query_idx[id_order[:-1]]) & (
            ids[id_order[1:]] == ids[id_order[:-1]]
        )
        scores[id_order[1:][is_duplicate]] = _MIN_SCORE
        score_order = np.lexsort((ids, -scores, query_idx))
        top_idx = score_order[
            find_run_starts(query_idx[score_order])[:, None] + np.arange(k)
        ]
        self._scores[rows], self._ids[rows] = scores[top_idx], ids[top_idx]
