"""Find edges between 64-bit fingerprints within a given Hamming distance using a meet-in-the-middle search.

Two fingerprints are within ``2r`` bits of each other if and only if some variant is within ``r`` bits of both.
Each fingerprint therefore emits all variants within half the distance, and matching variants are grouped.

At distance 4 that is 2,081 variants each, too many to shuffle individually. They are instead partitioned by bit
prefix, or *cell*: one row represents all of a fingerprint's variants in a cell, and the task processing the cell
enumerates the remaining bits. Each variant is still generated exactly once. Oversized cells are split on a
longer prefix before the shuffle, which also breaks up dense clusters of near-duplicates.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.batches import (
    Batches,
    chunk_by_group,
    lengths_to_offsets,
    find_run_starts,
)
from gridmetrics.llm.skew import split_hot_keys
from gridmetrics.llm.staging import StagedTable
from gridmetrics.session import get_parallelism

MAX_VARIANTS_PER_CELL = 1 << 19

_BITS = 64
_MAX_HAMMING_DISTANCE = 6
# Use at least 4,096 cells so that they are evenly distributed across tasks.
_MIN_CELL_BITS = 12
_BITS_PER_SPLIT = 12
_CHUNK_VARIANTS = 1 << 18
_FILTER_BITS = 18
_MAX_UNION_FIND_NODES = 1 << 18


def find_hamming_edges(
    df: DataFrame, max_distance: int, max_cell_variants: int = MAX_VARIANTS_PER_CELL
) -> DataFrame:
    """Return (``left``, ``right``) edges between ``fingerprint`` values that differ in at most ``max_distance`` bits.

    A pair is omitted only if the returned edges already connect it, so the connected components are exact.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_HAMMING_DISTANCE}")
    radius = math.ceil(max_distance / 2)
    fingerprints = StagedTable(df.select("fingerprint").distinct())
    target_cell_count = (
        2 * fingerprints.count * _ball_size(_BITS, radius) // max_cell_variants
    )
    num_partitions = get_parallelism(df.sparkSession)

    pending_df = fingerprints.rows.repartition(
        num_partitions, "fingerprint"
    ).withColumns({"cell": F.lit(0), "spare": F.lit(radius)})
    prefix_bits, step, cell_dfs = (
        0,
        max(_MIN_CELL_BITS, target_cell_count.bit_length()),
        [],
    )
    while pending_df is not None:
        split_df = _split_cells(
            pending_df, prefix_bits, min(prefix_bits + step, _BITS), radius
        )
        prefix_bits, step = min(prefix_bits + step, _BITS), _BITS_PER_SPLIT
        if prefix_bits == _BITS:
            ready_df, pending_df = split_df, None
        else:
            num_variants = F.lit(
                [_ball_size(_BITS - prefix_bits, flips) for flips in range(radius + 1)]
            )[F.col("spare")]
            ready_df, pending_df = split_hot_keys(
                split_df,
                "cell",
                num_variants,
                max_cell_variants,
                spread_by="fingerprint",
            )
        cell_dfs.append(
            ready_df.select(
                "cell",
                "fingerprint",
                F.lit(_BITS - prefix_bits).cast("byte").alias("open_bits"),
            )
        )

    partitioned_df = (
        reduce(DataFrame.union, cell_dfs)
        .repartition(num_partitions, "cell")
        .sortWithinPartitions("cell")
    )
    return partitioned_df.mapInArrow(
        partial(_find_collision_edges, max_distance=max_distance),
        "left long, right long",
    )


def _ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, flips) for flips in range(radius + 1))


def _flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the given bit positions."""
    bit_subsets = (
        subset for flips in range(radius + 1) for subset in combinations(bits, flips)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in bit_subsets], np.uint64
    )


def _split_cells(
    df: DataFrame, prefix_bits: int, new_prefix_bits: int, radius: int
) -> DataFrame:
    """Extend each cell prefix to ``new_prefix_bits``, emitting a row per prefix reachable within ``spare`` bit flips."""
    bits = range(_BITS - new_prefix_bits, _BITS - prefix_bits)
    masks = F.array(
        *(_long_array(_flip_masks(bits, flips)) for flips in range(radius + 1))
    )
    new_bits_mask = F.lit(int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64)))
    variant_bits = (
        F.col("fingerprint").bitwiseXOR(F.col("mask")).bitwiseAND(new_bits_mask)
    )
    return df.withColumn("mask", F.explode(masks[F.col("spare")])).select(
        "fingerprint",
        F.col("cell").bitwiseOR(variant_bits).alias("cell"),
        (F.col("spare") - F.bit_count("mask")).alias("spare"),
    )


def _long_array(values: np.ndarray) -> Column:
    return F.split(F.lit(",".join(map(str, values.view(np.int64)))), ",").cast(
        "array<long>"
    )


def _find_collision_edges(
    batches: Batches, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Enumerate all variants in each cell and emit edges between fingerprints that share a variant."""
    balls = _HammingBalls(math.ceil(max_distance / 2))
    parents = {}
    for chunk in chunk_by_group(batches, "cell", balls.sizes, _CHUNK_VARIANTS):
        left, right = _find_colliding_pairs(*balls.shared_variants(chunk))
        is_match = (left != right) & (np.bitwise_count(left ^ right) <= max_distance)
        pairs = sorted(
            set(
                zip(
                    left[is_match].view(np.int64).tolist(),
                    right[is_match].view(np.int64).tolist(),
                )
            )
        )
        if len(parents) > _MAX_UNION_FIND_NODES:
            parents.clear()
        edges = np.array(
            [pair for pair in pairs if _union_components(parents, *pair)], np.int64
        ).reshape(-1, 2)
        if len(edges):
            yield pa.record_batch({"left": edges[:, 0], "right": edges[:, 1]})


class _HammingBalls:
    """Expands (``cell``, ``fingerprint``, ``open_bits``) rows into the variants they represent."""

    def __init__(self, radius: int):
        self._radius = radius
        self._sizes = np.array(
            [
                _ball_size(num_bits, flips)
                for num_bits in range(_BITS)
                for flips in range(radius + 1)
            ]
        )
        self._masks: dict[int, np.ndarray] = {}

    def sizes(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the number of variants each row represents."""
        return self._sizes[self._describe(batch)[2]]

    def shared_variants(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return all duplicated variants and their fingerprints. May include a few false positives."""
        fingerprints, centres, mask_keys = self._describe(batch)
        order = np.argsort(mask_keys, kind="stable")
        groups = np.split(order, find_run_starts(mask_keys[order])[1:])
        variants = np.concatenate(
            [
                (centres[group, None] ^ self._masks_of(mask_keys[group[0]])).ravel()
                for group in groups
            ]
        )

        sorted_variants = np.sort(variants)
        filter_mask = (1 << _FILTER_BITS) - 1
        duplicate_filter = np.zeros(filter_mask + 1, bool)
        duplicate_filter[
            sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]].view(
                np.int64
            )
            & filter_mask
        ] = True
        candidate_indices = np.flatnonzero(
            duplicate_filter[variants.view(np.int64) & filter_mask]
        )
        row_indices = order[
            np.searchsorted(
                lengths_to_offsets(self._sizes[mask_keys[order]]),
                candidate_indices,
                "right",
            )
            - 1
        ]
        return variants[candidate_indices], fingerprints[row_indices]

    def _describe(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return each row's fingerprint, nearest variant in the cell, and key encoding suffix length and remaining flips."""
        cells, fingerprints = (
            batch[name].to_numpy().view(np.uint64) for name in ("cell", "fingerprint")
        )
        suffix_bits = batch["open_bits"].to_numpy().astype(np.int64)
        centres = cells | fingerprints & ((1 << suffix_bits) - 1).view(np.uint64)
        remaining_flips = self._radius - np.bitwise_count(centres ^ fingerprints)
        return fingerprints, centres, suffix_bits * (self._radius + 1) + remaining_flips

    def _masks_of(self, mask_key: int) -> np.ndarray:
        if mask_key not in self._masks:
            suffix_bits, remaining_flips = divmod(mask_key, self._radius + 1)
            self._masks[mask_key] = _flip_masks(range(suffix_bits), remaining_flips)
        return self._masks[mask_key]


def _find_colliding_pairs(
    variants: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each fingerprint with the one nearest to their shared variant.

    If any two fingerprints sharing a variant are within the distance threshold, so are all pairs returned for it.
    """
    order = np.lexsort(
        (fingerprints, np.bitwise_count(variants ^ fingerprints), variants)
    )
    group_starts = find_run_starts(variants[order])
    fingerprints = fingerprints[order]
    return (
        np.repeat(fingerprints[group_starts], np.diff(group_starts, append=len(order))),
        fingerprints,
    )


def _union_components(parents: dict[int, int], left: int, right: int) -> bool:
    """Add an edge to the task-local union-find forest. Return whether it merged two separate components."""
    roots = []
    for node in (left, right):
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        roots.append(node)
    if roots[0] != roots[1]:
        parents[max(roots)] = min(roots)
    return roots[0] != roots[1]
