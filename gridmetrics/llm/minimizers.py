"""Minimizer anchors for sliding byte windows. Identical windows always share an anchor; adjacent ones usually do."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridmetrics.llm.batches import find_run_starts

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Process windows in blocks to keep the working set in cache regardless of text length.
_BLOCK_WINDOWS = 1 << 15


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    ``start`` is the first window's position in the flattened byte buffer. ``lead`` is the anchor's offset in that window.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> AnchoredRuns:
    """Group all ``length``-byte windows that lie within a single text into runs by anchor.

    A window's anchor is the hash of its minimizer: the leftmost ``gram``-byte substring with the smallest
    hash. It depends only on the window's own bytes.
    """
    block_runs = [
        _find_block_runs(
            data[block_start : block_start + _BLOCK_WINDOWS + length - 1],
            block_start,
            offsets,
            length,
            gram,
        )
        for block_start in range(0, len(data) - length + 1, _BLOCK_WINDOWS)
    ]
    empty_runs = AnchoredRuns(*np.empty((len(AnchoredRuns._fields), 0), np.int64))
    return AnchoredRuns(*map(np.concatenate, zip(empty_runs, *block_runs)))


def _find_block_runs(
    block: np.ndarray, block_start: int, offsets: np.ndarray, length: int, gram: int
) -> AnchoredRuns:
    hashes = block.astype(np.uint64)
    for step in _doubling_steps(gram):
        hashes = (
            hashes[:-step] * np.uint64(pow(int(_HASH_MULTIPLIER), step, 1 << 64))
            + hashes[step:]
        )
    hashes *= _HASH_MULTIPLIER

    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(length - gram + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    # Also split runs where windows start or stop crossing a text boundary.
    boundaries = np.concatenate([offsets, offsets - length + 1]) - block_start
    starts = np.union1d(
        find_run_starts(minimizers),
        boundaries[(boundaries >= 0) & (boundaries < len(minimizers))],
    )
    run_lengths = np.diff(starts, append=len(minimizers))
    rows = np.searchsorted(offsets, block_start + starts, "right") - 1
    anchor_positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    runs = (
        rows,
        block_start + starts,
        run_lengths,
        hashes[anchor_positions].view(np.int64),
        anchor_positions - starts,
    )
    within_text = block_start + starts + length <= offsets[rows + 1]
    return AnchoredRuns(*(column[within_text] for column in runs))


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``width``, at most doubling it at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        yield step
        span += step
