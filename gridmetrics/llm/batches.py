"""Split a task's Arrow batches into bounded-size chunks and view them as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def chunk_by_size(
    batches: Batches, size_fn: Callable[[pa.RecordBatch], pa.Array], max_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of at most ``max_size`` plus one row, as measured by ``size_fn``, preserving row order."""
    for batch in batches:
        sizes = size_fn(batch).fill_null(0).to_numpy()
        yield from _slice_batch(
            batch, find_run_starts(lengths_to_offsets(sizes)[:-1] // max_size)
        )


def chunk_by_text_bytes(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most ``max_bytes`` of ``text`` plus one row, preserving row order."""
    return chunk_by_size(
        batches, lambda batch: pc.binary_length(batch["text"]), max_bytes
    )


def chunk_by_group(
    batches: Batches,
    key: str,
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    max_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole groups, up to ``max_weight`` plus one group. Input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        starts = find_run_starts(combined[key].to_numpy())
        chunks = _slice_batch(
            combined,
            starts[
                find_run_starts(
                    lengths_to_offsets(weight_fn(combined))[starts] // max_weight
                )
            ],
        )
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _slice_batch(batch: pa.RecordBatch, starts: np.ndarray) -> list[pa.RecordBatch]:
    return [
        batch.slice(start, length)
        for start, length in zip(starts, np.diff(starts, append=batch.num_rows))
    ]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, with their start offsets and final end offset. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by slicing ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(len(values[:1]), bool), values[1:] != values[:-1]])
    )


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )
