"""Exact substring deduplication using a distributed suffix array.

A window is the first ``min_bytes`` of a suffix. It is a duplicate if and only if an adjacent suffix array entry
shares it. The array is built in buckets keyed by each window's anchor (see ``minimizers``), so equal windows
are co-located and a run of consecutive windows is shuffled as a single text segment.

1. Count anchors. A suffix that is alone in its bucket needs no sorting, so its text is not shuffled to a bucket.
2. Extract the remaining runs as segments. Identical segments are deduplicated and counted before the shuffle.
3. Re-split buckets with too many segments using longer anchors, up to the full window.
4. Sort each bucket's suffixes with a deep-shallow sort (see ``suffix_sort``) and compare adjacent entries.
5. Join the unique windows back to their documents and remove the bytes covered by any other window.

Only unique windows are emitted, so no step has to enumerate the occurrences of a frequent passage.
Hashes are only used for bucketing: window equality is always checked by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.batches import (
    Batches,
    to_binary_array,
    expand_lengths,
    flatten_to_bytes,
    chunk_by_group,
    to_list_array,
    lengths_to_offsets,
    chunk_by_text_bytes,
)
from gridmetrics.llm.frames import ROW_KEY, document_id, id_key, row_hash, text_bytes
from gridmetrics.llm.minimizers import find_anchored_runs
from gridmetrics.llm.skew import split_hot_keys
from gridmetrics.llm.staging import StagedTable
from gridmetrics.llm.suffix_sort import is_tied, rank_suffixes
from gridmetrics.session import get_parallelism

MIN_BYTES = 200
MAX_BUCKET_SEGMENTS = 512

_CHUNK_BYTES = 1 << 20
_SUFFIXES_PER_CHUNK = 1 << 17
_MAX_INITIAL_GRAM_LENGTH = 64
_RESPLIT_FACTOR = 8

# When a row represents multiple copies, its location is arbitrary and is never used.
_RUN_SCHEMA = "id_key long, row_hash long, start long, windows long"
_ANCHOR_SCHEMA = f"{_RUN_SCHEMA}, anchor long, copies long"
_SEGMENT_SCHEMA = "id_key long, row_hash long, start long, anchor long, lead long, copies long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once in the corpus.

    Occurrences may overlap or be in the same document, but never cross document boundaries. Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as end-exclusive UTF-8 byte offsets)
    and ``kept``, the remaining bytes. ``kept`` is binary because a span may end in the middle of a character.
    ``bucket_segments`` limits how many segments are sorted together and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts are never truncated.
    Null and duplicate ids are passed through; a duplicate row counts as another copy of its text. Empty input
    returns an empty result. Only ``doc_id`` and ``text`` are read.
    """
    if min_bytes < 1 or bucket_segments < 1:
        raise ValueError("min_bytes and bucket_segments must be positive")
    gram_lengths = _gram_lengths(min_bytes)
    texts = docs.select(document_id(), id_key(), row_hash(), text_bytes())

    anchors = texts.mapInArrow(
        partial(_count_anchors, length=min_bytes, gram=gram_lengths[0]), _ANCHOR_SCHEMA
    )
    singleton_runs = StagedTable(
        _merge_runs(_fold(anchors, "anchor").filter(F.col("copies") == 1))
    )

    def segment_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _split_into_segments(
            _extract_candidate_spans(batches, min_bytes), min_bytes, gram_lengths[0]
        )

    segments = _with_unique_runs(texts, singleton_runs.rows).mapInArrow(
        segment_documents, _SEGMENT_SCHEMA
    )
    unique_runs = _find_unique_windows(
        segments, min_bytes, gram_lengths[1:], bucket_segments
    )
    texts_with_runs = _with_unique_runs(
        texts, singleton_runs.rows.union(unique_runs.rows)
    )
    return texts_with_runs.mapInArrow(
        partial(_remove_duplicate_spans, length=min_bytes), _RESULT_SCHEMA
    )


def _gram_lengths(length: int) -> list[int]:
    """Return increasing anchor lengths, from one that gives long runs to the full window (one bucket per window)."""
    gram_lengths = [max(1, min(_MAX_INITIAL_GRAM_LENGTH, length // 3))]
    while gram_lengths[-1] < length:
        gram_lengths.append(length - (length - gram_lengths[-1]) // _RESPLIT_FACTOR)
    return gram_lengths


def _fold(df: DataFrame, *keys: str) -> DataFrame:
    location_aggs = [
        F.min(name).alias(name) for name in df.columns if name not in (*keys, "copies")
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location_aggs)


def _find_unique_windows(
    segments: DataFrame,
    length: int,
    resplit_gram_lengths: list[int],
    bucket_segments: int,
) -> StagedTable:
    """Sort the segments' suffixes in buckets of bounded size, and return the runs of windows that occur once."""
    levels = [StagedTable(_fold(segments, "anchor", "lead", "text"))]
    bucket_dfs = [levels[0].rows]
    for gram in resplit_gram_lengths:
        bucket_dfs[-1], hot_df = split_hot_keys(
            bucket_dfs[-1], "anchor", F.lit(1), bucket_segments, spread_by="text"
        )
        if hot_df is None:
            break
        resplit_df = hot_df.mapInArrow(
            partial(_split_into_segments, length=length, gram=gram), _SEGMENT_SCHEMA
        )
        levels.append(StagedTable(_fold(resplit_df, "anchor", "lead", "text")))
        bucket_dfs.append(levels[-1].rows)

    partitioned_df = reduce(DataFrame.unionByName, bucket_dfs).repartition(
        get_parallelism(segments.sparkSession), "anchor"
    )
    unique_runs = StagedTable(
        partitioned_df.sortWithinPartitions("anchor").mapInArrow(
            partial(_sort_buckets, length=length), _RUN_SCHEMA
        )
    )
    for level in levels:
        level.discard()
    return unique_runs


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs so the same windows take fewer rows."""
    sorted_runs = (
        runs.select(*ROW_KEY, "start", "windows")
        .repartition(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY, "start")
    )
    return sorted_runs.mapInArrow(
        lambda batches: map(_merge_adjacent, batches), _RUN_SCHEMA
    )


def _with_unique_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    runs_by_doc = runs.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "windows")).alias("unique")
    )
    return texts.join(runs_by_doc.hint("merge"), ROW_KEY, "left")


def _build_keyed_batch(
    chunk: pa.RecordBatch, row_idx: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch of the document keys at ``row_idx``, followed by the given columns."""
    return pa.record_batch(
        {name: chunk[name].take(row_idx) for name in ROW_KEY} | columns
    )


def _count_anchors(
    batches: Batches, length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        data, offsets = flatten_to_bytes(chunk["text"])
        runs = find_anchored_runs(data, offsets, length, gram)
        anchors, first_idx, counts = np.unique(
            runs.anchor, return_index=True, return_counts=True
        )
        row_idx = runs.row[first_idx]
        start = runs.start[first_idx] - offsets[row_idx]
        yield _build_keyed_batch(
            chunk,
            row_idx,
            start=start,
            windows=runs.windows[first_idx],
            anchor=anchors,
            copies=counts,
        )


def _merge_adjacent(runs: pa.RecordBatch) -> pa.RecordBatch:
    ids, hashes, starts, window_counts = (column.to_numpy() for column in runs.columns)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (
        (ids[1:] != ids[:-1])
        | (hashes[1:] != hashes[:-1])
        | (starts[1:] != (starts + window_counts)[:-1])
    )
    first_idx = np.flatnonzero(is_run_start)
    return _build_keyed_batch(
        runs,
        first_idx,
        start=starts[first_idx],
        windows=np.add.reduceat(window_counts, first_idx),
    )


def _find_non_unique_spans(
    chunk: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index and flattened start and end byte offsets of each run of windows not in ``unique``."""
    unique_runs = chunk["unique"].flatten()
    unique_starts = (
        offsets[pc.list_parent_indices(chunk["unique"]).to_numpy()]
        + unique_runs.field("start").to_numpy()
    )
    # No window starts in the last ``length - 1`` bytes of a text, so these tails delimit gaps just like unique runs.
    tail_starts = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    gap_ends = np.sort(np.concatenate([unique_starts, tail_starts]))
    gap_starts = np.sort(
        np.concatenate(
            [unique_starts + unique_runs.field("windows").to_numpy(), offsets[:-1]]
        )
    )
    starts, ends = (bound[gap_starts < gap_ends] for bound in (gap_starts, gap_ends))
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends + length - 1


def _extract_candidate_spans(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the document spans whose windows may be duplicates."""
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        data, offsets = flatten_to_bytes(chunk["text"])
        row_idx, starts, ends = _find_non_unique_spans(chunk, offsets, length)
        span_texts = pa.array(
            [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
        )
        yield _build_keyed_batch(
            chunk,
            row_idx,
            start=starts - offsets[row_idx],
            copies=np.ones_like(row_idx),
            text=span_texts,
        )


def _split_into_segments(
    batches: Batches, length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split text spans into one segment per run of windows, deduplicating and counting identical segments."""
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        data, offsets = flatten_to_bytes(chunk["text"])
        runs = find_anchored_runs(data, offsets, length, gram)
        buffer, segment_to_id = data.tobytes(), {}
        bounds = zip(runs.start, runs.start + runs.windows + length - 1)
        segment_ids = np.fromiter(
            (
                segment_to_id.setdefault(buffer[start:end], len(segment_to_id))
                for start, end in bounds
            ),
            np.int64,
        )
        first_idx = np.unique(segment_ids, return_index=True)[1]
        row_idx = runs.row[first_idx]
        yield _build_keyed_batch(
            chunk,
            row_idx,
            start=chunk["start"].to_numpy()[row_idx]
            + runs.start[first_idx]
            - offsets[row_idx],
            anchor=runs.anchor[first_idx],
            lead=runs.lead[first_idx],
            copies=np.bincount(
                segment_ids, chunk["copies"].to_numpy()[runs.row]
            ).astype(np.int64),
            text=pa.array(list(segment_to_id), pa.binary()),
        )


def _sort_buckets(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    def count_windows(segments: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(segments["text"]).to_numpy() - length + 1

    for chunk in chunk_by_group(batches, "anchor", count_windows, _SUFFIXES_PER_CHUNK):
        data, offsets = flatten_to_bytes(chunk["text"])
        segment_idx, window_offsets = expand_lengths(count_windows(chunk))
        # Equal windows also have the same anchor offset, so each bucket can be subdivided by it.
        anchor_ids = np.unique(chunk["anchor"].to_numpy(), return_inverse=True)[1]
        buckets = (anchor_ids * length + chunk["lead"].to_numpy())[
            segment_idx
        ] - window_offsets
        ranks = rank_suffixes(
            data, offsets[segment_idx] + window_offsets, buckets, length
        )

        is_unique = ~is_tied(ranks) & (chunk["copies"].to_numpy() == 1)[segment_idx]
        segment_idx = segment_idx[is_unique]
        window_offsets = window_offsets[is_unique]
        start = chunk["start"].to_numpy()[segment_idx] + window_offsets
        yield _merge_adjacent(
            _build_keyed_batch(
                chunk, segment_idx, start=start, windows=np.ones_like(start)
            )
        )


def _remove_duplicate_spans(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        data, offsets = flatten_to_bytes(chunk["text"])
        row_idx, starts, ends = _find_non_unique_spans(chunk, offsets, length)
        is_span_start = np.ones(len(row_idx), bool)
        is_span_start[1:] = (row_idx[1:] != row_idx[:-1]) | (starts[1:] > ends[:-1])
        row_idx, starts, ends = (
            row_idx[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )

        first_span_idx = np.searchsorted(row_idx, np.arange(len(offsets)))
        retained_bytes = np.concatenate(
            [data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])]
        )
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, first_span_idx),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(ends - starts)[first_span_idx],
                ),
            }
        )
