"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.ball_hashing import MAX_VARIANTS_PER_CELL, find_hamming_edges
from gridmetrics.llm.batches import Batches, chunk_by_text_bytes
from gridmetrics.llm.components import find_roots
from gridmetrics.llm.frames import (
    document_id,
    filter_by_decisions,
    row_hash,
    text_bytes,
)
from gridmetrics.llm.skew import salted_join
from gridmetrics.llm.staging import StagedTable

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_CHUNK_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_variants_per_cell: int = MAX_VARIANTS_PER_CELL,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (see :func:`fingerprint`, as a signed long),
    ``component_id`` (the group's smallest id), ``group_size``, ``kept`` (whether it has that id) and ``row_hash``.
    ``max_variants_per_cell`` limits memory per task and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Texts are never truncated. Null ids
    sort last. Duplicate rows all get the same result, and ``row_hash`` breaks ties between different texts with the
    same id. Empty input returns an empty result. Only ``doc_id`` and ``text`` are read.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = docs.select(document_id(), row_hash(), text_bytes())
    fingerprints = StagedTable(
        texts.mapInArrow(
            partial(_compute_fingerprints, width=shingle_words),
            "doc_id long, row_hash long, fingerprint long",
        )
    )
    roots = find_roots(
        find_hamming_edges(fingerprints.rows, max_distance, max_variants_per_cell)
    )

    with_roots = salted_join(
        fingerprints.rows,
        roots.rows.toDF("fingerprint", "root"),
        "fingerprint",
        "left",
        spread_by="row_hash",
    )
    members = StagedTable(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    fingerprints.discard()
    roots.discard()

    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    groups = StagedTable(
        members.rows.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("group_size")
        )
    )
    return salted_join(
        members.rows, groups.rows, "root", spread_by="row_hash", size="group_size"
    ).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (sort_key == F.col("first")).alias("kept"),
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` group, preserving all columns."""
    return filter_by_decisions(
        docs,
        find_near_duplicates(
            docs, shingle_words=shingle_words, max_distance=max_distance
        ),
    )


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes, counting duplicates.

    A shingle is ``width`` ASCII-lowercased words joined by spaces. A text with fewer words is a single shingle.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for words in _iter_word_blocks(text, width):
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _iter_word_blocks(text: bytes, width: int) -> Iterator[list[bytes]]:
    """Yield the words in blocks of bounded size, overlapping so that each shingle is in exactly one block."""
    words, start, has_yielded = [], 0, False
    while start < len(text):
        whitespace_match = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        words += text[start:end].lower().split()
        start = end
        if len(words) >= width:
            yield words
            words = words[len(words) - width + 1 :]
            has_yielded = True
    if words and not has_yielded:
        yield words


def _compute_fingerprints(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        fingerprints = [fingerprint(text, width) for text in chunk["text"].to_pylist()]
        yield chunk.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )
