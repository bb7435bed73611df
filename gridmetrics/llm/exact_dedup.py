"""Exact deduplication using one Patricia trie per partition, partitioned by length and content hash.

Each input task first deduplicates map-side in a trie, so even a text that makes up a third of the corpus is
emitted once per task. The distinct strings are then shuffled by length and content hash, and each partition
inserts the full strings into a trie whose terminal nodes keep the smallest identifier. A trie that exceeds its
memory budget spills subtrees to shared storage; they are repartitioned more finely in the next pass.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridmetrics.llm.batches import Batches, chunk_by_text_bytes
from gridmetrics.llm.frames import (
    document_id,
    filter_by_decisions,
    row_hash,
    text_bytes,
)
from gridmetrics.llm.patricia import PatriciaTrie, Terminal
from gridmetrics.llm.skew import salted_join
from gridmetrics.llm.staging import StagedTable
from gridmetrics.session import get_parallelism

WHITESPACE = b" \t\n\v\f\r"
MAX_TRIE_BYTES = 64 * 1024 * 1024

_CHUNK_BYTES = 4 * 1024 * 1024
# A terminal row carries its ``text`` until it is fully deduplicated, and only its ``digest`` afterwards.
_TERMINAL_SCHEMA = pa.schema(
    {
        "length": pa.int64(),
        "content_hash": pa.int64(),
        "text": pa.binary(),
        "digest": pa.binary(),
        "chars": pa.int64(),
        "doc_id": pa.int64(),
        "row_hash": pa.int64(),
        "copies": pa.int64(),
    }
)


def find_exact_duplicates(
    docs: DataFrame, *, ignored: bytes = WHITESPACE, trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Group texts that are identical after removing the ASCII characters in ``ignored``.

    Each group keeps the row with the most code points in its original text, breaking ties by smallest id.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (SHA-256 of
    the normalised text) and ``row_hash``. ``trie_bytes`` limits the trie size per task and does not affect the result.

    Null text is treated as empty, so it matches any text made up only of ignored characters. Null ids sort last.
    Duplicate rows are each counted, and at most one of them is ``kept``. Texts are compared in full regardless
    of length. Empty input produces empty output. Only the ``doc_id`` and ``text`` columns are read.
    """
    char_count = F.length(text_bytes().cast("string")).alias("chars")
    texts = docs.select(
        document_id(), row_hash(), char_count, F.lit(1).alias("copies"), text_bytes()
    )
    terminals = texts.mapInArrow(
        partial(_fold, ignored=ignored, budget=trie_bytes),
        from_arrow_schema(_TERMINAL_SCHEMA),
    )
    canonical_rows = _deduplicate_terminals(terminals, trie_bytes).select(
        "digest",
        F.col("doc_id").alias("keep_id"),
        F.col("row_hash").alias("keep_hash"),
        F.col("copies").alias("group_size"),
    )

    members = (
        texts.select("doc_id", "row_hash", "text")
        .mapInArrow(
            partial(_compute_digests, ignored=ignored),
            "doc_id long, row_hash long, digest binary",
        )
        .groupBy("doc_id", "row_hash", "digest")
        .agg(F.count("*").alias("repeats"))
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.col("row_hash") == F.col("keep_hash")
    )
    return (
        salted_join(
            members, canonical_rows, "digest", spread_by="row_hash", size="group_size"
        )
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .withColumn("kept", is_canonical & (F.col("repeat") == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "digest", "row_hash")
    )


def drop_exact_duplicates(docs: DataFrame, *, ignored: bytes = WHITESPACE) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all input columns."""
    return filter_by_decisions(docs, find_exact_duplicates(docs, ignored=ignored))


def _deduplicate_terminals(terminals: DataFrame, budget: int) -> DataFrame:
    """Return one terminal per distinct string. Each pass finalises at least one string per partition."""
    pass_outputs = []
    num_partitions = get_parallelism(terminals.sparkSession)
    while True:
        partitioned = terminals.repartition(
            num_partitions,
            F.xxhash64("length", "content_hash", F.lit(len(pass_outputs))),
        )
        result = StagedTable(
            partitioned.mapInArrow(
                partial(_deduplicate_partition, budget=budget),
                from_arrow_schema(_TERMINAL_SCHEMA),
            ),
            spilled=F.count("text"),
            spilled_bytes=F.sum(F.length("text")),
        )
        pass_outputs.append(result.rows.where(F.col("digest").isNotNull()))
        if not result.totals["spilled"]:
            return reduce(DataFrame.union, pass_outputs)
        terminals = result.rows.where(F.col("text").isNotNull())
        num_partitions = max(
            2 * num_partitions, math.ceil(2 * result.totals["spilled_bytes"] / budget)
        )


def _fold(batches: Batches, ignored: bytes, budget: int) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side within an input task, flushing and resetting the trie when it exceeds ``budget``."""
    trie = PatriciaTrie()
    for text, sort_key, copies in _read_terminals(batches):
        trie.insert(text.translate(None, ignored), sort_key, copies)
        if trie.exceeds(budget):
            yield from _write_terminals(trie, settled=False)
            trie = PatriciaTrie()
    yield from _write_terminals(trie, settled=False)


def _deduplicate_partition(batches: Batches, budget: int) -> Iterator[pa.RecordBatch]:
    """Deduplicate the strings that fit in the partition's trie, and emit spilled strings for the next pass."""
    trie = PatriciaTrie()

    def insert_and_spill() -> Iterator[Terminal]:
        for terminal in _read_terminals(batches):
            if not trie.insert(*terminal):
                yield terminal
            while trie.exceeds(budget):
                yield from trie.spill()

    yield from _write_terminals(insert_and_spill(), settled=False)
    yield from _write_terminals(trie, settled=True)


def _read_terminals(batches: Batches) -> Iterator[Terminal]:
    """Yield one terminal per row, with a sort key that ranks the row to keep first."""
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        columns = (
            chunk[name].to_pylist()
            for name in ("text", "chars", "doc_id", "row_hash", "copies")
        )
        for text, char_count, doc_id, hash_value, copies in zip(*columns):
            yield Terminal(
                text, (-char_count, doc_id is None, doc_id, hash_value), copies
            )


def _write_terminals(
    terminals: Iterable[Terminal], *, settled: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for content, (negated_chars, _, doc_id, hash_value), copies in terminals:
        row = {
            "length": len(content),
            "chars": -negated_chars,
            "doc_id": doc_id,
            "row_hash": hash_value,
            "copies": copies,
        }
        if settled:
            row["digest"] = hashlib.sha256(content).digest()
        else:
            row |= {"text": content, "content_hash": xxhash.xxh32_intdigest(content)}
        rows.append(row)
        buffered_bytes += len(content)
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _TERMINAL_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _TERMINAL_SCHEMA)


def _compute_digests(batches: Batches, ignored: bytes) -> Iterator[pa.RecordBatch]:
    """Replace each text with its digest, the join key to its terminal, so no task has to hold a whole group."""
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        digests = [
            hashlib.sha256(text.translate(None, ignored)).digest()
            for text in chunk["text"].to_pylist()
        ]
        yield chunk.drop_columns("text").append_column(
            "digest", pa.array(digests, pa.binary())
        )
