"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as fit in its target. To fill the remainder, each document
gets an exponential sampling key divided by its quality, and documents are selected in key order up to the word budget.

To avoid sorting a whole source in one task, keys are bucketed into narrow ranges. A histogram gives the cumulative
word count before each range, so sorting and running totals are only needed within a range.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.batches import flatten_to_bytes, chunk_by_text_bytes
from gridmetrics.llm.frames import pack_row, text_bytes, unpack_row
from gridmetrics.llm.staging import StagedTable
from gridmetrics.session import get_parallelism

MAX_EPOCHS = 3

_MIN_QUALITY = 1e-6
_MAX_QUALITY = 1e6
# With n ranges per doubling of the key, each range is expected to hold at most 1/(4n) of its source.
_RANGES_PER_TASK = 2
_CHUNK_BYTES = 1 << 18
# Spark numbers the rows of a partition consecutively in the low bits of monotonically_increasing_id.
_ROW_NUMBER_BITS = 33


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """Compute how many times each document appears in a mix of ``budget_share`` times the corpus size.

    ``weights`` has ``source`` and ``weight`` columns. The budget is allocated by weight, with each source capped at
    ``max_epochs`` times its size; the excess is redistributed until no source exceeds its cap. ``size`` defaults to
    :func:`word_count` and ``quality`` to :func:`prose_ratio`. Documents are never split, so a source misses its
    target by at most half a document. The result is deterministic for a given input and seed on any cluster.

    Returns every input row with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times
    size), replacing input columns of the same name. Null is treated as a separate source. Sources without a
    positive, finite weight get no budget, and multiple weights for a source are summed. Null text has size 0, and
    null quality is treated as the minimum. Long texts are counted in full. Duplicate rows get the same sampling key
    and are selected consecutively. Null ids are preserved. Empty input produces empty output.
    """
    mixed = _compute_mix(docs, weights, size, quality, budget_share, max_epochs, seed)
    return unpack_row(mixed, "size", "source_size", "target", "copies", "taken")


def build_mixed_corpus(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """Build the mixed corpus by repeating each input row ``copies`` times, as computed by :func:`mix_sources`."""
    mixed = _compute_mix(docs, weights, size, quality, budget_share, max_epochs, seed)
    return unpack_row(
        mixed.withColumn("epoch", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sort_order = F.col("source").asc_nulls_last()
    sources = docs.select(F.col("source").cast("string")).distinct().orderBy(sort_order)
    indexed_sources = StagedTable(
        sources.withColumns(
            {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    counts = dict(indexed_sources.rows.groupBy("part").count().collect())
    partition_offsets = accumulate(
        (counts.get(partition, 0) for partition in range(max(counts, default=0))),
        initial=0,
    )
    row_index = F.lit(list(partition_offsets))[F.col("part")] + F.col("id") % (
        1 << _ROW_NUMBER_BITS
    )
    weight = F.lit([float(weight) for weight in weights])[
        (row_index % len(weights)).cast("int")
    ]
    return indexed_sources.rows.select("source", weight.alias("weight"))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.arrow_udf(_count_words, "long")(text_bytes())


def prose_ratio() -> Column:
    """Return the fraction of ``text`` bytes that are lowercase letters, spaces or non-ASCII. Markup and all caps lower it."""
    return F.try_divide(
        F.arrow_udf(_count_prose, "long")(text_bytes()), F.length(text_bytes())
    )


def _compute_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None,
    quality: Column | None,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size = word_count() if size is None else size
    quality = prose_ratio() if quality is None else quality
    keyed_docs = _with_sampling_keys(docs, size, quality, seed)
    histogram = StagedTable(
        keyed_docs.groupBy("source_key", "key_range").agg(F.sum("size").alias("words"))
    )
    targets = _compute_source_targets(histogram.rows, weights, budget_share, max_epochs)

    source_window = Window.partitionBy("source_key").orderBy("key_range")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    preceding_words = F.sum("words").over(source_window) - F.col("words")
    budgets = histogram.rows.join(targets, "source_key").select(
        "source_key",
        "key_range",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (F.col("target") - epochs * F.col("source_size") - preceding_words).alias(
            "words_left"
        ),
    )

    range_window = Window.partitionBy("source_key", "key_range").orderBy(
        "key", "row.doc_id"
    )
    cumulative_words = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_sampled = cumulative_words - F.col("size") / 2 < F.col("words_left")
    return (
        keyed_docs.join(budgets.hint("merge"), ["source_key", "key_range"], "left")
        .withColumn("copies", (F.col("epochs") + is_sampled.cast("int")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def _source_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _with_sampling_keys(
    docs: DataFrame, size: Column, quality: Column, seed: int
) -> DataFrame:
    quality = F.nanvl(quality.cast("double"), F.lit(0.0))
    scored_docs = docs.select(
        pack_row(),
        _source_key(),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.least(F.greatest(quality, F.lit(_MIN_QUALITY)), F.lit(_MAX_QUALITY)).alias(
            "quality"
        ),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "size"), 12) + 0.5
    ) / 2**52
    ranges_per_doubling = _RANGES_PER_TASK * get_parallelism(docs.sparkSession)
    keyed_docs = scored_docs.withColumn("key", -F.ln(uniform) / F.col("quality"))
    return keyed_docs.withColumn(
        "key_range", F.floor(F.log2("key") * ranges_per_doubling)
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target. Only global aggregates are collected to the driver."""
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sizes = histogram.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    sources = StagedTable(
        sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0}),
        words=F.sum("source_size"),
    )

    budget = budget_share * sources.totals["words"]
    cap = F.col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        num_capped, capped_words, uncapped_weight = sources.rows.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.rows.withColumn(
                "target",
                F.least(F.col("weight") * words_per_weight, cap.cast("double")),
            )
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _count_words(texts: pa.Array) -> pa.Array:
    def is_word_start(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        is_whitespace = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
        follows_boundary = np.roll(is_whitespace, 1)
        follows_boundary[text_starts] = True
        return follows_boundary & ~is_whitespace

    return _count_bytes(texts, is_word_start)


def _count_prose(texts: pa.Array) -> pa.Array:
    def is_prose(data: np.ndarray, _: np.ndarray) -> np.ndarray:
        return (
            (data == ord(" ")) | (data >= ord("a")) & (data <= ord("z")) | (data > 127)
        )

    return _count_bytes(texts, is_prose)


def _count_bytes(
    texts: pa.Array, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.Array:
    """Count the bytes in each text that match ``predicate``, which takes the flattened bytes and text start offsets."""
    counts = np.zeros(len(texts), np.int64)
    row_offset = 0
    for chunk in chunk_by_text_bytes([pa.record_batch({"text": texts})], _CHUNK_BYTES):
        data, offsets = flatten_to_bytes(chunk["text"])
        nonempty = np.flatnonzero(np.diff(offsets))
        counts[row_offset + nonempty] = np.add.reduceat(
            predicate(data, offsets[nonempty]), offsets[nonempty], dtype=np.int32
        )
        row_offset += chunk.num_rows
    return pa.array(counts)
