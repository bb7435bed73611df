"""Character shingles of lines: MinHash bands, bitmaps and exact Jaccard similarity. DataFrame operations only.

Signatures and bitmaps explode each line into shingles and aggregate them, because that uses code generation
while higher-order functions are interpreted. A line shorter than the shingle width is a single shingle.
"""

import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.frames import evaluate_once

# A fixed-width encoding allows slicing shingles by byte offset; with a string Spark would scan from the start.
# Signatures only generate candidate pairs, so they use the cheaper UTF-16, where surrogate pairs count as two.
_EXACT, _COMPACT = "UTF-32", "UTF-16BE"
_CHARACTER_BYTES = {_EXACT: 4, _COMPACT: 2}
_HASH_MASK = (1 << 32) - 1
# Subtracting this maps a 32-bit hash to a signed int, preserving its order and that of its product with an odd factor.
_INT_OFFSET = 1 << 31
_ANSI_SETTING = "spark.sql.ansi.enabled"
# Updating an aggregate costs more than permuting a hash, so several shingles are batched into one update.
# At about 33 or more, the generated method exceeds the JVM's 8,000-byte JIT compilation limit.
_SHINGLES_PER_ROW = 28
_BITMAP_WORDS = 64


def compute_band_keys(
    lines: DataFrame,
    keys: Sequence[str],
    passthrough_cols: Sequence[str],
    width: int,
    num_bands: int,
    rows_per_band: int,
) -> DataFrame:
    """Return each line's ``passthrough_cols`` and its LSH ``buckets``: one hash per band of its MinHash signature.

    Each of the ``num_bands * rows_per_band`` signature values is the minimum over all shingles under a separate
    permutation, so bands match independently even for short lines. Each shingle is hashed once, and each permutation
    multiplies that hash by a different odd number. No shuffle is needed if ``lines`` is partitioned by ``keys``.
    """

    def minhash(multiplier: int) -> Column:
        permuted_hashes = ", ".join(
            f"hash_{position} * {multiplier}" for position in range(_SHINGLES_PER_ROW)
        )
        return F.expr(f"min(least({permuted_hashes})) + {_INT_OFFSET}L")

    # An odd multiplier permutes the 32-bit hashes, and one below 2**31 fits in an int.
    multipliers = random.Random(0).sample(
        range(1, 1 << 31, 2), num_bands * rows_per_band
    )
    shingled = _explode_shingles(lines, width)
    with _allow_integer_overflow(lines.sparkSession):
        signatures = shingled.groupBy(*keys).agg(
            *(
                minhash(multiplier).alias(f"least_{i}")
                for i, multiplier in enumerate(multipliers)
            ),
            *(
                F.expr(f"min({name}) FILTER (WHERE start = 1)").alias(name)
                for name in passthrough_cols
            ),
        )
    buckets = (
        F.xxhash64(
            F.lit(band),
            *(f"least_{band * rows_per_band + row}" for row in range(rows_per_band)),
        )
        for band in range(num_bands)
    )
    return signatures.select(*passthrough_cols, F.array(*buckets).alias("buckets"))


def build_shingle_bitmaps(lines: DataFrame, key: str, width: int) -> DataFrame:
    """Return each line's ``key``, distinct ``shingles`` count and bitmap words, where each shingle sets one bit."""
    shingle_bits = lines.select(
        key, F.explode(F.array_distinct(_hashes(F.col("text"), width))).alias("hash")
    ).select(
        key,
        F.shiftright("hash", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("word"),
        F.expr("shiftleft(1L, int(hash & 63))").alias("bit"),
    )
    word_exprs = (
        f"coalesce(bit_or(bit) FILTER (WHERE word = {word}), 0L) AS word_{word}"
        for word in range(_BITMAP_WORDS)
    )
    return shingle_bits.groupBy(key).agg(
        F.count("*").alias("shingles"), *map(F.expr, word_exprs)
    )


def may_be_similar(left_alias: str, right_alias: str, threshold: float) -> Column:
    """Prefilter two aliases of :func:`build_shingle_bitmaps`: false only if the pair cannot reach the threshold.

    Each bit that differs between the bitmaps implies a shingle that only one line has (Sandes et al., 2020).
    """
    hamming_sql = " + ".join(
        f"bit_count({left_alias}.word_{word} ^ {right_alias}.word_{word})"
        for word in range(_BITMAP_WORDS)
    )
    max_distance = (
        F.col(f"{left_alias}.shingles") + F.col(f"{right_alias}.shingles")
    ) * ((1 - threshold) / (1 + threshold))
    return F.expr(hamming_sql) <= F.ceil(max_distance)


def is_similar(left: Column, right: Column, width: int, threshold: float) -> Column:
    """Return whether the Jaccard similarity of two lines' shingle sets is at least the threshold."""

    def meets_threshold(hashes: Column) -> Column:
        def check_jaccard(union_size: Column) -> Column:
            # Counting duplicates overestimates the intersection, so pairs that fail this bound skip the exact check.
            upper_bound = (
                F.size(hashes[0]) + F.size(hashes[1]) - union_size
            ) / union_size
            return (upper_bound >= threshold) & (
                F.size(F.array_intersect(hashes[0], hashes[1])) / union_size
                >= threshold
            )

        return evaluate_once(F.size(F.array_union(hashes[0], hashes[1])), check_jaccard)

    return evaluate_once(
        F.array(_hashes(left, width), _hashes(right, width)), meets_threshold
    )


@contextmanager
def _allow_integer_overflow(spark: SparkSession) -> Iterator[None]:
    """Disable ANSI mode so products added to a plan in this block wrap on overflow, regardless of later settings."""
    previous_value = spark.conf.get(_ANSI_SETTING, None)
    spark.conf.set(_ANSI_SETTING, "false")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_ANSI_SETTING)
        else:
            spark.conf.set(_ANSI_SETTING, previous_value)


def _explode_shingles(lines: DataFrame, width: int) -> DataFrame:
    """Explode lines into rows of int shingle hashes from offset ``start``, padding with the last shingle."""
    encoded = F.col("wide")
    char_bytes = _CHARACTER_BYTES[_COMPACT]

    def hash_shingle(position: int) -> Column:
        hash64 = _hash_at(
            encoded,
            F.least(F.col("start") + position * char_bytes, "last"),
            width * char_bytes,
        )
        return (hash64.bitwiseAND(_HASH_MASK) - _INT_OFFSET).cast("int")

    return (
        lines.withColumn("wide", F.encode("text", _COMPACT))
        .withColumn("last", _last_start(encoded, width, char_bytes))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(1), "last", F.lit(char_bytes * _SHINGLES_PER_ROW))
            ),
        )
        .withColumns(
            {
                f"hash_{position}": hash_shingle(position)
                for position in range(_SHINGLES_PER_ROW)
            }
        )
    )


def _hashes(line: Column, width: int) -> Column:
    char_bytes = _CHARACTER_BYTES[_EXACT]

    def hash_shingles(encoded: Column) -> Column:
        return F.transform(
            _starts(encoded, width, char_bytes),
            lambda start: _hash_at(encoded, start, width * char_bytes),
        )

    return evaluate_once(F.encode(line, _EXACT), hash_shingles)


def _starts(encoded: Column, width: int, char_bytes: int) -> Column:
    return F.sequence(
        F.lit(1), _last_start(encoded, width, char_bytes), F.lit(char_bytes)
    )


def _last_start(encoded: Column, width: int, char_bytes: int) -> Column:
    return F.greatest(F.length(encoded) - width * char_bytes + 1, F.lit(1))


def _hash_at(encoded: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.substring(encoded, start, F.lit(length)))
