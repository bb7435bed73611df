"""Joins and splits for skewed data, where one key may hold a third of all rows. DataFrame operations only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.staging import StagedTable
from gridmetrics.operators.joins import BROADCAST_BYTES_SETTING
from gridmetrics.session import get_parallelism

# Maximum number of hot keys to salt, largest first. Any other key holds under 1/4096 of the rows.
_MAX_HOT_KEYS = 4096
_ROWS_PER_SALT = 64
_SALTS_PER_TASK = 4
_SAMPLE_STRIDE = 16

_BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
# Per-row overhead in a broadcast hash table, excluding column data.
_ROW_OVERHEAD_BYTES = 80


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    size: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join ``df`` with ``lookup_df``, which has few rows per key, salting the hot keys.

    Hot keys are spread across tasks by the hash of ``spread_by``, and only their lookup rows are replicated.
    ``size`` names a ``lookup_df`` column holding the row count per key. If it is omitted, counts are estimated
    from a sample of ``df``, or of the cheaper proxy ``sample_from`` if given.
    The counts only affect partitioning, never the result.
    """
    if size:
        key_counts = lookup_df.select(key, F.col(size).alias("_rows"))
    else:
        sample = (df if sample_from is None else sample_from).filter(
            F.xxhash64(key, spread_by) % _SAMPLE_STRIDE == 0
        )
        key_counts = sample.groupBy(key).agg(
            (F.count("*") * _SAMPLE_STRIDE).alias("_rows")
        )
    max_salts = F.lit(_SALTS_PER_TASK * get_parallelism(df.sparkSession))
    hot_keys = F.broadcast(
        key_counts.filter(F.col("_rows") > _ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), key)
        .limit(_MAX_HOT_KEYS)
        .groupBy(F.xxhash64(key).alias("_hot"))
        .agg(
            F.least(F.ceil(F.max("_rows") / _ROWS_PER_SALT), max_salts)
            .cast("int")
            .alias("_salts")
        )
    )
    df, lookup_df = (
        side.join(hot_keys, F.xxhash64(key) == F.col("_hot"), "left")
        for side in (df, lookup_df)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts)).drop(
        "_hot", "_salts"
    )
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_hot", "_salts")
    return df.join(lookup_df.hint("merge"), [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_count: int,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Broadcast join ``lookup_df`` (``lookup_count`` numeric rows) if it is small enough, else use a salted join."""
    threshold_bytes = int(
        df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_BROADCAST_THRESHOLD_BYTES)
        )
    )
    if (
        lookup_count * (_ROW_OVERHEAD_BYTES + 8 * len(lookup_df.columns))
        <= threshold_bytes
    ):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how, spread_by=spread_by)


def split_hot_keys(
    df: DataFrame, key: str, weight: Column, max_weight: int, *, spread_by: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of keys with total weight up to ``max_weight``, and the hot-key rows (None if there are none)."""
    key_weights = df.groupBy(key).agg(F.sum(weight).alias("_weight"))
    hot_keys = StagedTable(
        key_weights.filter(F.col("_weight") > max_weight).select(key)
    )
    if not hot_keys.count:
        hot_keys.discard()
        return df, None
    regular_df, hot_df = (
        broadcast_or_salted_join(
            df, hot_keys.rows, hot_keys.count, key, how, spread_by=spread_by
        )
        for how in ("anti", "semi")
    )
    return regular_df, hot_df
