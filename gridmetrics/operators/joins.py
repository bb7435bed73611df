"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.operators.skew import CUTS_COLUMN, find_skewed_keys

BROADCAST_BYTES_SETTING = "spark.gridmetrics.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with an inner or left equi-join.

    The lookup table is broadcast if its estimated size is small enough. Otherwise a salted shuffle join is used:
    skewed keys are salted by the hash of column ``spread_by``, and only their lookup rows are
    replicated. The lookup table is read twice, so materialize it if it is expensive to compute.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)

    split_points = find_skewed_keys(df.select(*on, spread_by), on, [spread_by]).cuts
    # Compare keys as structs so that skewed null keys are salted too.
    skewed_keys = F.broadcast(
        split_points.select(
            F.struct(*on).alias("_key"), (F.array_size(CUTS_COLUMN) + 1).alias("_salts")
        )
    )
    df, lookup_df = (
        side.join(skewed_keys, F.struct(*on) == F.col("_key"), "left").drop("_key")
        for side in (df, lookup_df)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts)).drop("_salts")
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return df.join(lookup_df, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size of ``df`` is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype not in _FIXED_WIDTH_TYPES:
            row_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
