"""Detect skewed keys and choose the cut points that split them across tasks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.session import get_parallelism

MIN_SLICE_ROWS_SETTING = "spark.gridmetrics.minSliceRows"
CUTS_COLUMN = "_cuts"

_DEFAULT_MIN_SLICE_ROWS = 16_384
_MAX_CUTS = 65_536
# Slices are hash-partitioned across tasks, so each must be small relative to a task to balance the load.
_SLICES_PER_TASK = 8
# A key with fewer cut points than this fills about half a task at most, and is not split.
_MIN_CUTS = 4
_SAMPLES_PER_SLICE = 16


class SkewedKeys(NamedTuple):
    """The skewed keys of a table and their cut points.

    ``cuts`` has one row per skewed key, with the sorted array ``_cuts``. Each element holds a cut
    point's sort key (``position``) and its full ``row``. ``most_cuts`` is the maximum array length.
    ``candidates`` is a predicate that matches all rows of these keys and can be pushed down to the scan.
    """

    cuts: DataFrame
    most_cuts: int
    candidates: Column


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SkewedKeys:
    """Find skewed keys and the cut points that split them into slices of a fraction of one task's rows.

    One scan draws a fixed-size uniform sample, and every 16th sampled row of a key becomes a cut point.
    Small keys get none. There are at most 65,536 cut points for any input, so they can be broadcast.
    Sampling affects only the partitioning, never the result.

    Rows are sampled by hashing the keys and the last sort column, which should be unique within a key.
    Spark can then apply the sampling filter at the scan, before any other column is computed.
    """
    spark = df.sparkSession
    num_slices = min(_SLICES_PER_TASK * get_parallelism(spark), _MAX_CUTS)
    row_hash, modulus = _sampling_hash_and_modulus(df, keys, order_by)
    sample = (
        df.filter(row_hash % modulus == 0)
        .groupBy(F.pmod(F.xxhash64(row_hash), F.lit(num_slices * _SAMPLES_PER_SLICE)))
        .agg(F.min_by(F.struct(*df.columns), row_hash).alias("row"))
        .select("row.*")
    )
    cut_point = F.struct(
        F.struct(*order_by).alias("position"), F.struct(*df.columns).alias("row")
    )
    cuts = (
        sample.withColumn(
            "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(F.col("_place") % _SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(cut_point)).alias(CUTS_COLUMN))
        .filter(F.array_size(CUTS_COLUMN) >= _MIN_CUTS)
    )

    # Collect the cut points to the driver so that later stages and retried tasks all see the same values.
    collected_cuts = cuts.toArrow()
    if not collected_cuts.num_rows:
        return SkewedKeys(cuts.limit(0), 0, F.lit(False))
    return SkewedKeys(
        cuts=spark.createDataFrame(collected_cuts, cuts.schema),
        most_cuts=max(map(len, collected_cuts[CUTS_COLUMN])),
        candidates=F.col(keys[0]).isin(collected_cuts[keys[0]].unique().to_pylist()),
    )


def estimate_count(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> int:
    """Estimate the row count using the same cheap hash sampling as :func:`find_skewed_keys`."""
    row_hash, modulus = _sampling_hash_and_modulus(df, keys, order_by)
    return df.filter(row_hash % modulus == 0).count() * modulus


def _sampling_hash_and_modulus(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, int]:
    """Return a row hash and a modulus. A row is sampled when its hash is divisible by the modulus."""
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    return F.xxhash64(*keys, order_by[-1]), max(min_slice_rows // _SAMPLES_PER_SLICE, 1)
