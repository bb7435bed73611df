"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` holds each group's values in one task's memory. Here the values are ranked
by a running count over range partitions, and a percentile is an ordinary ``min`` over the ranked rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.operators.series import OrderedSeries
from gridmetrics.session import materialize


def with_ranks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``rank``, the group's cumulative weight through the current row, and ``group_size``, its total weight."""
    return OrderedSeries(df, keys, order_by).with_sums(
        so_far={"rank": weight}, overall={"group_size": weight}
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their ``occurrences``, ``rank`` and ``group_size``."""
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    )
    return with_ranks(value_counts, keys, [value_col], F.col("occurrences"))


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate over ranked rows that selects the value at ascending rank ceil(percent * size / 100)."""
    return F.min(
        F.when(F.col("rank") * 100 >= F.col("group_size") * percent, F.col(value_col))
    )
