"""Detect change points in each meter's consumption level using binary segmentation."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import compute_hourly_power

# Gains within this relative tolerance are treated as tied.
_TIE_TOLERANCE = 1e-12


def detect_level_segments(
    readings: DataFrame,
    min_points: int = 12,
    min_gain: float = 1.0,
    min_gain_share: float = 0.15,
) -> DataFrame:
    """Split each meter's hourly series at level shifts, after removing daily seasonality.

    A split must leave ``min_points`` on each side and reduce the squared error by more than both
    ``min_gain`` and ``min_gain_share`` of the whole series' error. A series has one point per hour,
    so its size is bounded by the date range regardless of how often the meter reports.
    """

    @F.pandas_udf("array<int>")
    def find_bounds(series: pd.Series) -> pd.Series:
        return series.map(
            lambda levels: find_segment_bounds(
                levels, min_points, min_gain, min_gain_share
            )
        )

    seasonal_mean = F.avg("power").over(
        Window.partitionBy("meter_id", F.hour("hour_start"))
    )
    bounds, points = F.col("bounds"), F.col("points")
    segments = F.transform(
        F.slice(bounds, 2, F.array_size(bounds)),
        lambda end, i: F.slice("series", bounds[i] + 1, end - bounds[i]),
    )
    return (
        compute_hourly_power(readings)
        .repartition("meter_id")
        .withColumn("level", F.col("power") - seasonal_mean)
        .groupBy("meter_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("hour_start", "power", "level"))
            ).alias("series")
        )
        .withColumn("bounds", find_bounds("series.level"))
        .select("meter_id", F.explode(segments).alias("points"))
        .select(
            "meter_id",
            F.array_min("points.hour_start").alias("first_hour"),
            F.array_max("points.hour_start").alias("last_hour"),
            F.array_size(points).alias("points"),
            (
                F.aggregate("points.power", F.lit(0.0), lambda acc, x: acc + x)
                / F.array_size(points)
            ).alias("mean_power"),
        )
    )


def find_segment_bounds(
    levels: np.ndarray, min_points: int, min_gain: float, min_gain_share: float
) -> list[int]:
    """Return the start index of each segment, followed by the length of the series."""
    centred = levels - levels.mean()
    prefix_sums = np.concatenate([[0.0], centred.cumsum()])
    gain_threshold = max(min_gain, min_gain_share * (centred @ centred))

    def find_splits(start: int, end: int) -> Iterator[int]:
        candidates = np.arange(start + min_points, end - min_points + 1)
        n_left = candidates - start
        n_right = end - candidates
        mean_diff = (prefix_sums[candidates] - prefix_sums[start]) / n_left - (
            prefix_sums[end] - prefix_sums[candidates]
        ) / n_right
        gains = mean_diff * mean_diff * n_left * n_right / (end - start)
        if gains.size and gains.max() > gain_threshold:
            split = int(
                candidates[np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))]
            )
            yield from (*find_splits(start, split), split, *find_splits(split, end))

    return [0, *find_splits(0, len(levels)), len(levels)]
