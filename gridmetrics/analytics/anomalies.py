"""Anomaly detection for readings, relative to each meter's own behaviour."""

from datetime import timedelta
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import build_meter_series, filter_valid_readings
from gridmetrics.functions.electrical import is_plausible
from gridmetrics.functions.numeric import merge_moments, moments
from gridmetrics.functions.times import (
    HOUR,
    bucket_start,
    to_micros,
    micros_between,
    shift_timestamp,
)
from gridmetrics.operators.joins import lookup_join
from gridmetrics.operators.series import OrderedSeries
from gridmetrics.session import materialize

# The 99.9th percentile of a chi-squared distribution with three degrees of freedom.
OUTLIER_SCORE_THRESHOLD = 16.27

_SINGULARITY_TOLERANCE = 1e-6


def rolling_power_anomalies(
    readings: DataFrame,
    lookback: timedelta = 6 * HOUR,
    threshold: float = 4.0,
    min_history: int = 10,
    min_stddev: float = 1.0,
) -> DataFrame:
    """Return readings more than ``threshold`` standard deviations from their meter's rolling mean power.

    Readings with the same timestamp share a lookback window, so statistics are computed once per timestamp. Only
    the few timestamps with an anomalous minimum or maximum power are then joined back to their readings.
    """
    power = F.col("active_pow")
    history_count = F.col("history.count")
    valid_readings = filter_valid_readings(readings, "active_pow").select(
        "reading_id", "meter_id", "event_time", power
    )
    timestamp_stats = valid_readings.groupBy("meter_id", "event_time").agg(
        moments(F.count("*"), F.avg(power), F.var_pop(power) * F.count("*")).alias(
            "moments"
        ),
        F.min(power).alias("lowest"),
        F.max(power).alias("highest"),
    )

    def z_score(column: str) -> Column:
        return F.try_divide(F.col(column) - F.col("baseline"), "spread")

    variance = F.try_divide("history.squares", history_count - 1)
    candidates = (
        _with_rolling_moments(materialize(timestamp_stats), lookback)
        .filter(history_count >= max(min_history, 2))
        .withColumns(
            {
                "baseline": F.col("history.mean"),
                "spread": F.sqrt(F.greatest(variance, F.lit(0.0))),
            }
        )
        .filter(
            (F.col("spread") >= min_stddev)
            & (F.greatest(z_score("highest"), -z_score("lowest")) > threshold)
        )
        .select("meter_id", "event_time", "baseline", "spread")
    )
    return (
        lookup_join(
            valid_readings,
            materialize(candidates),
            ["meter_id", "event_time"],
            spread_by="reading_id",
        )
        .select(
            *valid_readings.columns,
            "baseline",
            "spread",
            z_score("active_pow").alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )


def _with_rolling_moments(timestamp_stats: DataFrame, lookback: timedelta) -> DataFrame:
    """Add ``history``: each meter's ``moments`` merged over ``[event_time - lookback, event_time)``.

    A sliding frame would rescan the whole window for every row. Instead, time is split into blocks of
    length ``lookback``, so each window is a suffix of the previous block plus a prefix of the current
    one: one backward and one forward running aggregate. Nothing is subtracted, so an extreme value leaves
    no rounding error after it exits the window, and the small variance of a large steady load is preserved.

    Each row is therefore copied to the same offset in the next block and flagged as ``echo``. A copy sorts
    after an original row with the same time, which makes the window's lower bound inclusive.
    """
    is_shifted_copy = F.col("echo")
    with_shifted_copies = (
        timestamp_stats.withColumn("echo", F.explode(F.lit([False, True])))
        .withColumn(
            "time",
            F.when(is_shifted_copy, shift_timestamp("event_time", lookback)).otherwise(
                F.col("event_time")
            ),
        )
        .withColumns(
            {
                "block": bucket_start("time", lookback),
                "place": F.unix_micros("time") * 2 + is_shifted_copy.cast("int"),
            }
        )
    )
    return (
        OrderedSeries(with_shifted_copies, ["meter_id", "block"], ["place"])
        .with_moments(
            before=F.when(~is_shifted_copy, F.col("moments")),
            onward=F.when(is_shifted_copy, F.col("moments")),
        )
        .filter(~is_shifted_copy)
        .withColumn(
            "history",
            F.explode(F.array(merge_moments(F.col("before"), F.col("onward")))),
        )
    )


def detect_stuck_readings(
    readings: DataFrame, min_readings: int = 6, min_duration: timedelta = HOUR
) -> DataFrame:
    """Stretches in which a meter repeats exactly the same voltage, current and power."""
    measures = ["voltage", "current_amp", "active_pow"]
    meets_min_duration = micros_between("started_at", "ended_at") >= to_micros(
        min_duration
    )
    runs = build_meter_series(
        filter_valid_readings(readings, *measures), *measures
    ).runs(
        compare=measures,
        breaks=reduce(
            or_,
            (F.col(measure) != F.col(f"previous_{measure}") for measure in measures),
        ),
        least={
            "started_at": "event_time",
            "voltage": "voltage",
            "active_pow": "active_pow",
        },
        greatest={"ended_at": "event_time"},
        keep=(F.col("rows") >= min_readings) & meets_min_duration,
    )
    return runs.select(
        F.col("run_id").alias("first_reading_id"),
        "meter_id",
        "started_at",
        "ended_at",
        F.col("rows").alias("readings"),
        "voltage",
        "active_pow",
    )


def detect_multivariate_outliers(
    readings: DataFrame,
    threshold: float = OUTLIER_SCORE_THRESHOLD,
    min_readings: int = 100,
) -> DataFrame:
    """Readings whose mix of voltage, current and power factor is unusual for their meter.

    The score is the squared Mahalanobis distance from the meter's mean. Meters whose measures are
    constant or collinear have no such distance and are skipped.
    """
    measures = ["voltage", "current_amp", "power_fact"]
    valid_readings = readings.filter(F.col("meter_id").isNotNull()).select(
        "reading_id", "meter_id", *measures
    )
    for measure in measures:
        valid_readings = valid_readings.filter(is_plausible(measure))

    correlation_pairs = {f"corr_{x}_{y}": (x, y) for x, y in combinations(measures, 2)}
    r01, r02, r12 = map(F.col, correlation_pairs)
    meter_stats = (
        valid_readings.groupBy("meter_id")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(measure).alias(f"mean_{measure}") for measure in measures),
            *(
                F.stddev_samp(measure).alias(f"spread_{measure}")
                for measure in measures
            ),
            *(
                F.try_divide(
                    F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)
                ).alias(name)
                for name, (x, y) in correlation_pairs.items()
            ),
        )
        .withColumn(
            "determinant", 1 + 2 * r01 * r02 * r12 - r01 * r01 - r02 * r02 - r12 * r12
        )
        .filter(F.col("readings") >= min_readings)
        .filter(
            F.least("determinant", *(f"spread_{measure}" for measure in measures))
            >= _SINGULARITY_TOLERANCE
        )
    )

    # The quadratic form of the standardised measures with the adjugate of their correlation matrix.
    z0, z1, z2 = (
        (F.col(name) - F.col(f"mean_{name}")) / F.col(f"spread_{name}")
        for name in measures
    )
    squared_terms = (
        (1 - r12 * r12) * z0 * z0
        + (1 - r02 * r02) * z1 * z1
        + (1 - r01 * r01) * z2 * z2
    )
    cross_terms = (
        (r02 * r12 - r01) * z0 * z1
        + (r01 * r12 - r02) * z0 * z2
        + (r01 * r02 - r12) * z1 * z2
    )
    return (
        lookup_join(
            valid_readings,
            materialize(meter_stats),
            ["meter_id"],
            spread_by="reading_id",
        )
        .select(
            "reading_id",
            "meter_id",
            ((squared_terms + 2 * cross_terms) / F.col("determinant")).alias("score"),
        )
        .filter(F.col("score") > threshold)
    )
