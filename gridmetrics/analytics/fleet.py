"""Fleet-wide aggregations with bounded state per group, regardless of the number of meters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import (
    filter_valid_readings,
    filter_valid_event_time,
)
from gridmetrics.functions.numeric import finite_or_null
from gridmetrics.functions.times import DAY, HOUR, bucket_start
from gridmetrics.operators.joins import lookup_join
from gridmetrics.session import materialize

QUANTILE_MEASURES = ("voltage", "current_amp", "active_pow", "frequency", "power_fact")

# The Theta sketch retains 2^14 hashes: exact up to that many meters, with 0.8% standard error above that.
_SKETCH_BITS = 14
# The KLL sketch is exact up to this many values, with a rank error under 0.1% above that.
_QUANTILE_SKETCH_SIZE = 4000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def estimate_active_meters(readings: DataFrame) -> DataFrame:
    """Estimate the distinct meter count per hour, per day and overall.

    Builds one Theta sketch per hour and unions them for longer periods. A union retains the
    smallest hashes, so duplicates and row order do not affect the estimate.
    """
    hourly_sketches = (
        filter_valid_readings(readings)
        .groupBy(bucket_start("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            # Hash the ID first because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("meter_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    period_starts = {
        "hour": F.col("hour"),
        "day": bucket_start("hour", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    # Ensure the overall row exists even when the input is empty.
    overall_placeholder = readings.sparkSession.sql(
        "SELECT 'all' AS grain, 0 AS readings"
    )
    return (
        hourly_sketches.select(F.inline(F.array(*periods)), "readings", "sketch")
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "meters"
            ),
        )
    )


def estimate_measure_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the hourly 1st, 50th and 99th percentiles of each measure's finite values."""
    summary_aggs = [
        F.struct(
            F.count(finite_or_null(measure)).alias("readings"),
            F.kll_sketch_agg_double(
                finite_or_null(measure), _QUANTILE_SKETCH_SIZE
            ).alias("sketch"),
        ).alias(measure)
        for measure in QUANTILE_MEASURES
    ]
    quantile_cols = [
        F.kll_sketch_get_quantile_double("summary.sketch", F.lit(rank)).alias(name)
        for name, rank in _QUANTILES.items()
    ]
    return (
        filter_valid_event_time(readings)
        .groupBy(bucket_start("event_time", HOUR).alias("hour_start"))
        .agg(*summary_aggs)
        .unpivot("hour_start", list(QUANTILE_MEASURES), "metric", "summary")
        .filter(F.col("summary.readings") > 0)
        .select("hour_start", "metric", "summary.readings", *quantile_cols)
    )


def find_high_volume_meters(readings: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return meters that account for at least ``min_percent`` of the readings on a landing date.

    Counts are exact. Partial aggregation reduces the shuffle, especially for high-volume meters.
    """
    meter_counts = materialize(
        readings.filter(F.col("meter_id").isNotNull())
        .groupBy(F.to_date("landed_at").alias("landed_date"), "meter_id")
        .agg(F.count("*").alias("est_readings"))
    )
    daily_counts = meter_counts.groupBy("landed_date").agg(
        F.sum("est_readings").alias("day_readings")
    )
    return lookup_join(
        meter_counts, daily_counts, ["landed_date"], spread_by="meter_id"
    ).filter(F.col("est_readings") * 100 >= F.col("day_readings") * min_percent)
