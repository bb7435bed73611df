"""Delivery metrics: ingestion lag, duplicate files, and the impact of late data on streaming windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import filter_valid_event_time
from gridmetrics.analytics.windows import (
    WATERMARK_DELAY,
    WINDOW_WIDTH,
    is_window_closed,
    with_window,
)
from gridmetrics.functions.times import (
    MINUTE,
    bucket_end,
    bucket_start,
    to_micros,
    micros_between,
)
from gridmetrics.operators.joins import lookup_join
from gridmetrics.operators.ranks import nearest_rank_percentile, rank_distinct_values
from gridmetrics.schemas import FIELDS
from gridmetrics.session import materialize

SWEEP_DELAY_MINUTES = (0, 1, 5, 15, 60, 360, 1440)


def compute_gateway_lag(
    readings: DataFrame, tolerance: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Summarise event-to-landing lag in seconds per gateway and day. Early readings indicate a fast clock."""
    lag = F.col("lag")
    occurrences = F.col("occurrences")
    tolerance_seconds = tolerance.total_seconds()
    reading_lags = filter_valid_event_time(readings).select(
        "gateway_id",
        F.to_date("landed_at").alias("landed_date"),
        (micros_between("event_time", "landed_at") / 1e6).alias("lag"),
    )
    return (
        rank_distinct_values(reading_lags, ["gateway_id", "landed_date"], "lag")
        .groupBy("gateway_id", "landed_date")
        .agg(
            F.sum(occurrences).alias("readings"),
            F.min(lag).alias("min_lag"),
            nearest_rank_percentile("lag", 50).alias("median_lag"),
            nearest_rank_percentile("lag", 99).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
            F.sum(F.when(lag > tolerance_seconds, occurrences).otherwise(0)).alias(
                "late_readings"
            ),
            F.sum(F.when(lag < -tolerance_seconds, occurrences).otherwise(0)).alias(
                "early_readings"
            ),
        )
    )


def sweep_watermark_delays(
    readings: DataFrame, delay_minutes: Sequence[int] = SWEEP_DELAY_MINUTES
) -> DataFrame:
    """For each watermark delay, count the readings that would land after their window closed."""
    valid_readings = filter_valid_event_time(readings).select(
        "reading_id", "meter_id", "landed_at", "event_time"
    )
    close_times = materialize(
        _compute_window_close_times(valid_readings, delay_minutes)
    )
    windowed = valid_readings.withColumn(
        "window_end", bucket_end("event_time", WINDOW_WIDTH)
    )

    late_conditions = {
        delay: F.col("landed_at") > F.col(f"closed_{delay}") for delay in delay_minutes
    }
    # Rows that are on time under the shortest delay only need counting, so they are not grouped by meter.
    late_meter_id = F.when(late_conditions[min(delay_minutes)], F.col("meter_id"))
    window_counts = (
        lookup_join(windowed, close_times, ["window_end"], spread_by="reading_id")
        .groupBy(late_meter_id, "window_end")
        .agg(
            F.count("*").alias("readings"),
            *(
                F.count_if(late_conditions[delay]).alias(f"lost_{delay}")
                for delay in late_conditions
            ),
        )
    )
    delay_summaries = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
            F.coalesce(F.sum(f"lost_{delay}"), F.lit(0)).alias("lost_readings"),
            F.count_if(F.col(f"lost_{delay}") > 0).alias("damaged_windows"),
        )
        for delay in late_conditions
    ]
    return window_counts.agg(F.array(*delay_summaries).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _compute_window_close_times(
    readings: DataFrame, delay_minutes: Sequence[int]
) -> DataFrame:
    """Return ``closed_<delay>`` per ``window_end``: the landing time of the first row to close it under that delay.

    Window ends and delays are whole minutes, so one row per minute of event time is sufficient. Each day
    of that timeline is sorted separately, then joined to a daily aggregate holding the minimum over later days.
    """
    minute_arrivals = readings.groupBy(
        bucket_start("event_time", MINUTE).alias("at")
    ).agg(F.min("landed_at").alias("landed_at"))
    # Add a probe row per minute and delay to find the earliest landing among events at or after window end + delay.
    delay = F.col("delay")
    window_end = bucket_end("at", WINDOW_WIDTH)
    close_threshold = F.timestamp_micros(
        F.unix_micros(window_end) + delay.cast("long") * to_micros(MINUTE)
    )
    timeline = materialize(
        minute_arrivals.withColumn("delay", F.explode(F.lit([None, *delay_minutes])))
        .select(
            window_end.alias("window_end"),
            delay,
            F.coalesce(close_threshold, "at").alias("at"),
            F.when(delay.isNull(), F.col("landed_at")).alias("landed_at"),
        )
        .withColumn("day", F.to_date("at"))
    )
    later_days_window = Window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_day_arrivals = timeline.groupBy("day").agg(
        F.min(F.min("landed_at")).over(later_days_window).alias("on_later_days")
    )
    rest_of_day_window = Window.partitionBy("day").orderBy(F.desc("at"))
    return (
        timeline.join(later_day_arrivals, "day")
        .withColumn(
            "closed",
            F.least(F.min("landed_at").over(rest_of_day_window), "on_later_days"),
        )
        .groupBy("window_end")
        .agg(
            *(
                F.min(F.when(delay == minutes, F.col("closed"))).alias(
                    f"closed_{minutes}"
                )
                for minutes in delay_minutes
            )
        )
    )


def audit_windows(readings: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Return windows left 'open', 'missing' or 'incomplete' by a stream with one micro-batch per landing day."""
    delivery_stats = materialize(
        with_window(filter_valid_event_time(readings))
        .groupBy(
            "meter_id",
            "window_start",
            "window_end",
            F.to_date("landed_at").alias("delivery"),
        )
        .agg(F.count("*").alias("readings"), F.max("event_time").alias("newest"))
    )
    # One row per delivery day, with the maximum event time over earlier days and over all days.
    delivery_window = Window.orderBy("delivery")
    earlier_days_window = delivery_window.rowsBetween(Window.unboundedPreceding, -1)
    all_days_window = delivery_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_event_times = materialize(
        delivery_stats.groupBy("delivery")
        .agg(F.max("newest").alias("newest"))
        .select(
            "delivery",
            F.max("newest").over(earlier_days_window).alias("seen"),
            F.max("newest").over(all_days_window).alias("final"),
        )
    )

    is_published = is_window_closed("window_end", "final", delay)
    is_counted = is_published & ~is_window_closed("window_end", "seen", delay)
    finding = (
        F.when(~F.col("published"), "open")
        .when(F.col("published_readings") == 0, "missing")
        .otherwise("incomplete")
    )
    return (
        lookup_join(delivery_stats, max_event_times, ["delivery"], spread_by="meter_id")
        .groupBy("meter_id", "window_start", is_published.alias("published"))
        .agg(
            F.sum("readings").alias("raw_readings"),
            F.sum(F.when(is_counted, F.col("readings")).otherwise(0)).alias(
                "published_readings"
            ),
        )
        .filter(F.col("raw_readings") != F.col("published_readings"))
        .select(
            "meter_id",
            "window_start",
            "raw_readings",
            "published_readings",
            finding.alias("finding"),
        )
    )


def find_duplicate_files(readings: DataFrame) -> DataFrame:
    """Return files that contain the same multiset of rows as a file that landed earlier.

    A file's fingerprint is its row count and the sums of 126 bits of row hashes. Sums are order-independent,
    count duplicate rows and allow partial aggregation, so files are never collected or compared pairwise.
    """
    # xxhash64 skips nulls, so include a bitmask of which fields are null.
    null_mask = sum(
        F.isnull(name).cast("int") * 2**index for index, name in enumerate(FIELDS)
    )
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), null_mask, *FIELDS) for seed in (1, 2)
    }
    # Sum the hashes in 21-bit chunks to avoid overflow, even with trillions of rows.
    fingerprint_aggs = {"readings": F.count("*")} | {
        f"{name}_{bit}": F.sum(F.shiftright(name, bit).bitwiseAND(2**21 - 1))
        for name in hashes
        for bit in (0, 21, 42)
    }
    fingerprint_cols = list(fingerprint_aggs)
    files = materialize(
        readings.withColumns(hashes)
        .groupBy("file_id")
        .agg(
            *(expr.alias(name) for name, expr in fingerprint_aggs.items()),
            F.min("landed_at").alias("landed_at"),
        )
    )
    original_files = materialize(
        files.groupBy(*fingerprint_cols)
        .agg(
            F.min_by("file_id", F.struct("landed_at", "file_id")).alias(
                "original_file_id"
            ),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        lookup_join(files, original_files, fingerprint_cols, spread_by="file_id")
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "original_file_id", "readings")
    )
