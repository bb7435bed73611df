"""Per-meter averages over event-time windows, and derived time series."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import (
    compute_interval_means,
    build_meter_series,
    filter_valid_readings,
    with_event_time,
)
from gridmetrics.functions.numeric import finite_or_null
from gridmetrics.functions.times import (
    DAY,
    HALF_HOUR,
    HOUR,
    bucket_end,
    bucket_start,
    format_interval,
    to_micros,
    micros_between,
    shift_timestamp,
)
from gridmetrics.schemas import PANEL_METRICS

WINDOW_WIDTH = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=5)


def with_window(readings: DataFrame, width: timedelta = WINDOW_WIDTH) -> DataFrame:
    """Add ``event_time``, ``window_start`` and ``window_end``; all are null if ``ts`` cannot be parsed."""
    bounds = {
        "window_start": bucket_start("event_time", width),
        "window_end": bucket_end("event_time", width),
    }
    return with_event_time(readings).withColumns(bounds)


def is_window_closed(
    window_end: Column | str,
    max_event_time: Column | str,
    delay: timedelta = WATERMARK_DELAY,
) -> Column:
    """Return whether the watermark (``max_event_time`` minus ``delay``) has reached ``window_end``."""
    return F.coalesce(
        micros_between(window_end, max_event_time) >= to_micros(delay), F.lit(False)
    )


def aggregate_by_meter_window(
    readings: DataFrame, window: Column, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute named aggregates per meter and time window, flattening the window bounds into columns."""
    return (
        readings.groupBy("meter_id", window.alias("window"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            "meter_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *aggregates,
        )
    )


def tumbling_window(width: timedelta = WINDOW_WIDTH) -> Column:
    """Return an epoch-aligned, half-open window on ``event_time``. Rows with a null event time are dropped."""
    return F.window("event_time", format_interval(width))


def window_averages(
    readings: DataFrame,
    width: timedelta = WINDOW_WIDTH,
    metrics: Mapping[str, str] = PANEL_METRICS,
    *,
    count_readings: bool = False,
) -> DataFrame:
    """Compute unweighted means per meter and window for a batch or streaming DataFrame.

    Duplicates are included, and null meter IDs form their own group. Means ignore nulls and
    propagate NaN. Pass ``WINDOW_METRICS`` to include reactive power.
    """
    count_aggs = {"readings": F.count("*")} if count_readings else {}
    mean_aggs = {name: F.avg(measure) for name, measure in metrics.items()}
    return aggregate_by_meter_window(
        with_event_time(readings), tumbling_window(width), count_aggs | mean_aggs
    )


def compute_hourly_totals(readings: DataFrame) -> DataFrame:
    """Compute hourly sums, counts and min/max voltage per meter and fleet-wide (null ``meter_id``)."""
    valid_readings = filter_valid_readings(readings).select(
        bucket_start("event_time", HOUR).alias("period_start"),
        "meter_id",
        finite_or_null("voltage").alias("voltage"),
        finite_or_null("active_pow").alias("power"),
    )
    grouping_sets = [["period_start", "meter_id"], ["period_start"]]
    return valid_readings.groupingSets(grouping_sets, "period_start", "meter_id").agg(
        F.count("*").alias("readings"),
        F.sum("voltage").alias("voltage_sum"),
        F.count("voltage").alias("voltage_count"),
        F.sum("power").alias("power_sum"),
        F.count("power").alias("power_count"),
        F.min("voltage").alias("min_voltage"),
        F.max("voltage").alias("max_voltage"),
    )


def compute_daily_totals(hourly_totals: DataFrame) -> DataFrame:
    """Roll up :func:`compute_hourly_totals` by day, using sums and counts to avoid averaging averages."""
    additive_cols = [
        "readings",
        "voltage_sum",
        "voltage_count",
        "power_sum",
        "power_count",
    ]
    return hourly_totals.groupBy(
        bucket_start("period_start", DAY).alias("period_start"), "meter_id"
    ).agg(
        *(F.sum(name).alias(name) for name in additive_cols),
        F.min("min_voltage").alias("min_voltage"),
        F.max("max_voltage").alias("max_voltage"),
    )


def compute_rollup_averages(totals: DataFrame, grain: str) -> DataFrame:
    """Convert hourly or daily totals to averages, labelled with their ``grain``."""
    return totals.select(
        F.lit(grain).alias("grain"),
        "period_start",
        "meter_id",
        "readings",
        F.try_divide("voltage_sum", "voltage_count").alias("avg_voltage"),
        "min_voltage",
        "max_voltage",
        F.try_divide("power_sum", "power_count").alias("avg_active_power"),
    )


def compute_power_hold_durations(
    readings: DataFrame, period: timedelta, max_hold: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute ``held_micros``, the time each ``active_pow`` value is in effect within each period.

    A value is carried forward until the meter's next valid reading, for at most ``max_hold``. When a
    meter's readings share a timestamp, all but the last have zero duration and are dropped.
    """
    start = F.col("start")
    end = F.col("end")
    period_start = F.col("edge")
    period_micros = F.lit(to_micros(period))
    hold_intervals = (
        build_meter_series(filter_valid_readings(readings, "active_pow"), "active_pow")
        .with_next("event_time")
        .select(
            "meter_id",
            "active_pow",
            F.unix_micros("event_time").alias("start"),
            F.unix_micros(
                F.least("next_event_time", shift_timestamp("event_time", max_hold))
            ).alias("end"),
        )
        .filter(end > start)
    )
    overlapping_periods = F.sequence(
        start - F.pmod(start, period_micros), end - 1, period_micros
    )
    return hold_intervals.withColumn("edge", F.explode(overlapping_periods)).select(
        "meter_id",
        F.timestamp_micros(period_start).alias("period_start"),
        "active_pow",
        (
            F.least(end, period_start + period_micros) - F.greatest(start, period_start)
        ).alias("held_micros"),
    )


def time_weighted_power(
    readings: DataFrame, max_hold: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute hourly mean power per meter, weighting each value by its hold duration."""
    held_micros = F.col("held_micros")
    return (
        compute_power_hold_durations(readings, HOUR, max_hold)
        .groupBy("meter_id", F.col("period_start").alias("hour_start"))
        .agg(
            (F.sum(held_micros) / 1e6).alias("covered_seconds"),
            (F.sum(held_micros * F.col("active_pow")) / F.sum(held_micros)).alias(
                "mean_power"
            ),
        )
    )


def fill_gaps(
    readings: DataFrame, width: timedelta = WINDOW_WIDTH, max_gap: timedelta = HOUR
) -> DataFrame:
    """Compute mean power per meter and window, interpolating linearly between windows at most ``max_gap`` apart."""
    interval_means = compute_interval_means(
        filter_valid_readings(readings, "active_pow"), width, {"power": "active_pow"}
    )
    meter_window = Window.partitionBy("meter_id").orderBy("interval_start")
    gap_micros = micros_between(
        "interval_start", F.lead("interval_start").over(meter_window)
    )
    step = F.col("step")
    num_steps = F.col("steps")
    power = F.col("power")
    return (
        interval_means.withColumns(
            {
                "steps": F.when(
                    gap_micros <= to_micros(max_gap), gap_micros / to_micros(width)
                )
                .otherwise(1)
                .cast("long"),
                "rise": F.lead("power").over(meter_window) - power,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), num_steps - 1)))
        .select(
            "meter_id",
            F.timestamp_micros(
                F.unix_micros("interval_start") + step * to_micros(width)
            ).alias("window_start"),
            F.when(step > 0, power + F.col("rise") * step / num_steps)
            .otherwise(power)
            .alias("avg_active_power"),
            (step > 0).alias("estimated"),
        )
    )
