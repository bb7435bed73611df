"""Shared filters and transformations for batch and streaming meter readings."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.numeric import is_finite
from gridmetrics.functions.times import (
    HALF_HOUR,
    HOUR,
    bucket_start,
    parse_timestamp,
    shift_timestamp,
)
from gridmetrics.operators.series import OrderedSeries
from gridmetrics.session import require_utc

# A longer delay between event time and landing time indicates a meter clock with the wrong date.
MAX_DELIVERY_DELAY = timedelta(days=7)


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time`` if missing by parsing ``ts``. Unparseable timestamps become null."""
    require_utc(readings.sparkSession)
    if "event_time" in readings.columns:
        return readings
    # Use explode to parse only once; Spark would inline a plain projection into every filter on it.
    return readings.withColumn("event_time", F.explode(F.array(parse_timestamp("ts"))))


def with_event_date(readings: DataFrame) -> DataFrame:
    """Add ``event_time`` and its UTC ``event_date`` if missing."""
    df = with_event_time(readings)
    return (
        df
        if "event_date" in df.columns
        else df.withColumn("event_date", F.to_date("event_time"))
    )


def filter_by_event_date(
    readings: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Filter by a predicate on ``event_date``, allowing partition pruning on tables partitioned by it."""
    return with_event_date(readings).filter(predicate(F.col("event_date")))


def filter_valid_event_time(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null event time."""
    return with_event_time(readings).filter(F.col("event_time").isNotNull())


def filter_valid_readings(readings: DataFrame, *finite_measures: str) -> DataFrame:
    """Return readings with a meter ID, an event time and a finite value in each of ``finite_measures``."""
    is_valid = F.col("meter_id").isNotNull()
    for measure in finite_measures:
        is_valid &= is_finite(measure)
    return filter_valid_event_time(readings.filter(is_valid))


def filter_liveness_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings that landed within ``MAX_DELIVERY_DELAY``, as evidence of liveness at event time."""
    return filter_valid_readings(readings).filter(
        F.col("landed_at") <= shift_timestamp("event_time", MAX_DELIVERY_DELAY)
    )


def build_meter_series(readings: DataFrame, *columns: Column | str) -> OrderedSeries:
    """Build a per-meter series of ``columns``, ordered by event time and then ``reading_id``."""
    df = readings.select("meter_id", "event_time", "reading_id", *columns)
    return OrderedSeries(df, ["meter_id"], ["event_time", "reading_id"])


def latest_value(value: Column | str) -> Column:
    """Return an aggregate for the latest value by event time, breaking ties by highest ``reading_id``."""
    return F.max_by(value, F.struct("event_time", "reading_id"))


def compute_interval_means(
    readings: DataFrame,
    width: timedelta,
    metrics: Mapping[str, Column | str],
    start: str = "interval_start",
) -> DataFrame:
    """Average ``metrics`` (output name to input column) per meter and epoch-aligned interval.

    The result has at most one row per meter and interval regardless of reporting rate, so downstream
    windows and joins by meter need no skew handling.
    """
    averages = [F.avg(value).alias(name) for name, value in metrics.items()]
    return readings.groupBy(
        "meter_id", bucket_start("event_time", width).alias(start)
    ).agg(*averages)


def compute_half_hour_demand(readings: DataFrame) -> DataFrame:
    """Compute mean active power as ``demand_kw`` per meter and half hour, keyed by ``interval_start``."""
    interval_means = compute_interval_means(
        filter_valid_readings(readings, "active_pow"),
        HALF_HOUR,
        {"watts": "active_pow"},
    )
    return interval_means.select(
        "meter_id", "interval_start", (F.col("watts") / 1e3).alias("demand_kw")
    )


def compute_hourly_power(readings: DataFrame) -> DataFrame:
    """Compute mean active power in watts as ``power`` per meter and hour, keyed by ``hour_start``."""
    return compute_interval_means(
        filter_valid_readings(readings, "active_pow"),
        HOUR,
        {"power": "active_pow"},
        start="hour_start",
    )


def get_meter_node_mapping(sites: DataFrame) -> DataFrame:
    """Return ``meter_id`` and ``node_id`` for meters assigned to a network node in the site register."""
    return sites.filter(F.col("node_id").isNotNull()).select("meter_id", "node_id")
