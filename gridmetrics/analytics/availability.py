"""Reporting gaps and data completeness for meters and transformers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import (
    filter_valid_readings,
    filter_by_event_date,
    get_meter_node_mapping,
    filter_liveness_readings,
)
from gridmetrics.functions.times import (
    DAY,
    HALF_HOUR,
    MINUTE,
    bucket_start,
    to_micros,
    micros_between,
)

OUTAGE_GAP_THRESHOLD = timedelta(minutes=90)

_SLOTS_PER_DAY = DAY // HALF_HOUR


def compute_activity_spans(
    df: DataFrame, key: str, gap_threshold: timedelta, start_col: str, end_col: str
) -> DataFrame:
    """Return the ``first_heard`` and ``last_heard`` timestamps per key and time bucket of width ``gap_threshold``.

    A longer gap cannot fit inside a bucket, so the aggregated rows preserve every gap above the threshold.
    """
    return (
        df.groupBy(key, bucket_start(start_col, gap_threshold))
        .agg(F.min(start_col).alias("first_heard"), F.max(end_col).alias("last_heard"))
        .select(key, "first_heard", "last_heard")
    )


def compute_meter_activity_spans(
    readings: DataFrame, gap_threshold: timedelta
) -> DataFrame:
    """Return the activity spans of each meter; see :func:`compute_activity_spans`."""
    return compute_activity_spans(
        filter_liveness_readings(readings),
        "meter_id",
        gap_threshold,
        "event_time",
        "event_time",
    )


def area_outages(
    readings: DataFrame,
    sites: DataFrame,
    gap_threshold: timedelta = OUTAGE_GAP_THRESHOLD,
) -> DataFrame:
    """Return gaps longer than ``gap_threshold`` in which no meter on a node reported, with customer minutes lost."""
    meter_nodes = get_meter_node_mapping(sites)
    meter_spans = compute_meter_activity_spans(readings, gap_threshold).join(
        meter_nodes, "meter_id"
    )
    node_window = Window.partitionBy("node_id").orderBy("first_heard")
    gap_micros = micros_between("last_heard", "heard_again")
    return (
        compute_activity_spans(
            meter_spans, "node_id", gap_threshold, "first_heard", "last_heard"
        )
        .select(
            "node_id",
            "last_heard",
            F.lead("first_heard").over(node_window).alias("heard_again"),
        )
        .filter(gap_micros > to_micros(gap_threshold))
        .join(
            meter_nodes.groupBy("node_id").agg(F.count("*").alias("meters")), "node_id"
        )
        .withColumn(
            "customer_minutes", F.col("meters") * (gap_micros / to_micros(MINUTE))
        )
    )


def compute_completeness(
    readings: DataFrame, sites: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return half-hour slot coverage and the longest run of missing slots per registered meter and day."""
    # Store daily coverage as a bitmask with one bit per half hour, allowing partial aggregation before the shuffle.
    slot_index = (F.hour("event_time") * 2 + F.minute("event_time") / 30).cast("int")
    daily_coverage = (
        filter_by_event_date(
            filter_valid_readings(readings),
            lambda date_col: date_col.between(first_day, last_day),
        )
        .groupBy("meter_id", F.col("event_date").alias("report_date"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), slot_index)
            ).alias("slots")
        )
    )
    slot_mask = F.coalesce("slots", F.lit(0))
    gaps = F.split(F.lpad(F.bin(slot_mask), _SLOTS_PER_DAY, "0"), "1")
    return (
        sites.select(
            "meter_id",
            F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias(
                "report_date"
            ),
        )
        .join(daily_coverage, ["meter_id", "report_date"], "left")
        .select(
            "meter_id",
            "report_date",
            F.bit_count(slot_mask).alias("covered"),
            (F.bit_count(slot_mask) / _SLOTS_PER_DAY).alias("completeness"),
            F.length(F.array_max(gaps)).alias("longest_gap"),
        )
    )
