"""Peak demand and load profile metrics for tariffs and network planning."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import (
    compute_half_hour_demand,
    compute_hourly_power,
    get_meter_node_mapping,
    with_event_time,
)
from gridmetrics.functions.times import LOCAL_OFFSET, is_weekend, to_local_time
from gridmetrics.operators.joins import lookup_join
from gridmetrics.session import materialize

# Loads within these tolerances (kW) are tied, so floating-point summation order cannot shift a peak.
_METER_TIE, _FLEET_TIE = 1e-9, 1e-6


def compute_daily_peaks(readings: DataFrame) -> DataFrame:
    """Compute peak, base and mean half-hour demand, and the earliest peak time, per meter and UTC day."""
    demand = F.col("demand_kw")
    meter_day_window = Window.partitionBy("meter_id", "demand_date")
    return (
        compute_half_hour_demand(readings)
        .withColumn("demand_date", F.to_date("interval_start"))
        .withColumn(
            "at_peak", F.max(demand).over(meter_day_window) - demand <= _METER_TIE
        )
        .groupBy("meter_id", "demand_date")
        .agg(
            F.count("*").cast("int").alias("half_hours"),
            F.max(demand).alias("peak_kw"),
            F.min(F.when(F.col("at_peak"), F.col("interval_start"))).alias(
                "peak_start"
            ),
            F.min(demand).alias("base_kw"),
            F.avg(demand).alias("mean_kw"),
        )
        .withColumn(
            "mean_to_peak",
            F.when(F.col("peak_kw") > 0, F.col("mean_kw") / F.col("peak_kw")),
        )
    )


def coincident_peak_shares(readings: DataFrame) -> DataFrame:
    """Compute each meter's demand and share of fleet load during the fleet's daily peak half hour."""
    meter_demand = materialize(compute_half_hour_demand(readings))
    fleet_load = F.col("fleet_kw")
    fleet_peaks = (
        meter_demand.groupBy("interval_start")
        .agg(F.sum("demand_kw").alias("fleet_kw"))
        .withColumn("demand_date", F.to_date("interval_start"))
        .withColumn(
            "at_peak",
            F.max(fleet_load).over(Window.partitionBy("demand_date")) - fleet_load
            <= _FLEET_TIE,
        )
        .filter("at_peak")
        .groupBy("demand_date")
        .agg(
            F.min("interval_start").alias("interval_start"),
            F.min_by(fleet_load, "interval_start").alias("fleet_kw"),
        )
    )
    return lookup_join(
        meter_demand, materialize(fleet_peaks), ["interval_start"], spread_by="meter_id"
    ).select(
        "demand_date",
        "meter_id",
        F.col("interval_start").alias("peak_start"),
        F.col("demand_kw").alias("meter_kw"),
        fleet_load,
        F.try_divide("demand_kw", fleet_load).alias("share"),
    )


def compute_load_duration_curves(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank each node's half-hour loads in descending order, with how long each is met or exceeded."""
    node_window = Window.partitionBy("node_id")
    load_rank = F.row_number().over(node_window.orderBy(F.desc("load_kw")))
    return (
        compute_half_hour_demand(readings)
        .join(get_meter_node_mapping(sites), "meter_id")
        .groupBy("node_id", "interval_start")
        .agg(F.sum("demand_kw").alias("load_kw"))
        .select(
            "node_id",
            load_rank.alias("place"),
            "load_kw",
            F.count("*").over(node_window).alias("loads"),
        )
        .withColumns(
            {
                "duration_hours": F.col("place") / 2,
                "time_share": F.col("place") / F.col("loads"),
            }
        )
        .drop("loads")
    )


def class_load_profiles(
    readings: DataFrame, sites: DataFrame, utc_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Compute the mean and standard deviation of hourly power by site class, weekend flag and local hour.

    Each meter-hour has equal weight.
    """
    local_readings = with_event_time(readings).withColumn(
        "event_time", to_local_time("event_time", utc_offset)
    )
    return (
        compute_hourly_power(local_readings)
        .join(sites.select("meter_id", "site_class"), "meter_id", "left")
        .groupBy(
            "site_class",
            is_weekend("hour_start").alias("weekend"),
            F.hour("hour_start").alias("local_hour"),
        )
        .agg(
            F.count_distinct("meter_id").alias("meters"),
            F.avg("power").alias("mean_power"),
            F.stddev_samp("power").alias("stddev_power"),
        )
    )
