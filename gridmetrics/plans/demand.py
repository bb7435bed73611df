"""Plans for peak demand and load profiles."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.analytics import demand
from gridmetrics.functions.times import LOCAL_OFFSET
from gridmetrics.plans import sql
from gridmetrics.sources.tables import Tables


def daily_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak half-hour demand, its time and the base load per meter and day, for demand charges."""
    return demand.compute_daily_peaks(Tables(spark, data_dir).readings)


DAILY_PEAK_DEMAND_SQL = f"""
    SELECT meter_id, interval_start::DATE AS demand_date, count(*)::INT AS half_hours, max(demand_kw) AS peak_kw,
           min(interval_start) FILTER (demand_kw >= peak - 1e-9) AS peak_start, min(demand_kw) AS base_kw,
           avg(demand_kw) AS mean_kw, CASE WHEN peak_kw > 0 THEN mean_kw / peak_kw END AS mean_to_peak
    FROM (SELECT *, max(demand_kw) OVER (PARTITION BY meter_id, interval_start::DATE) AS peak FROM {sql.DEMANDS})
    GROUP BY 1, 2"""


def coincident_peak_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's share of demand in the daily fleet-wide peak half hour."""
    return demand.coincident_peak_shares(Tables(spark, data_dir).readings)


COINCIDENT_PEAK_SHARES_SQL = f"""
    WITH loads AS (
        SELECT *, interval_start::DATE AS demand_date, sum(demand_kw) OVER (PARTITION BY interval_start) AS fleet_kw
        FROM {sql.DEMANDS})
    SELECT demand_date, meter_id, interval_start AS peak_start, demand_kw AS meter_kw, fleet_kw,
           demand_kw / nullif(fleet_kw, 0) AS share
    FROM (FROM loads QUALIFY fleet_kw >= max(fleet_kw) OVER (PARTITION BY demand_date) - 1e-6)
    QUALIFY interval_start = min(interval_start) OVER (PARTITION BY demand_date)"""


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transformer's load duration curve: the hours spent at or above each load level."""
    tables = Tables(spark, data_dir)
    return demand.compute_load_duration_curves(tables.readings, tables.sites)


LOAD_DURATION_CURVE_SQL = f"""
    SELECT node_id, row_number() OVER (PARTITION BY node_id ORDER BY load_kw DESC)::INT AS place, load_kw,
           place / 2 AS duration_hours, place / count(*) OVER (PARTITION BY node_id) AS time_share
    FROM (SELECT node_id, interval_start, sum(demand_kw) AS load_kw
          FROM {sql.DEMANDS} JOIN meter_sites USING (meter_id) WHERE node_id IS NOT NULL GROUP BY ALL)"""


def class_load_profiles(
    spark: SparkSession, data_dir: str, local_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Compute average weekday and weekend load by local hour for each site class."""
    tables = Tables(spark, data_dir)
    return demand.class_load_profiles(tables.readings, tables.sites, local_offset)


CLASS_LOAD_PROFILES_SQL = f"""
    SELECT site_class, isodow(clock) >= 6 AS weekend, hour(clock)::INT AS local_hour,
           count(DISTINCT meter_id) AS meters, avg(power) AS mean_power, stddev_samp(power) AS stddev_power
    FROM (SELECT meter_id, {sql.time_bucket(60)} + INTERVAL 12 HOUR AS clock, avg(active_pow) AS power
          FROM {sql.POWER_READINGS} GROUP BY ALL)
    LEFT JOIN meter_sites USING (meter_id) GROUP BY ALL"""
