"""Batch plans for five-minute window aggregation and window table maintenance."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.analytics import windows
from gridmetrics.analytics.panels import preview
from gridmetrics.functions.times import start_of_day
from gridmetrics.maintenance import window_table as upkeep
from gridmetrics.plans import sql
from gridmetrics.plans.workspace import (
    create_namespace,
    create_window_folder,
    create_external_window_table,
)
from gridmetrics.schemas import PANEL_METRICS, WINDOW_METRICS
from gridmetrics.session import new_work_folder
from gridmetrics.sources.tables import Tables
from gridmetrics.sources.window_folder import read_windows

_EIGHT_COLUMNS = (
    "meter_id, window_start, window_end, avg_voltage, avg_current, avg_active_power, avg_reactive_power, "
    "avg_power_factor"
)


def event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's event time and five-minute window, or nulls if its timestamp cannot be parsed."""
    windowed_df = windows.with_window(Tables(spark, data_dir).readings)
    return windowed_df.select(
        "reading_id", "ts", "event_time", "window_start", "window_end"
    )


EVENT_TIME_WINDOWS_SQL = f"""
    SELECT reading_id, ts, event_time, {sql.time_bucket(5)} AS window_start, window_start + INTERVAL 5 MINUTE AS window_end
    FROM {sql.READINGS}"""


def meter_window_averages(
    spark: SparkSession, data_dir: str, width: timedelta = windows.WINDOW_WIDTH
) -> DataFrame:
    """Compute five-minute averages per meter over the full history (the batch version of the main job)."""
    return windows.window_averages(Tables(spark, data_dir).readings, width)


METER_WINDOW_AVERAGES_SQL = f"SELECT * FROM {sql.WINDOWS}"


def meter_window_reactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight window table columns, including reactive power, in a single pass."""
    return windows.window_averages(
        Tables(spark, data_dir).readings, metrics=WINDOW_METRICS
    )


METER_WINDOW_REACTIVE_SQL = f"""
    SELECT {_EIGHT_COLUMNS} FROM {sql.window_averages(sql.READINGS, "avg(reactive_pow) AS avg_reactive_power,")}"""


def window_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight-column external table over the seven-column window files and read it."""
    return create_external_window_table(spark, data_dir)


WINDOW_TABLE_SCAN_SQL = f"""
    SELECT {_EIGHT_COLUMNS} FROM (SELECT *, NULL::DOUBLE AS avg_reactive_power FROM {sql.WINDOWS})"""


def preview_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary rows of the window table to verify that windows are being published."""
    return preview(create_external_window_table(spark, data_dir))


def reactive_power_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the window table with average reactive power, which the main job omits."""
    folder = create_window_folder(spark, data_dir)
    upkeep.WindowTable(spark, folder).backfill_reactive_power(
        Tables(spark, data_dir).readings
    )
    return read_windows(spark, folder)


REACTIVE_POWER_BACKFILL_SQL = METER_WINDOW_REACTIVE_SQL


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily rollups, per meter and fleet-wide, weighting all readings equally."""
    work_folder = new_work_folder(spark, "rollups")
    return upkeep.write_rollups(
        Tables(spark, data_dir).readings,
        f"{work_folder}/hourly",
        f"{work_folder}/daily",
    )


WINDOW_ROLLUPS_SQL = f"""
    SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS period_start, meter_id, count(*) AS readings,
           avg(volts) AS avg_voltage, min(volts) AS min_voltage, max(volts) AS max_voltage,
           avg({sql.finite_or_null("active_pow")}) AS avg_active_power
    FROM (SELECT *, {sql.finite_or_null("voltage")} AS volts, unnest(['hour', 'day']) AS grain FROM {sql.METERED_READINGS})
    GROUP BY GROUPING SETS ((grain, period_start, meter_id), (grain, period_start))"""


def compact_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the window folder into daily partitions, retaining data from three days before the last landing day."""
    today = (
        Tables(spark, data_dir).readings.agg(F.to_date(F.max("landed_at"))).first()[0]
        or date.today()
    )
    folder = create_window_folder(spark, data_dir)
    upkeep.WindowTable(spark, folder).compact(today)
    compacted_df = create_namespace(spark).register_windows(folder)
    key_columns = (
        F.to_date("window_start").alias("window_date"),
        "meter_id",
        "window_start",
        "window_end",
    )
    return compacted_df.select(*key_columns, *PANEL_METRICS)


COMPACT_WINDOW_TABLE_SQL = f"""
    SELECT window_start::DATE AS window_date, * FROM {sql.WINDOWS}
    WHERE window_date >= (SELECT max(landed_at)::DATE - 3 FROM meter_readings)"""


def late_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each landing day into a window table, including late-arriving readings, then replay the last day."""
    readings = Tables(spark, data_dir).readings
    table = upkeep.RepairableWindows(spark, new_work_folder(spark, "repaired"))
    if landing_days := table.merge_deliveries(readings):
        table.merge_deliveries(
            readings.filter(F.col("landed_at") >= start_of_day(landing_days[-1]))
        )
    return table.read()


_DELIVERY_COUNTS = (
    "count(*) AS readings, count(DISTINCT landed_at::DATE)::INT AS deliveries,"
)
LATE_WINDOW_UPSERT_SQL = (
    f"SELECT * FROM {sql.window_averages(sql.READINGS, _DELIVERY_COUNTS)}"
)


def time_weighted_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean power per meter, time-weighted so that bursts of readings do not bias it."""
    return windows.time_weighted_power(Tables(spark, data_dir).readings)


TIME_WEIGHTED_POWER_SQL = f"""
    SELECT meter_id, hour_start, sum(seconds) AS covered_seconds, sum(power * seconds) / sum(seconds) AS mean_power
    FROM {sql.HOURLY_HOLDS} GROUP BY ALL"""


def window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter's power to five-minute intervals, interpolating and flagging gaps of up to an hour."""
    return windows.fill_gaps(Tables(spark, data_dir).readings)


WINDOW_GAP_FILL_SQL = f"""
    WITH measured AS (
        SELECT meter_id, {sql.time_bucket(5)} AS start, avg(active_pow) AS power FROM {sql.POWER_READINGS} GROUP BY ALL),
    gaps AS (
        SELECT *, lead(start) OVER later AS next_start, lead(power) OVER later AS next_power
        FROM measured WINDOW later AS (PARTITION BY meter_id ORDER BY start))
    SELECT meter_id, start AS window_start, power AS avg_active_power, false AS estimated FROM measured
    UNION ALL
    SELECT meter_id, filled, power + (next_power - power) * epoch(filled - start) / epoch(next_start - start), true
    FROM (SELECT *, unnest(range(start + INTERVAL 5 MINUTE, next_start, INTERVAL 5 MINUTE)) AS filled
          FROM gaps WHERE next_start <= start + INTERVAL 60 MINUTE)"""
