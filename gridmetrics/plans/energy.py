"""Query plans for energy counters, consumption and billing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.analytics import consumption, counters
from gridmetrics.functions.times import LOCAL_OFFSET
from gridmetrics.maintenance.feed import counter_table, save_latest_registers
from gridmetrics.plans import sql
from gridmetrics.session import new_work_folder
from gridmetrics.sources.tables import Tables

_REGISTERS = f"(FROM {sql.METERED_READINGS} WHERE isfinite(total_energy_kwh))"
_USAGE = f"""(
    SELECT *, lag(total_energy_kwh) OVER {sql.METER_WINDOW_SPEC} AS previous_kwh,
           CASE WHEN event_time <= lag(event_time) OVER {sql.METER_WINDOW_SPEC} + INTERVAL 24 HOUR
                THEN greatest(total_energy_kwh - previous_kwh, 0) ELSE 0 END AS used
    FROM {_REGISTERS})"""


def _running_counters_sql(opening: str) -> str:
    return f"""(
        SELECT reading_id, meter_id, event_time, opening / 1e6 AS opening_kwh,
               (unfloored - least(0, min(unfloored) OVER {sql.METER_WINDOW_SPEC})) / 1e6 AS running_kwh
        FROM (SELECT reading_id, meter_id, event_time, coalesce(round({opening} * 1e6), 0) AS opening,
                     opening + sum(coalesce(floor((round({sql.finite_or_null("active_pow")} * 1000) + 1800) / 3600), 0))
                               OVER {sql.METER_WINDOW_SPEC} AS unfloored
              FROM {sql.METERED_READINGS} LEFT JOIN energy_counters AS saved USING (meter_id)))"""


def cumulative_energy(
    spark: SparkSession, data_dir: str, seconds_per_reading: float = 1
) -> DataFrame:
    """Compute cumulative energy per meter from active power, starting at 0."""
    readings_df = Tables(spark, data_dir).readings
    return counters.cumulative_energy(
        readings_df, seconds_per_reading=seconds_per_reading
    ).drop("opening_kwh")


CUMULATIVE_ENERGY_SQL = (
    f"SELECT * EXCLUDE (opening_kwh) FROM {_running_counters_sql('0')}"
)


def energy_resume(
    spark: SparkSession, data_dir: str, seconds_per_reading: float = 1
) -> DataFrame:
    """Compute cumulative energy per meter, resuming from the saved counter snapshot."""
    tables = Tables(spark, data_dir)
    return counters.cumulative_energy(
        tables.readings, tables.counters, seconds_per_reading
    )


ENERGY_RESUME_SQL = f"SELECT * FROM {_running_counters_sql(sql.finite_or_null('saved.total_energy_kwh'))}"


def energy_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each meter's latest register value into the counter snapshot and persist it for the next run."""
    tables = Tables(spark, data_dir)
    snapshot_table = counter_table(spark, new_work_folder(spark, "counters"))
    save_latest_registers(tables.readings, tables.counters, snapshot_table)
    return snapshot_table.read()


ENERGY_SNAPSHOT_UPSERT_SQL = f"""
    SELECT meter_id, coalesce(fresh.total_energy_kwh, saved.total_energy_kwh) AS total_energy_kwh, event_time AS as_of,
           CASE WHEN fresh.meter_id IS NULL THEN 'kept' WHEN saved.meter_id IS NULL THEN 'inserted' ELSE 'updated'
           END AS outcome
    FROM (FROM {_REGISTERS} QUALIFY lead(reading_id) OVER {sql.METER_WINDOW_SPEC} IS NULL) AS fresh
    FULL JOIN energy_counters AS saved USING (meter_id)"""


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect decreases in each meter's register and classify them as resets or small backward steps."""
    return consumption.counter_regressions(Tables(spark, data_dir).readings)


COUNTER_REGRESSIONS_SQL = f"""
    SELECT reading_id, meter_id, event_time, previous_kwh, total_energy_kwh,
           CASE WHEN total_energy_kwh < previous_kwh / 2 THEN 'reset' ELSE 'step_back' END AS kind
    FROM {_USAGE} WHERE total_energy_kwh < previous_kwh"""


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy consumption per meter, handling register resets and backward steps."""
    return consumption.daily_consumption(Tables(spark, data_dir).readings)


DAILY_CONSUMPTION_SQL = f"""
    SELECT meter_id, event_time::DATE AS usage_date, sum(used) AS used_kwh, count(*) AS readings,
           count(*) FILTER (total_energy_kwh < previous_kwh) AS falls
    FROM {_USAGE} GROUP BY ALL"""


def top_consumers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each day's top meters by energy consumption, with their share of the fleet total."""
    return consumption.top_consumers(Tables(spark, data_dir).readings, places)


TOP_CONSUMERS_SQL = f"""
    SELECT usage_date, row_number() OVER (PARTITION BY usage_date ORDER BY used_kwh DESC, meter_id)::INT AS place,
           meter_id, used_kwh, used_kwh / sum(used_kwh) OVER (PARTITION BY usage_date) AS fleet_share
    FROM (SELECT usage_date, meter_id, round(used_kwh, 6) AS used_kwh FROM ({DAILY_CONSUMPTION_SQL}))
    WHERE used_kwh > 0 QUALIFY place <= 10"""


def daily_import_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate power into daily imported and exported energy per meter, so exporting sites can be credited."""
    return consumption.compute_daily_import_export(Tables(spark, data_dir).readings)


DAILY_IMPORT_EXPORT_SQL = f"""
    SELECT meter_id, hour_start::DATE AS usage_date, sum(greatest(power, 0) * seconds) / 3600000 AS imported_kwh,
           sum(greatest(-power, 0) * seconds) / 3600000 AS exported_kwh, sum(seconds) / 86400 AS covered_share
    FROM {sql.HOURLY_HOLDS} GROUP BY ALL"""


def half_hour_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular register readings into energy per half-hour settlement interval."""
    return consumption.compute_interval_energy(Tables(spark, data_dir).readings)


HALF_HOUR_ENERGY_SQL = f"""
    WITH points AS (
        SELECT meter_id, event_time, arg_max(total_energy_kwh, reading_id) AS kwh FROM {_REGISTERS} GROUP BY ALL),
    bridges AS (
        SELECT *, lead(event_time) OVER later AS next_time, lead(kwh) OVER later AS next_kwh
        FROM points WINDOW later AS (PARTITION BY meter_id ORDER BY event_time)
        QUALIFY next_time <= event_time + INTERVAL 2 HOUR AND next_kwh >= kwh),
    known AS (
        SELECT meter_id, event_time AS boundary, kwh FROM points WHERE event_time = {sql.time_bucket(30)}
        UNION ALL
        SELECT meter_id, boundary,
               kwh + (next_kwh - kwh) * epoch(boundary - event_time) / epoch(next_time - event_time)
        FROM (SELECT *, unnest(range({sql.time_bucket(30)} + INTERVAL 30 MINUTE, next_time, INTERVAL 30 MINUTE)) AS boundary
              FROM bridges))
    SELECT opening.meter_id, opening.boundary AS interval_start, opening.kwh AS start_kwh, closing.kwh AS end_kwh,
           CASE WHEN end_kwh >= start_kwh THEN end_kwh - start_kwh END AS used_kwh
    FROM known AS opening JOIN known AS closing
      ON closing.meter_id = opening.meter_id AND closing.boundary = opening.boundary + INTERVAL 30 MINUTE"""


def counter_power_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each meter's register against energy derived from its power readings to detect undercounting."""
    return consumption.reconcile_with_power(Tables(spark, data_dir).readings)


COUNTER_POWER_RECONCILIATION_SQL = f"""
    SELECT meter_id, count(*) AS pairs, sum(rise) AS counter_kwh,
           sum(greatest(power, 0) * seconds) / 3600000 AS power_kwh, counter_kwh / nullif(power_kwh, 0) AS ratio
    FROM (SELECT meter_id, total_energy_kwh - lag(total_energy_kwh) OVER pair AS rise,
                 lag(active_pow) OVER pair AS power, epoch(event_time - lag(event_time) OVER pair) AS seconds
          FROM {_REGISTERS} WHERE isfinite(active_pow) WINDOW pair AS {sql.METER_WINDOW_SPEC})
    WHERE rise >= 0 AND seconds <= 3600 GROUP BY meter_id"""


def time_of_use_bill(
    spark: SparkSession, data_dir: str, local_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Compute each meter's monthly bill using the tariff rate in effect for each local date and hour."""
    tables = Tables(spark, data_dir)
    return consumption.time_of_use_bill(
        tables.readings, tables.sites, tables.rates, local_offset
    )


TIME_OF_USE_BILL_SQL = f"""
    WITH priced AS (
        SELECT meter_id, clock, used, price_per_kwh
        FROM (SELECT *, event_time + INTERVAL 12 HOUR AS clock FROM {_USAGE})
        LEFT JOIN meter_sites AS site USING (meter_id)
        LEFT JOIN tariff_rates AS rate
          ON rate.tariff_code = site.tariff_code AND valid_from <= clock::DATE
         AND from_hour <= hour(clock) AND hour(clock) < to_hour
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY valid_from DESC, rate_id DESC) = 1)
    SELECT meter_id, date_trunc('month', clock)::DATE AS bill_month, sum(used) AS used_kwh,
           coalesce(sum(used) FILTER (price_per_kwh IS NULL), 0) AS unpriced_kwh,
           coalesce(sum(used * price_per_kwh), 0) AS cost
    FROM priced GROUP BY ALL"""
