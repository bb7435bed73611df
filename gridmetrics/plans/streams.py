"""Plans that run the streaming jobs to completion by replaying the stored data in batches."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.plans import sql
from gridmetrics.plans.workspace import create_landing_folder
from gridmetrics.schemas import FIELDS, MEASURES, PANEL_METRICS
from gridmetrics.session import new_work_folder
from gridmetrics.sources.tables import Tables
from gridmetrics.sources.window_folder import read_windows
from gridmetrics.streaming import alerts, intake, live, loads, windows
from gridmetrics.streaming.replay import Replay
from gridmetrics.streaming.runner import AVAILABLE_NOW

# Restart mid-window, so that the state of open windows must be recovered from the checkpoint.
_RESTART_AT = datetime(2025, 9, 1, 0, 2, 30, tzinfo=timezone.utc)
_WINDOWED = ("meter_id", *PANEL_METRICS.values())


def _replay_in_event_time_order(tables: Tables, *columns: str) -> Replay:
    """Create a replay of ``meter_id``, ``event_time`` and ``columns`` in event-time order, so no rows are late."""
    return Replay.by_event_time(tables.readings, "meter_id", "event_time", *columns)


def _read_window_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read the seven output columns written by the main job."""
    return read_windows(spark, folder).drop("avg_reactive_power")


def stream_csv_to_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: stream the landing folder and append each finalized five-minute window to Parquet."""
    landing_dir = create_landing_folder(spark, data_dir)
    work_dir = new_work_folder(spark, "stream")
    windows.watch_landing(
        spark,
        landing_dir,
        f"{work_dir}/windows",
        f"{work_dir}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return _read_window_output(spark, f"{work_dir}/windows")


STREAM_CSV_TO_WINDOW_TABLE_SQL = f"""
    WITH rows AS {sql.LANDED_READINGS}
    SELECT * FROM {sql.window_averages("rows")} WHERE window_end <= {sql.watermark("rows")}"""


def stream_restart_from_checkpoint(
    spark: SparkSession, data_dir: str, stop_at: datetime = _RESTART_AT
) -> DataFrame:
    """Stop the windowed aggregation mid-window, resume from the checkpoint, then restart again with no new input."""
    replay = Replay.split_at(
        stop_at, Tables(spark, data_dir).readings, "event_time", *_WINDOWED
    )
    replay.run(windows.start_window_averages, deliveries=1)
    replay.run(windows.start_window_averages)
    return _read_window_output(
        spark, replay.run(windows.start_window_averages, deliveries=0)
    )


STREAM_RESTART_FROM_CHECKPOINT_SQL = (
    f"SELECT * FROM {sql.WINDOWS} WHERE window_end <= {sql.watermark(sql.READINGS)}"
)


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings replayed by landing day, dropping late rows only if their window has closed."""
    replay = Replay.by_landing_day(Tables(spark, data_dir).readings, "ts", *_WINDOWED)
    output_dir = replay.run(windows.start_window_averages, count_readings=True)
    return spark.read.schema(windows.COUNTED_WINDOW_SCHEMA).parquet(output_dir)


STREAM_LATE_READINGS_SQL = f"""
    SELECT * FROM {sql.window_averages(f"(FROM {sql.DELIVERED_READINGS} WHERE NOT late)", "count(*) AS readings,")}
    WHERE window_end <= {sql.watermark(sql.READINGS)}"""


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand per meter over a 15-minute window that slides every five minutes."""
    replay = _replay_in_event_time_order(Tables(spark, data_dir), "active_pow")
    return spark.read.schema(windows.SLIDING_DEMAND_SCHEMA).parquet(
        replay.run(windows.start_sliding_demand)
    )


STREAM_SLIDING_DEMAND_SQL = f"""
    WITH rows AS {sql.POWER_READINGS}
    SELECT meter_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS readings,
           avg(active_pow) / 1000 AS demand_kw, max(active_pow) / 1000 AS peak_kw
    FROM (SELECT *, {sql.time_bucket(5)} - to_minutes(unnest([0, 5, 10])) AS window_start FROM rows)
    WHERE window_end <= {sql.watermark("rows")} GROUP BY ALL"""


def stream_high_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each meter's readings of 3 kW or more, appending each session once it closes."""
    replay = _replay_in_event_time_order(Tables(spark, data_dir), "active_pow")
    return loads.session_table(spark, replay.run(loads.start_high_load_sessions)).read()


STREAM_HIGH_LOAD_SESSIONS_SQL = f"""
    WITH rows AS (
        SELECT *, event_time > lag(event_time) OVER {sql.METER_WINDOW_SPEC} + INTERVAL 20 MINUTE AS starts
        FROM {sql.POWER_READINGS} WHERE active_pow >= 3000)
    SELECT meter_id, min(event_time) AS session_start, max(event_time) + INTERVAL 20 MINUTE AS session_end,
           count(*) AS readings, avg(active_pow) AS mean_power, max(active_pow) AS peak_power
    FROM (SELECT *, count(*) FILTER (starts) OVER {sql.METER_WINDOW_SPEC} AS session FROM rows)
    GROUP BY meter_id, session HAVING session_end <= {sql.watermark("rows")}"""


def stream_transformer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute half-hourly load per transformer and flag intervals that exceed its rating."""
    tables = Tables(spark, data_dir)
    replay = _replay_in_event_time_order(tables, "active_pow")
    output_dir = replay.run(
        loads.start_transformer_load, sites=tables.sites, nodes=tables.nodes
    )
    return loads.transformer_load_table(spark, output_dir).read()


STREAM_TRANSFORMER_LOAD_SQL = f"""
    WITH rows AS (FROM {sql.POWER_READINGS} JOIN meter_sites USING (meter_id) JOIN grid_nodes USING (node_id))
    SELECT node_id, interval_start, count(*) AS meters, sum(demand_kw) AS load_kw,
           CASE WHEN isfinite(rated_kw) AND rated_kw > 0 THEN load_kw / rated_kw END AS utilization,
           coalesce(utilization > 1, false) AS overloaded
    FROM (SELECT node_id, rated_kw, meter_id, {sql.time_bucket(30)} AS interval_start, avg(active_pow) / 1000 AS demand_kw
          FROM rows GROUP BY ALL)
    WHERE interval_start + INTERVAL 30 MINUTE <= {sql.watermark("rows")}
    GROUP BY node_id, rated_kw, interval_start"""


def stream_live_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of fleet load per five-minute window, including open windows."""
    replay = _replay_in_event_time_order(Tables(spark, data_dir), "active_pow")
    return live.read_fleet_load(spark, replay.run(live.start_fleet_load))


STREAM_LIVE_FLEET_LOAD_SQL = f"""
    SELECT window_start, window_end, sum(readings)::BIGINT AS readings, count(*) AS meters,
           sum(avg_active_power) / 1000 AS fleet_kw
    FROM {sql.window_averages(sql.POWER_READINGS, "count(*) AS readings,")} GROUP BY ALL"""


def stream_cumulative_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative energy per meter in arrival order, preserving state across a restart."""
    replay = Replay.by_arrival(
        Tables(spark, data_dir).readings,
        "reading_id",
        "landed_at",
        "meter_id",
        "active_pow",
    )
    replay.run(live.start_energy_counters, deliveries=1)
    return live.running_energy_table(
        spark, replay.run(live.start_energy_counters)
    ).read()


STREAM_CUMULATIVE_ENERGY_SQL = f"""
    WITH summed AS (
        SELECT *, sum(coalesce(floor((round({sql.finite_or_null("active_pow")} * 1000) + 1800) / 3600), 0))
                  OVER (PARTITION BY meter_id ORDER BY landed_at, reading_id) AS unfloored
        FROM meter_readings WHERE meter_id IS NOT NULL)
    SELECT reading_id, meter_id,
           (unfloored - least(0, min(unfloored) OVER (PARTITION BY meter_id ORDER BY landed_at, reading_id))) / 1e6
           AS running_kwh
    FROM summed"""


def stream_latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading for each meter. An out-of-order reading never overwrites a newer one."""
    columns = (
        "reading_id",
        "meter_id",
        "ts",
        "voltage",
        "active_pow",
        "total_energy_kwh",
    )
    replay = Replay.by_arrival(Tables(spark, data_dir).readings, *columns)
    return live.latest_state_table(spark, replay.run(live.start_latest_state)).read()


STREAM_LATEST_STATE_UPSERT_SQL = f"""
    SELECT meter_id, reading_id, event_time, voltage, active_pow, total_energy_kwh,
           count(*) OVER (PARTITION BY meter_id) AS readings
    FROM {sql.METERED_READINGS} QUALIFY row_number() OVER {sql.METER_WINDOW_SPEC} = readings"""


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered readings, keeping those that share a meter and timestamp but differ in value."""
    replay = _replay_in_event_time_order(Tables(spark, data_dir), "ts", *MEASURES)
    return intake.distinct_readings_table(
        spark, replay.run(intake.start_drop_resent)
    ).read()


STREAM_DROP_RESENT_SQL = (
    f"SELECT DISTINCT {sql.FIELD_LIST} FROM {sql.TIMESTAMPED_READINGS}"
)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead-lettered readings with the reason: no valid timestamp, a future timestamp or late arrival."""
    replay = Replay.by_landing_day(
        Tables(spark, data_dir).readings, "reading_id", "landed_at", *FIELDS
    )
    replay.run(intake.start_dead_letters, deliveries=1)
    dead_letters = intake.dead_letter_table(
        spark, replay.run(intake.start_dead_letters)
    ).read()
    return dead_letters.select("reading_id", "meter_id", "ts", "reason")


STREAM_DEAD_LETTERS_SQL = f"""
    WITH rows AS (
        SELECT *, landed_at::DATE AS delivery, event_time > landed_at + INTERVAL 5 MINUTE AS future
        FROM {sql.READINGS}),
    deliveries AS (
        SELECT delivery, max(max(event_time) FILTER (NOT future)) OVER (
                   ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM rows GROUP BY delivery)
    SELECT reading_id, meter_id, ts,
           CASE WHEN event_time IS NULL THEN 'no_time'
                WHEN future THEN 'future'
                WHEN {sql.time_bucket(5)} + INTERVAL 10 MINUTE <= seen THEN 'late' END AS reason
    FROM rows JOIN deliveries USING (delivery) WHERE reason IS NOT NULL"""


def stream_overcurrent_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alarms when current exceeds the fuse rating, clearing them with hysteresis to avoid flapping."""
    tables = Tables(spark, data_dir)
    replay = _replay_in_event_time_order(tables, "reading_id", "current_amp")
    replay.run(alerts.start_overcurrent_alarms, deliveries=1, sites=tables.sites)
    output_dir = replay.run(alerts.start_overcurrent_alarms, sites=tables.sites)
    return alerts.read_overcurrent_alarms(spark, output_dir)


STREAM_OVERCURRENT_ALARMS_SQL = f"""
    WITH rows AS (
        SELECT *, current_amp > fuse_amp AS high, current_amp < 0.75 * fuse_amp AS low
        FROM {sql.METERED_READINGS} JOIN meter_sites USING (meter_id)
        WHERE isfinite(current_amp) AND isfinite(fuse_amp) AND fuse_amp > 0)
    SELECT first(reading_id ORDER BY event_time, reading_id) FILTER (high) AS raised_by, meter_id,
           min(event_time) FILTER (high) AS raised_at, min(event_time) FILTER (low) AS cleared_at,
           max(current_amp) AS peak_current
    FROM (SELECT *, count(*) FILTER (low) OVER {sql.METER_WINDOW_SPEC} - low::INT AS lows_before FROM rows)
    GROUP BY meter_id, lows_before HAVING bool_or(high)"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a meter stops reporting for more than 90 minutes, even if it never resumes."""
    replay = _replay_in_event_time_order(Tables(spark, data_dir), "landed_at")
    return alerts.read_silence_alerts(spark, replay.run(alerts.start_silence_alerts))


STREAM_SILENCE_ALERTS_SQL = f"""
    WITH rows AS (
        SELECT DISTINCT meter_id, event_time FROM {sql.METERED_READINGS} WHERE landed_at <= event_time + INTERVAL 7 DAY)
    SELECT meter_id, event_time AS last_heard, event_time + INTERVAL 90 MINUTE AS alert_at,
           lead(event_time) OVER (PARTITION BY meter_id ORDER BY event_time) AS heard_again
    FROM rows QUALIFY coalesce(heard_again, {sql.watermark("rows")}) > alert_at"""


def stream_confirmed_sags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect network faults: sags confirmed by another meter on the same transformer within five minutes."""
    tables = Tables(spark, data_dir)
    replay = _replay_in_event_time_order(tables, "reading_id", "voltage")
    output_dir = replay.run(alerts.start_confirmed_sags, sites=tables.sites)
    return alerts.confirmed_sags_table(spark, output_dir).read()


STREAM_CONFIRMED_SAGS_SQL = f"""
    WITH sags AS (
        SELECT reading_id, meter_id, node_id, event_time, voltage
        FROM {sql.METERED_READINGS} JOIN meter_sites USING (meter_id) WHERE voltage >= 100 AND voltage < 207)
    SELECT * FROM sags
    WHERE EXISTS (
        FROM sags AS other
        WHERE other.node_id = sags.node_id AND other.meter_id <> sags.meter_id
          AND abs(epoch_us(other.event_time) - epoch_us(sags.event_time)) <= 300000000)"""
