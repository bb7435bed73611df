"""Plans for history tables: ingestion, cleaning, timestamp correction and the settlement ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.maintenance.history import (
    load_uploads,
    publish_clean_history,
    publish_repaired_times,
)
from gridmetrics.maintenance.ledger import Ledger
from gridmetrics.plans import sql
from gridmetrics.schemas import MEASURES
from gridmetrics.session import new_work_folder
from gridmetrics.sources.tables import Tables, reading_history_table


def landing_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads into a readings table with stable IDs, partitioned by event date.

    The load runs twice to exercise idempotency.
    """
    uploads = Tables(spark, data_dir).uploads
    history = reading_history_table(spark, new_work_folder(spark, "readings"))
    load_uploads(uploads, history)
    load_uploads(uploads, history)
    return history.read()


LANDING_TO_READINGS_SQL = f"""
    WITH newest AS (FROM landing_files QUALIFY upload_id = max(upload_id) OVER (PARTITION BY file_name)),
    files AS (
        SELECT *, coalesce(sum(len(string_split(csv_text, chr(10)))) OVER (
                   ORDER BY upload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lines_before
        FROM newest)
    SELECT (lines_before + line_no)::BIGINT AS reading_id, upload_id AS file_id,
           coalesce(try_cast(regexp_extract(file_name, '^gw([0-9]{{1,18}})_', 1) AS BIGINT), 0) AS gateway_id,
           landed_at, nullif(fields[1], '') AS meter_id, nullif(fields[2], '') AS ts,
           {", ".join(f"try_cast(fields[{index}] AS DOUBLE) AS {name}" for index, name in enumerate(MEASURES, 3))},
           line_no, ({sql.parse_timestamp("fields[2]")})::DATE AS event_date
    FROM {sql.data_lines("newest")} JOIN files USING (upload_id)"""


def clean_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cleaned reading history for analysts.

    Normalize meter labels, deduplicate readings, set out-of-range values to null and quarantine invalid rows.
    """
    work_dir = new_work_folder(spark, "cleaned")
    return publish_clean_history(
        Tables(spark, data_dir).readings,
        f"{work_dir}/readings",
        f"{work_dir}/quarantine",
    ).cleaned


CLEAN_READING_HISTORY_SQL = rf"""
    WITH usable AS (
        SELECT *, regexp_extract(meter_id, '^ *[Mm][Tt][Rr][-\x{{2010}}-\x{{2015}}]?([0-9]+)', 1) AS digits,
               ltrim(digits, '0') AS number, 'MTR-' || repeat('0', greatest(5 - len(number), 0)) || number AS label
        FROM {sql.TIMESTAMPED_READINGS}
        WHERE digits <> '' AND event_time BETWEEN landed_at - INTERVAL 7 DAY AND landed_at + INTERVAL 5 MINUTE)
    SELECT reading_id, label AS meter_id, event_time,
           CASE WHEN voltage BETWEEN 100 AND 400 THEN voltage END AS voltage,
           CASE WHEN isfinite(current_amp) AND current_amp >= 0 THEN current_amp END AS current_amp,
           {sql.finite_or_null("active_pow")} AS active_pow, {sql.finite_or_null("reactive_pow")} AS reactive_pow,
           CASE WHEN frequency BETWEEN 45 AND 55 THEN frequency END AS frequency,
           CASE WHEN power_fact BETWEEN 0 AND 1 THEN power_fact END AS power_fact,
           CASE WHEN isfinite(total_energy_kwh) AND total_energy_kwh >= 0 THEN total_energy_kwh END AS total_energy_kwh,
           copies
    FROM (SELECT label, event_time, {", ".join(MEASURES)}, min(reading_id) AS reading_id, count(*) AS copies
          FROM usable GROUP BY ALL)"""


def gateway_clock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings with timestamps corrected for gateway clock resets, and return the affected readings."""
    published = publish_repaired_times(
        Tables(spark, data_dir).readings, new_work_folder(spark, "retimed")
    )
    return published.filter(F.col("confirmed").isNotNull()).select(
        "reading_id",
        "gateway_id",
        "meter_id",
        "ts",
        "restarted_at",
        "repaired_time",
        "confirmed",
    )


GATEWAY_CLOCK_REPAIR_SQL = f"""
    WITH affected AS (
        SELECT *, epoch_us(event_time) - epoch_us(TIMESTAMP '2000-01-01') AS uptime,
               epoch_us(landed_at) - uptime AS bound
        FROM {sql.TIMESTAMPED_READINGS} WHERE year(event_time) = 2000),
    bounds AS (SELECT DISTINCT gateway_id, bound, uptime FROM affected),
    restarts AS (
        SELECT gateway_id, one.bound AS restart
        FROM bounds one JOIN bounds other USING (gateway_id) WHERE abs(other.bound - one.bound) <= 10000000
        GROUP BY ALL HAVING min(other.bound) = one.bound AND count(DISTINCT other.uptime) >= 3),
    matched AS (
        SELECT *, (SELECT max(restart) FROM restarts
                   WHERE gateway_id = affected.gateway_id AND bound - restart BETWEEN 0 AND 86400000000) AS restart
        FROM affected)
    SELECT reading_id, gateway_id, meter_id, ts, make_timestamp(coalesce(restart, bound)) AS restarted_at,
           make_timestamp(coalesce(restart, bound) + uptime) AS repaired_time, restart IS NOT NULL AS confirmed
    FROM matched"""


def consumption_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the settlement ledger: each daily run's consumption per meter and day, with restatements for late data."""
    readings = Tables(spark, data_dir).readings
    ledger = Ledger(spark, new_work_folder(spark, "ledger"))
    ledger.settle(readings)
    ledger.settle(readings)
    return ledger.read()


CONSUMPTION_RESTATEMENTS_SQL = f"""
    WITH usable AS (FROM {sql.METERED_READINGS} WHERE isfinite(total_energy_kwh)),
    steps AS (
        SELECT meter_id, event_time::DATE AS usage_date, run_date,
               total_energy_kwh - lag(total_energy_kwh) OVER as_landed AS rise,
               event_time <= lag(event_time) OVER as_landed + INTERVAL 24 HOUR AS recent
        FROM usable JOIN (SELECT DISTINCT landed_at::DATE AS run_date FROM usable) ON landed_at::DATE <= run_date
        WINDOW as_landed AS (PARTITION BY run_date, meter_id ORDER BY event_time, reading_id)),
    totals AS (
        SELECT meter_id, usage_date, run_date,
               round(sum(CASE WHEN rise > 0 AND recent THEN rise ELSE 0 END), 6) AS used_kwh
        FROM steps GROUP BY ALL),
    entries AS (
        SELECT *, lag(used_kwh) OVER (PARTITION BY meter_id, usage_date ORDER BY run_date) AS previous
        FROM totals QUALIFY used_kwh IS DISTINCT FROM previous)
    SELECT meter_id, usage_date, run_date,
           (row_number() OVER (PARTITION BY meter_id, usage_date ORDER BY run_date))::INT AS revision,
           used_kwh, round(used_kwh - coalesce(previous, 0), 6) AS adjustment_kwh
    FROM entries"""
