"""Device feed plans that convert raw samples into normalized readings."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.analytics import samples
from gridmetrics.maintenance.feed import counter_table, export_samples
from gridmetrics.plans import sql
from gridmetrics.schemas import LONG_NAMES, to_long_names
from gridmetrics.session import new_work_folder
from gridmetrics.sources.landing import ROWS_PER_FILE, read_landing
from gridmetrics.sources.tables import Tables

_DERIVED = f"""(
    SELECT *, volts * amps * {sql.finite_or_null("load_factor")} AS active_power,
           active_power * {sql.finite_or_null("reactive_ratio")} AS reactive_power,
           active_power / nullif(volts * amps + 1e-6, 0) AS ratio,
           CASE WHEN ratio < 0 THEN 0 WHEN ratio > 1 THEN 1 ELSE ratio END AS power_factor
    FROM (SELECT *, {sql.finite_or_null("voltage")} AS volts,
                 CASE WHEN isfinite(current_amp) THEN greatest(current_amp, 0) END AS amps
          FROM device_samples))"""

_NORMALIZED = f"""(
    SELECT sample_id, epoch_seconds, printf('MTR-%05d', meter_no) AS meter_id,
           replace(strftime(make_timestamp(round({sql.finite_or_null("epoch_seconds")} * 1e6)::BIGINT),
                            '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS "timestamp",
           round(volts, 3) AS voltage, round(amps, 3) AS "current", round(active_power, 3) AS active_power,
           round(reactive_power, 3) AS reactive_power, round({sql.finite_or_null("frequency")}, 3) AS frequency,
           round(power_factor, 3) AS power_factor
    FROM {_DERIVED})"""


def derive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded active power, reactive power and power factor of each sample."""
    derived = samples.derive_power(Tables(spark, data_dir).samples)
    return derived.select(
        "sample_id", "active_pow", "reactive_pow", "power_fact"
    ).withColumnsRenamed(LONG_NAMES)


DERIVE_POWER_SQL = (
    f"SELECT sample_id, active_power, reactive_power, power_factor FROM {_DERIVED}"
)


def normalize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sample's meter ID, timestamp string and numeric precision to the reading format."""
    normalized = samples.normalize(Tables(spark, data_dir).samples)
    projected = normalized.select(
        "sample_id", "meter_id", "ts", "voltage", "current_amp", "frequency"
    )
    return projected.withColumnsRenamed(LONG_NAMES)


NORMALIZE_SAMPLES_SQL = f'SELECT sample_id, meter_id, "timestamp", voltage, "current", frequency FROM {_NORMALIZED}'


def samples_to_landing_files(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Export samples as CSV readings with cumulative energy counters, save the counters, and read the files back."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_folder(spark, "feed")
    closing_counters = counter_table(spark, f"{work_dir}/counters")
    export_samples(
        tables.samples,
        tables.counters,
        f"{work_dir}/landing",
        closing_counters,
        rows_per_file,
    )
    return to_long_names(read_landing(spark, f"{work_dir}/landing"))


SAMPLES_TO_LANDING_FILES_SQL = f"""
    WITH summed AS (
        SELECT readings.*, row_number() OVER feed AS place,
               coalesce(round({sql.finite_or_null("total_energy_kwh")} * 1e6), 0)
               + sum(coalesce(floor((round(active_power * 1000) + 1800) / 3600), 0)) OVER feed AS unfloored
        FROM {_NORMALIZED} AS readings LEFT JOIN energy_counters USING (meter_id)
        WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL
        WINDOW feed AS (PARTITION BY meter_id ORDER BY epoch_seconds, sample_id ROWS UNBOUNDED PRECEDING))
    SELECT * EXCLUDE (sample_id, epoch_seconds, place, unfloored),
           (unfloored - least(0, min(unfloored) OVER (PARTITION BY meter_id ORDER BY place))) / 1e6 AS total_energy_kwh
    FROM summed"""
