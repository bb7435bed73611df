"""Plans for monitoring feed health: volume, latency, data quality and completeness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.analytics import availability, data_quality, delivery, fleet
from gridmetrics.plans import sql
from gridmetrics.plans.period import FIRST_DAY, LAST_DAY
from gridmetrics.sources.tables import Tables


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each candidate watermark delay would drop, to tune the main job."""
    return delivery.sweep_watermark_delays(Tables(spark, data_dir).readings)


WATERMARK_DELAY_SWEEP_SQL = f"""
    WITH rows AS (
        SELECT meter_id, {sql.time_bucket(5)} + INTERVAL 5 MINUTE AS window_end,
               max(event_time) OVER (
                   ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS horizon
        FROM {sql.TIMESTAMPED_READINGS})
    SELECT delay_minutes, count(window_end) AS readings, count(*) FILTER (lost) AS lost_readings,
           count(DISTINCT (meter_id, window_end)) FILTER (lost) AS damaged_windows
    FROM (SELECT *, window_end <= horizon - to_minutes(delay_minutes) AS lost
          FROM unnest([0, 1, 5, 15, 60, 360, 1440]) AS delays(delay_minutes) LEFT JOIN rows ON true)
    GROUP BY delay_minutes"""


def window_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where the streaming output has fewer readings than the raw table."""
    return delivery.audit_windows(Tables(spark, data_dir).readings)


WINDOW_TABLE_AUDIT_SQL = f"""
    SELECT meter_id, window_start, count(*) AS raw_readings,
           count(*) FILTER (published AND NOT late) AS published_readings,
           CASE WHEN NOT published THEN 'open' WHEN published_readings = 0 THEN 'missing' ELSE 'incomplete'
           END AS finding
    FROM (SELECT *, {sql.time_bucket(5)} AS window_start,
                 window_start + INTERVAL 10 MINUTE <= max(event_time) OVER () AS published
          FROM {sql.DELIVERED_READINGS})
    GROUP BY meter_id, window_start, published HAVING raw_readings <> published_readings"""


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file deliveries, which are double-counted in the averages."""
    return delivery.find_duplicate_files(Tables(spark, data_dir).readings)


RESENT_FILE_DETECTION_SQL = f"""
    SELECT file_id, first(file_id) OVER (PARTITION BY content ORDER BY landed, file_id) AS original_file_id,
           len(content) AS readings
    FROM (SELECT file_id, min(landed_at) AS landed, list_sort(list(({sql.FIELD_LIST}))) AS content
          FROM meter_readings GROUP BY file_id)
    QUALIFY file_id <> original_file_id"""


def gateway_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery lag per gateway and day, which also reveals fast clocks that close windows early."""
    return delivery.compute_gateway_lag(Tables(spark, data_dir).readings)


GATEWAY_DELIVERY_LAG_SQL = f"""
    SELECT gateway_id, landed_at::DATE AS landed_date, count(*) AS readings, min(delay) AS min_lag,
           {sql.nearest_rank_percentile("delay", 50)} AS median_lag, {sql.nearest_rank_percentile("delay", 99)} AS p99_lag, max(delay) AS max_lag,
           count(*) FILTER (delay > 300) AS late_readings, count(*) FILTER (delay < -300) AS early_readings
    FROM (SELECT *, (epoch_us(landed_at) - epoch_us(event_time)) / 1e6 AS delay FROM {sql.TIMESTAMPED_READINGS}) GROUP BY 1, 2"""


def reading_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily data quality scorecard per gateway."""
    tables = Tables(spark, data_dir)
    return data_quality.build_daily_scorecard(tables.readings, tables.sites)


READING_QUALITY_DAILY_SQL = f"""
    SELECT gateway_id, landed_at::DATE AS landed_date, count(*) AS readings,
           count(*) FILTER (meter_id IS NULL OR meter_id = '') AS no_meter,
           count(*) FILTER (meter_id <> '' AND meter_id NOT IN (SELECT meter_id FROM meter_sites)) AS unknown_meter,
           count(*) FILTER (event_time IS NULL) AS no_time,
           count(*) FILTER (len([x FOR x IN [voltage, current_amp, active_pow, reactive_pow, frequency, power_fact,
                                             total_energy_kwh] IF isfinite(x)]) < 7) AS missing_measure,
           count(*) FILTER ({sql.finite_or_null("voltage")} NOT BETWEEN 100 AND 400
                            OR {sql.finite_or_null("frequency")} NOT BETWEEN 45 AND 55
                            OR {sql.finite_or_null("power_fact")} NOT BETWEEN 0 AND 1
                            OR {sql.finite_or_null("current_amp")} < 0 OR {sql.finite_or_null("total_energy_kwh")} < 0) AS out_of_range
    FROM {sql.READINGS} GROUP BY 1, 2"""


def meter_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered meter labels and normalize malformed ones to their canonical meter ID."""
    tables = Tables(spark, data_dir)
    return data_quality.find_unregistered_labels(tables.readings, tables.sites)


METER_LABEL_REPAIR_SQL = r"""
    SELECT *, coalesce(repaired_id IN (SELECT meter_id FROM meter_sites), false) AS registered
    FROM (SELECT meter_id, count(*) AS readings,
                 printf('MTR-%05d', try_cast(regexp_extract(
                     meter_id, '^ *[Mm][Tt][Rr][-\x{2010}-\x{2015}]?([0-9]+)', 1) AS BIGINT)) AS repaired_id
          FROM meter_readings ANTI JOIN meter_sites USING (meter_id) WHERE meter_id IS NOT NULL GROUP BY meter_id)"""


def reporting_completeness(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute the daily share of half hours with readings per registered meter, including meters with none."""
    tables = Tables(spark, data_dir)
    return availability.compute_completeness(
        tables.readings, tables.sites, first_day, last_day
    )


REPORTING_COMPLETENESS_SQL = f"""
    WITH slots AS (
        SELECT meter_id, slot::DATE AS report_date, heard,
               count(heard) OVER (PARTITION BY meter_id, slot::DATE ORDER BY slot) AS heard_so_far
        FROM (SELECT meter_id, unnest(range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 30 MINUTE)) AS slot
              FROM meter_sites)
        LEFT JOIN (SELECT DISTINCT meter_id, {sql.time_bucket(30)} AS slot, true AS heard FROM {sql.METERED_READINGS})
        USING (meter_id, slot))
    SELECT meter_id, report_date, max(heard_so_far)::INT AS covered, covered / 48 AS completeness,
           max(gap)::INT AS longest_gap
    FROM (SELECT meter_id, report_date, heard_so_far, count(*) - count(heard) AS gap FROM slots GROUP BY ALL)
    GROUP BY 1, 2"""


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct meters that reported per hour, per day and overall."""
    return fleet.estimate_active_meters(Tables(spark, data_dir).readings)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of the fleet's hourly distribution of voltage, current, power, frequency and power factor."""
    return fleet.estimate_measure_quantiles(Tables(spark, data_dir).readings)


def approx_chatty_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume meters that account for at least 1% of a day's readings."""
    return fleet.find_high_volume_meters(Tables(spark, data_dir).readings)


APPROX_CHATTY_METERS_SQL = """
    SELECT landed_at::DATE AS landed_date, meter_id, count(*) AS est_readings,
           sum(count(*)) OVER (PARTITION BY landed_at::DATE)::BIGINT AS day_readings
    FROM meter_readings WHERE meter_id IS NOT NULL GROUP BY 1, 2 QUALIFY est_readings * 100 >= day_readings"""
