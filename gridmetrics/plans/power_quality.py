"""Power quality and anomaly detection plans."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.analytics import anomalies, power_quality
from gridmetrics.plans import sql
from gridmetrics.sources.tables import Tables

_PLAUSIBLE = f"(FROM {sql.METERED_READINGS} WHERE voltage BETWEEN 100 AND 400)"


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readings that deviate more than 10% from 230 V into sag and swell episodes."""
    return power_quality.voltage_excursions(Tables(spark, data_dir).readings)


VOLTAGE_EXCURSIONS_SQL = f"""
    WITH rows AS (
        SELECT *, kind <> lag(kind) OVER earlier
                  OR event_time > lag(event_time) OVER earlier + INTERVAL 1 HOUR AS starts
        FROM (SELECT *, CASE WHEN voltage < 207 THEN 'sag' WHEN voltage > 253 THEN 'swell' ELSE 'normal' END AS kind
              FROM {_PLAUSIBLE})
        WINDOW earlier AS {sql.METER_WINDOW_SPEC})
    SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, meter_id, kind,
           min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings,
           CASE kind WHEN 'sag' THEN min(voltage) ELSE max(voltage) END AS worst_voltage
    FROM (SELECT *, count(*) FILTER (starts) OVER {sql.METER_WINDOW_SPEC} AS episode FROM rows)
    WHERE kind <> 'normal' GROUP BY meter_id, kind, episode"""


def voltage_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether at least 95% of each meter's ten-minute mean voltages are within limits."""
    return power_quality.voltage_compliance(Tables(spark, data_dir).readings)


VOLTAGE_COMPLIANCE_SQL = f"""
    SELECT meter_id, count(*) AS intervals, count(*) FILTER (volts < 207 - 1e-9) AS low_intervals,
           count(*) FILTER (volts > 253 + 1e-9) AS high_intervals,
           {sql.nearest_rank_percentile("volts", 5)} AS p05, {sql.nearest_rank_percentile("volts", 95)} AS p95,
           20 * (low_intervals + high_intervals) <= intervals AS compliant
    FROM (SELECT meter_id, {sql.time_bucket(10)}, avg(voltage) AS volts FROM {_PLAUSIBLE} GROUP BY ALL)
    GROUP BY meter_id"""


def weighted_power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load-weighted power factor per meter and day, along with the dashboard's unweighted mean."""
    return power_quality.weighted_power_factor(Tables(spark, data_dir).readings)


WEIGHTED_POWER_FACTOR_SQL = f"""
    SELECT meter_id, event_time::DATE AS event_date, count(*) AS readings,
           least(sum(active_pow) / sum(voltage * current_amp), 1) AS weighted_factor,
           avg({sql.finite_or_null("power_fact")}) AS mean_factor, weighted_factor < 0.85 AS poor
    FROM {_PLAUSIBLE} WHERE isfinite(current_amp) AND current_amp > 0 AND isfinite(active_pow) AND active_pow >= 0
    GROUP BY 1, 2"""


def frequency_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect grid-wide under- and over-frequency events from the per-minute median across all meters."""
    return power_quality.frequency_events(Tables(spark, data_dir).readings)


FREQUENCY_EVENTS_SQL = f"""
    WITH minutes AS (
        SELECT {sql.time_bucket(1)} AS start, count(*) AS readings, {sql.nearest_rank_percentile("frequency", 50)} AS hertz,
               CASE WHEN hertz < 49.8 THEN 'under' WHEN hertz > 50.2 THEN 'over' END AS kind
        FROM {sql.TIMESTAMPED_READINGS} WHERE frequency BETWEEN 45 AND 55 GROUP BY 1)
    SELECT min(start) AS started_at, max(start) + INTERVAL 1 MINUTE AS ended_at, kind,
           sum(readings)::BIGINT AS readings,
           CASE kind WHEN 'under' THEN min(hertz) ELSE max(hertz) END AS worst_frequency
    FROM (SELECT *, start - to_minutes(row_number() OVER (PARTITION BY kind ORDER BY start)) AS island
          FROM minutes WHERE kind IS NOT NULL)
    GROUP BY kind, island"""


def supply_impedance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's supply impedance (voltage drop per ampere) to find weak or loose connections."""
    return power_quality.estimate_supply_impedance(Tables(spark, data_dir).readings)


SUPPLY_IMPEDANCE_FIT_SQL = """
    SELECT meter_id, count(*) AS readings, regr_intercept(voltage, current_amp) AS idle_voltage,
           -regr_slope(voltage, current_amp) AS ohms,
           CASE WHEN max(voltage) > min(voltage) THEN regr_r2(voltage, current_amp) END AS r_squared
    FROM meter_readings
    WHERE meter_id IS NOT NULL AND voltage BETWEEN 207 AND 253
      AND isfinite(current_amp) AND current_amp >= 0 AND isfinite(active_pow) AND active_pow >= 0
    GROUP BY meter_id HAVING readings >= 30 AND max(current_amp) - min(current_amp) >= 0.1"""


def rolling_power_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings whose power is more than four standard deviations from the meter's trailing six-hour mean."""
    return anomalies.rolling_power_anomalies(Tables(spark, data_dir).readings)


ROLLING_POWER_ANOMALIES_SQL = f"""
    SELECT reading_id, meter_id, event_time, active_pow, avg(active_pow) OVER history AS baseline,
           stddev_samp(active_pow) OVER history AS spread, (active_pow - baseline) / spread AS score
    FROM {sql.POWER_READINGS}
    WINDOW history AS (PARTITION BY meter_id ORDER BY event_time
                       RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY count(*) OVER history >= 10 AND spread >= 1 AND abs(score) > 4"""


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen sensors: an hour or more in which a meter repeats the same voltage, current and power."""
    return anomalies.detect_stuck_readings(Tables(spark, data_dir).readings)


STUCK_METER_RUNS_SQL = f"""
    WITH rows AS (
        SELECT *, [voltage, current_amp, active_pow] AS state, state <> lag(state) OVER {sql.METER_WINDOW_SPEC} AS starts
        FROM {sql.POWER_READINGS} WHERE isfinite(voltage) AND isfinite(current_amp))
    SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, meter_id,
           min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings, voltage, active_pow
    FROM (SELECT *, count(*) FILTER (starts) OVER {sql.METER_WINDOW_SPEC} AS run FROM rows)
    GROUP BY meter_id, run, voltage, active_pow HAVING readings >= 6 AND ended_at >= started_at + INTERVAL 1 HOUR"""


def reading_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that do not fit their meter's usual mix of voltage, current and power factor."""
    return anomalies.detect_multivariate_outliers(Tables(spark, data_dir).readings)


# Squared Mahalanobis distance as a sum of squared standardized residuals, regressing each measure on the previous ones.
READING_OUTLIER_SCORES_SQL = """
    WITH standard AS (
        SELECT reading_id, meter_id,
               (voltage - avg(voltage) OVER meter) / stddev(voltage) OVER meter AS v,
               (current_amp - avg(current_amp) OVER meter) / stddev(current_amp) OVER meter AS i,
               (power_fact - avg(power_fact) OVER meter) / stddev(power_fact) OVER meter AS f,
               corr(voltage, current_amp) OVER meter AS vi, corr(voltage, power_fact) OVER meter AS vf,
               corr(current_amp, power_fact) OVER meter - vi * vf AS shared,
               1 - vi * vi AS i_rest, 1 - vf * vf - shared * shared / i_rest AS f_rest
        FROM meter_readings
        WHERE meter_id IS NOT NULL AND voltage BETWEEN 100 AND 400 AND power_fact BETWEEN 0 AND 1
          AND isfinite(current_amp) AND current_amp >= 0
        WINDOW meter AS (PARTITION BY meter_id)
        QUALIFY count(*) OVER meter >= 100 AND i_rest >= 1e-6 AND i_rest * f_rest >= 1e-6
            AND least(stddev(voltage) OVER meter, stddev(current_amp) OVER meter,
                      stddev(power_fact) OVER meter) >= 1e-6)
    SELECT reading_id, meter_id,
           v * v + pow(i - vi * v, 2) / i_rest + pow(f - vf * v - shared / i_rest * (i - vi * v), 2) / f_rest AS score
    FROM standard WHERE score > 16.27"""
