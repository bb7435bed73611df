"""Power quality metrics: voltage, frequency, power factor and supply impedance."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import (
    compute_interval_means,
    build_meter_series,
    filter_valid_readings,
    filter_valid_event_time,
)
from gridmetrics.functions.electrical import (
    OVER_FREQUENCY,
    SAG_VOLTAGE,
    SWELL_VOLTAGE,
    UNDER_FREQUENCY,
    is_plausible,
)
from gridmetrics.functions.numeric import finite_or_null
from gridmetrics.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    to_micros,
    micros_between,
    shift_timestamp,
)
from gridmetrics.operators.ranks import nearest_rank_percentile, rank_distinct_values
from gridmetrics.operators.series import OrderedSeries
from gridmetrics.session import materialize

# Tolerance in volts for limit checks, so floating-point summation order cannot change the result.
_MEAN_TOLERANCE = 1e-9


def voltage_excursions(readings: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Group consecutive sag or swell readings into excursions.

    Implausible readings are ignored and do not end an excursion.
    """
    voltage, kind = F.col("voltage"), F.col("kind")
    direction = (
        F.when(voltage < SAG_VOLTAGE, -1).when(voltage > SWELL_VOLTAGE, 1).otherwise(0)
    )
    direction_changed = F.col("side") != F.col("previous_side")
    gap_exceeded = micros_between("previous_event_time", "event_time") > to_micros(
        max_gap
    )
    excursions = build_meter_series(
        filter_valid_readings(readings.filter(is_plausible("voltage"))),
        voltage,
        direction.alias("side"),
    ).runs(
        compare=["side", "event_time"],
        breaks=direction_changed | gap_exceeded,
        least={"started_at": "event_time", "lowest": voltage, "side": "side"},
        greatest={"ended_at": "event_time", "highest": voltage},
        keep=F.col("side") != 0,
    )
    return excursions.withColumn(
        "kind", F.when(F.col("side") < 0, "sag").otherwise("swell")
    ).select(
        F.col("run_id").alias("first_reading_id"),
        "meter_id",
        kind,
        "started_at",
        "ended_at",
        F.col("rows").alias("readings"),
        F.when(kind == "sag", F.col("lowest"))
        .otherwise(F.col("highest"))
        .alias("worst_voltage"),
    )


def voltage_compliance(
    readings: DataFrame, width: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Check whether each meter's mean voltage is within limits in at least 95% of ``width`` intervals."""
    interval_means = compute_interval_means(
        filter_valid_readings(readings.filter(is_plausible("voltage"))),
        width,
        {"mean": "voltage"},
    )
    meter_window = Window.partitionBy("meter_id")
    violation_count = F.col("low_intervals") + F.col("high_intervals")
    return (
        interval_means.withColumns(
            {
                "rank": F.row_number().over(meter_window.orderBy("mean")).cast("long"),
                "group_size": F.count("*").over(meter_window),
            }
        )
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("intervals"),
            F.count_if(F.col("mean") < SAG_VOLTAGE - _MEAN_TOLERANCE).alias(
                "low_intervals"
            ),
            F.count_if(F.col("mean") > SWELL_VOLTAGE + _MEAN_TOLERANCE).alias(
                "high_intervals"
            ),
            nearest_rank_percentile("mean", 5).alias("p05"),
            nearest_rank_percentile("mean", 95).alias("p95"),
        )
        .withColumn("compliant", violation_count * 20 <= F.col("intervals"))
    )


def weighted_power_factor(
    readings: DataFrame, min_power_factor: float = 0.85
) -> DataFrame:
    """Compute each meter's daily load-weighted and unweighted mean power factor, for imported power only."""
    is_importing = (
        is_plausible("voltage")
        & (finite_or_null("current_amp") > 0)
        & (finite_or_null("active_pow") >= 0)
    )
    weighted_factor = F.sum("active_pow") / F.sum(
        F.col("voltage") * F.col("current_amp")
    )
    return (
        filter_valid_readings(readings.filter(is_importing))
        .groupBy("meter_id", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("readings"),
            F.least(weighted_factor, F.lit(1.0)).alias("weighted_factor"),
            F.avg(finite_or_null("power_fact")).alias("mean_factor"),
        )
        .withColumn("poor", F.col("weighted_factor") < min_power_factor)
    )


def frequency_events(readings: DataFrame) -> DataFrame:
    """Detect runs of consecutive minutes of under- or over-frequency, based on the fleet-wide median."""
    valid_readings = filter_valid_event_time(
        readings.filter(is_plausible("frequency"))
    ).withColumn("minute", bucket_start("event_time", MINUTE))
    median, kind = F.col("median"), F.col("kind")
    abnormal_minutes = materialize(
        rank_distinct_values(valid_readings, ["minute"], "frequency")
        .groupBy("minute")
        .agg(
            F.sum("occurrences").alias("readings"),
            nearest_rank_percentile("frequency", 50).alias("median"),
        )
        .withColumn(
            "kind",
            F.when(median < UNDER_FREQUENCY, "under").when(
                median > OVER_FREQUENCY, "over"
            ),
        )
        .filter(kind.isNotNull())
    )
    events = OrderedSeries(abnormal_minutes, ["kind"], ["minute"]).runs(
        compare=["minute"],
        breaks=F.col("minute") > shift_timestamp("previous_minute", MINUTE),
        least={"lowest": median},
        greatest={"highest": median, "ended_at": shift_timestamp("minute", MINUTE)},
        sums=["readings"],
        keep=F.lit(True),
    )
    worst_frequency = (
        F.when(kind == "under", F.col("lowest"))
        .otherwise(F.col("highest"))
        .alias("worst_frequency")
    )
    return events.select(
        F.col("run_id").alias("started_at"),
        "ended_at",
        kind,
        "readings",
        worst_frequency,
    )


def estimate_supply_impedance(
    readings: DataFrame, min_readings: int = 30, min_current_span: float = 0.1
) -> DataFrame:
    """Fit ``voltage = idle_voltage - ohms * current`` for each meter by least squares.

    Sags, swells and power export are excluded because the meter's own load does not explain them.
    """
    is_valid = (
        F.col("meter_id").isNotNull()
        & F.col("voltage").between(SAG_VOLTAGE, SWELL_VOLTAGE)
        & (finite_or_null("current_amp") >= 0)
        & (finite_or_null("active_pow") >= 0)
    )
    slope = F.try_divide("covariance", "current_variance")
    return (
        readings.filter(is_valid)
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("readings"),
            (F.max("current_amp") - F.min("current_amp")).alias("current_span"),
            F.avg("current_amp").alias("mean_current"),
            F.avg("voltage").alias("mean_voltage"),
            F.var_pop("current_amp").alias("current_variance"),
            F.when(F.max("voltage") > F.min("voltage"), F.var_pop("voltage")).alias(
                "voltage_variance"
            ),
            F.covar_pop("voltage", "current_amp").alias("covariance"),
        )
        .filter(
            (F.col("readings") >= min_readings)
            & (F.col("current_span") >= min_current_span)
        )
        .select(
            "meter_id",
            "readings",
            (F.col("mean_voltage") - slope * F.col("mean_current")).alias(
                "idle_voltage"
            ),
            (-slope).alias("ohms"),
            F.try_divide(slope * F.col("covariance"), "voltage_variance").alias(
                "r_squared"
            ),
        )
    )
