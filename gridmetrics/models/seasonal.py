"""A daily seasonal model per meter, used for forecasting and for imputing missing hours.

The expected power for an hour is a weighted mean of the meter's observed hours. The same hour of day
has full weight and adjacent hours have half weight, which smooths out noise; weights are halved again
when the day type (weekday or weekend) differs. The model is two sums per meter and hour, so it trains in
one aggregation and needs no broadcast.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import compute_hourly_power, filter_by_event_date
from gridmetrics.functions.times import (
    DAY,
    HOUR,
    LOCAL_OFFSET,
    is_weekend,
    to_local_time,
    to_micros,
    micros_between,
    start_of_day,
)
from gridmetrics.session import materialize

_HOUR_WEIGHTS = {-1: 0.5, 0: 1.0, 1: 0.5}
_OTHER_DAY_WEIGHT = 0.5


def forecast_day(
    readings: DataFrame,
    day: date,
    min_hours: int = 24,
    half_life: timedelta = timedelta(days=14),
    local_offset: timedelta = LOCAL_OFFSET,
) -> DataFrame:
    """Forecast each hour of a UTC ``day`` using only earlier data, and include a flat baseline and the actuals."""
    hourly = materialize(
        compute_hourly_power(
            filter_by_event_date(readings, lambda event_date: event_date <= day)
        )
    )
    history = hourly.filter(F.col("hour_start") < start_of_day(day))
    targets = (
        history.groupBy("meter_id")
        .agg(F.count("*").alias("hours"), F.avg("power").alias("baseline_power"))
        .filter(F.col("hours") >= min_hours)
        .withColumn("hour_start", _explode_hours(day, day))
        .join(
            hourly.filter(F.col("hour_start") >= start_of_day(day)),
            ["meter_id", "hour_start"],
            "left",
        )
    )
    recency_weight = F.pow(
        0.5,
        micros_between("hour_start", F.lit(start_of_day(day))) / to_micros(half_life),
    )
    return _with_expected_power(targets, history, recency_weight, local_offset).select(
        "meter_id",
        "hour_start",
        F.coalesce("expected_power", "baseline_power").alias("forecast_power"),
        "baseline_power",
        F.col("power").alias("actual_power"),
    )


def impute_hourly_load(
    readings: DataFrame,
    first_day: date,
    last_day: date,
    holdout_mask: Column | None = None,
    min_hours: int = 48,
    local_offset: timedelta = LOCAL_OFFSET,
) -> DataFrame:
    """Return every hour of a period with gaps imputed, for meters with at least ``min_hours`` measured hours.

    ``holdout_mask`` selects hours, by ``meter_id`` and ``hour_start``, to impute as if they were missing.
    Their measurements are returned but excluded from training, so they can be used to evaluate the imputation.
    """
    holdout_mask = F.lit(False) if holdout_mask is None else holdout_mask
    hourly = materialize(
        compute_hourly_power(
            filter_by_event_date(
                readings, lambda event_date: event_date.between(first_day, last_day)
            )
        )
    )
    observed_power = F.when(~holdout_mask, F.col("power"))
    targets = (
        hourly.groupBy("meter_id")
        .agg(F.count("*").alias("hours"), F.avg(observed_power).alias("mean_power"))
        .filter(F.col("hours") >= min_hours)
        .withColumn("hour_start", _explode_hours(first_day, last_day))
        .join(hourly, ["meter_id", "hour_start"], "left")
    )
    return _with_expected_power(
        targets, hourly.filter(~holdout_mask), F.lit(1.0), local_offset
    ).select(
        "meter_id",
        "hour_start",
        holdout_mask.alias("hidden"),
        F.col("power").alias("measured_power"),
        F.coalesce(observed_power, "expected_power", "mean_power", F.lit(0.0)).alias(
            "filled_power"
        ),
    )


def _explode_hours(first_day: date, last_day: date) -> Column:
    return F.explode(
        F.sequence(
            F.lit(start_of_day(first_day)),
            F.lit(start_of_day(last_day + DAY) - HOUR),
            F.lit(HOUR),
        )
    )


def _with_expected_power(
    targets: DataFrame, history: DataFrame, weight: Column, local_offset: timedelta
) -> DataFrame:
    """Add ``expected_power`` to each target hour; null if there is no history for that or an adjacent hour of day."""
    weekend = is_weekend(to_local_time("hour_start", local_offset))
    contributions = [
        F.struct(
            F.pmod(F.hour("hour_start") + hour_offset, F.lit(24)).alias("hour"),
            F.lit(target_weekend).alias("weekend"),
            F.when(weekend == target_weekend, hour_weight)
            .otherwise(hour_weight * _OTHER_DAY_WEIGHT)
            .alias("share"),
        )
        for hour_offset, hour_weight in _HOUR_WEIGHTS.items()
        for target_weekend in (False, True)
    ]
    combined_weight = weight * F.col("share")
    # Repartition by meter first so that each hour's six contributions are exploded and aggregated without another shuffle.
    model = (
        history.repartition("meter_id")
        .select("meter_id", "hour_start", "power", F.inline(F.array(*contributions)))
        .groupBy("meter_id", "hour", "weekend")
        .agg(
            F.try_divide(
                F.sum(combined_weight * F.col("power")), F.sum(combined_weight)
            ).alias("expected_power")
        )
    )
    keyed_targets = targets.withColumns(
        {"hour": F.hour("hour_start"), "weekend": weekend}
    )
    return keyed_targets.join(model, ["meter_id", "hour", "weekend"], "left")
