"""Energy consumption and cost, derived from cumulative meter registers that may reset or decrease."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import (
    latest_value,
    build_meter_series,
    filter_valid_readings,
)
from gridmetrics.analytics.windows import compute_power_hold_durations
from gridmetrics.functions.electrical import WATT_SECONDS_PER_KWH
from gridmetrics.functions.times import (
    DAY,
    HALF_HOUR,
    HOUR,
    LOCAL_OFFSET,
    bucket_start,
    to_local_time,
    to_micros,
    micros_between,
)
from gridmetrics.operators.joins import lookup_join
from gridmetrics.session import materialize

_REGISTER_COLUMN = "total_energy_kwh"


def compute_register_deltas(readings: DataFrame, *measures: str) -> DataFrame:
    """Compute deltas between each meter's consecutive register readings, using rows with finite ``measures``.

    Adds the ``previous_`` columns, ``rise_kwh``, ``elapsed_micros`` and ``used_kwh``. Usage equals the delta, but
    is 0 for a first row, a decrease, or a gap of more than a day, whose usage cannot be attributed to a time.
    """
    columns = [_REGISTER_COLUMN, *measures]
    delta_kwh = F.col(_REGISTER_COLUMN) - F.col(f"previous_{_REGISTER_COLUMN}")
    elapsed_micros = micros_between("previous_event_time", "event_time")
    return (
        build_meter_series(filter_valid_readings(readings, *columns), *columns)
        .with_previous("event_time", *columns)
        .withColumns(
            {
                "rise_kwh": delta_kwh,
                "elapsed_micros": elapsed_micros,
                "used_kwh": F.when(
                    (delta_kwh > 0) & (elapsed_micros <= to_micros(DAY)), delta_kwh
                ).otherwise(0.0),
            }
        )
    )


def counter_regressions(readings: DataFrame) -> DataFrame:
    """Return every register decrease, classified as 'reset' if it dropped by more than half, else 'step_back'."""
    previous_kwh = F.col(f"previous_{_REGISTER_COLUMN}")
    return (
        compute_register_deltas(readings)
        .filter(F.col("rise_kwh") < 0)
        .select(
            "reading_id",
            "meter_id",
            "event_time",
            previous_kwh.alias("previous_kwh"),
            _REGISTER_COLUMN,
            F.when(F.col(_REGISTER_COLUMN) < previous_kwh / 2, "reset")
            .otherwise("step_back")
            .alias("kind"),
        )
    )


def daily_consumption(readings: DataFrame) -> DataFrame:
    """Return consumption per meter and UTC day. Each delta is attributed entirely to the day of its later reading."""
    return (
        compute_register_deltas(readings)
        .groupBy("meter_id", F.to_date("event_time").alias("usage_date"))
        .agg(
            F.sum("used_kwh").alias("used_kwh"),
            F.count("*").alias("readings"),
            F.count_if(F.col("rise_kwh") < 0).alias("falls"),
        )
    )


def top_consumers(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` meters by consumption, with their share of that day's fleet total."""
    daily_usage = daily_consumption(readings).select(
        "usage_date", "meter_id", F.round("used_kwh", 6).alias("used_kwh")
    )
    consumers = materialize(daily_usage.filter(F.col("used_kwh") > 0))
    fleet_totals = consumers.groupBy("usage_date").agg(
        F.sum("used_kwh").alias("fleet_kwh")
    )
    # Spark applies the rank limit before the shuffle, so a day's task receives only each partition's top rows.
    rank_window = Window.partitionBy("usage_date").orderBy(
        F.desc("used_kwh"), "meter_id"
    )
    return (
        consumers.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(fleet_totals, "usage_date")
        .select(
            "usage_date",
            "place",
            "meter_id",
            "used_kwh",
            (F.col("used_kwh") / F.col("fleet_kwh")).alias("fleet_share"),
        )
    )


def reconcile_with_power(readings: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Compare each meter's register increase with its integrated power. A ratio below 1 means under-registration."""
    watt_seconds = F.greatest("previous_active_pow", F.lit(0.0)) * (
        F.col("elapsed_micros") / 1e6
    )
    return (
        compute_register_deltas(readings, "active_pow")
        .filter(
            (F.col("rise_kwh") >= 0) & (F.col("elapsed_micros") <= to_micros(max_gap))
        )
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("rise_kwh").alias("counter_kwh"),
            (F.sum(watt_seconds) / WATT_SECONDS_PER_KWH).alias("power_kwh"),
        )
        .withColumn("ratio", F.try_divide("counter_kwh", "power_kwh"))
    )


def compute_daily_import_export(readings: DataFrame) -> DataFrame:
    """Return imported and exported energy per meter and UTC day. Registers record only imports."""
    hold_micros = F.col("held_micros")
    power = F.col("active_pow")

    def integrate_kwh(watts: Column) -> Column:
        return (
            F.sum(F.greatest(watts, F.lit(0.0)) * hold_micros)
            / 1e6
            / WATT_SECONDS_PER_KWH
        )

    return (
        compute_power_hold_durations(readings, DAY)
        .groupBy("meter_id", F.to_date("period_start").alias("usage_date"))
        .agg(
            integrate_kwh(power).alias("imported_kwh"),
            integrate_kwh(-power).alias("exported_kwh"),
            (F.sum(hold_micros) / to_micros(DAY)).alias("covered_share"),
        )
    )


def compute_interval_energy(
    readings: DataFrame, width: timedelta = HALF_HOUR, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Return energy per settlement interval with both boundary values known; null if the register decreased."""
    meter_window = Window.partitionBy("meter_id").orderBy("boundary")
    delta_kwh = F.col("end_kwh") - F.col("kwh")
    return (
        _interpolate_boundary_registers(readings, width, max_gap)
        .withColumns(
            {
                "end": F.lead("boundary").over(meter_window),
                "end_kwh": F.lead("kwh").over(meter_window),
            }
        )
        .filter(F.col("end") - F.col("boundary") == to_micros(width))
        .select(
            "meter_id",
            F.timestamp_micros("boundary").alias("interval_start"),
            F.col("kwh").alias("start_kwh"),
            "end_kwh",
            F.when(delta_kwh >= 0, delta_kwh).alias("used_kwh"),
        )
    )


def _interpolate_boundary_registers(
    readings: DataFrame, width: timedelta, max_gap: timedelta
) -> DataFrame:
    """Return the measured or linearly interpolated register ``kwh`` at each ``boundary`` (epoch microseconds).

    Only an interval's first and last timestamps can be nearest to a boundary, so the other rows are
    aggregated away before the shuffle.
    """
    point = F.struct(
        F.unix_micros("event_time").alias("at"), F.col(_REGISTER_COLUMN).alias("kwh")
    )
    interval_endpoints = (
        filter_valid_readings(readings, _REGISTER_COLUMN)
        .groupBy(
            "meter_id", F.unix_micros(bucket_start("event_time", width)).alias("start")
        )
        .agg(
            F.max_by(point, F.struct(-F.unix_micros("event_time"), "reading_id")).alias(
                "after"
            ),
            latest_value(point).alias("last"),
        )
    )
    meter_window = Window.partitionBy("meter_id").orderBy("start")
    before = F.col("before")
    after = F.col("after")
    boundary = F.col("boundary")
    gap_micros = after["at"] - before["at"]
    delta_kwh = after["kwh"] - before["kwh"]
    can_interpolate = (gap_micros <= to_micros(max_gap)) & (delta_kwh >= 0)
    first_boundary = F.when(
        can_interpolate, F.col("previous_start") + to_micros(width)
    ).otherwise(F.col("start"))
    interpolated_kwh = before["kwh"] + delta_kwh * (
        (boundary - before["at"]) / gap_micros
    )
    return (
        interval_endpoints.withColumns(
            {
                "before": F.lag("last").over(meter_window),
                "previous_start": F.lag("start").over(meter_window),
            }
        )
        .filter(can_interpolate | (after["at"] == F.col("start")))
        .withColumn(
            "boundary",
            F.explode(F.sequence(first_boundary, "start", F.lit(to_micros(width)))),
        )
        .select(
            "meter_id",
            "boundary",
            F.when(boundary == after["at"], after["kwh"])
            .otherwise(interpolated_kwh)
            .alias("kwh"),
        )
    )


def time_of_use_bill(
    readings: DataFrame,
    sites: DataFrame,
    rates: DataFrame,
    utc_offset: timedelta = LOCAL_OFFSET,
) -> DataFrame:
    """Return usage and cost per meter and local month. Usage with no matching rate is reported as ``unpriced_kwh``."""
    local_time = to_local_time("event_time", utc_offset)
    hourly_usage = (
        compute_register_deltas(readings)
        .groupBy(
            "meter_id",
            F.to_date(local_time).alias("date"),
            F.hour(local_time).alias("hour"),
        )
        .agg(F.sum("used_kwh").alias("kwh"))
        .join(sites.select("meter_id", "tariff_code"), "meter_id", "left")
    )
    eligible_rates = F.filter(
        "prices", lambda rate: rate["valid_from"] <= F.col("date")
    )
    kwh, price = F.col("kwh"), F.col("price")
    return (
        lookup_join(
            hourly_usage,
            _build_price_history(rates),
            ["tariff_code", "hour"],
            "left",
            spread_by="meter_id",
        )
        .withColumn("price", F.array_max(eligible_rates)["price_per_kwh"])
        .groupBy("meter_id", F.trunc("date", "month").alias("bill_month"))
        .agg(
            F.sum(kwh).alias("used_kwh"),
            F.sum(F.when(price.isNull(), kwh).otherwise(0.0)).alias("unpriced_kwh"),
            F.sum(F.coalesce(kwh * price, F.lit(0.0))).alias("cost"),
        )
    )


def _build_price_history(rates: DataFrame) -> DataFrame:
    """Collect historical ``prices`` per tariff and local hour. Entries compare by ``valid_from``, then ``rate_id``."""
    hour = F.col("hour")
    return (
        rates.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .filter((hour >= F.col("from_hour")) & (hour < F.col("to_hour")))
        .groupBy("tariff_code", "hour")
        .agg(
            F.collect_list(F.struct("valid_from", "rate_id", "price_per_kwh")).alias(
                "prices"
            )
        )
    )
