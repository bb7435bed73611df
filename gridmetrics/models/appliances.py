"""Disaggregate each meter's energy by appliance using load signatures (Hart, 1992).

A load appears as a block: a rising edge in demand, a plateau, and a falling edge of similar size. Blocks are classified
by magnitude, duration, recurrence and reactive power step, never by time of day. Heating elements draw almost no
reactive power, compressors draw a lot in short recurring bursts, and vehicle chargers are large, steady, long loads.
Base load is reported as always on and the remainder as other. The components sum to the imported energy.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import compute_interval_means, filter_valid_readings
from gridmetrics.functions.numeric import finite_or_null
from gridmetrics.functions.times import (
    HALF_HOUR,
    HOUR,
    LOCAL_OFFSET,
    to_local_time,
    to_micros,
    micros_between,
)

_SWITCHED_APPLIANCES = ("vehicle_charging", "heating", "cooling")


@dataclass(frozen=True)
class ApplianceSignatures:
    """Thresholds for classifying appliances. A reactive share is a block's step in kvar divided by its step in kW."""

    always_on_quantile: float = 0.1
    # A step is an edge if it is at least this many kW and at least this share of the higher level.
    edge_kw: float = 0.5
    edge_share: float = 0.25
    # Minimum ratio of a block's smaller edge to its larger edge.
    edge_match: float = 0.7
    resistive_share: float = 0.1
    motor_share: float = 0.3
    charger_kw: tuple[float, float] = (3.2, 23.0)
    charger_half_hours: tuple[int, int] = (2, 14)
    heater_kw: tuple[float, float] = (0.8, 3.2)
    heater_half_hours: tuple[int, int] = (1, 12)
    compressor_half_hours: tuple[int, int] = (1, 3)
    compressor_cycle: timedelta = timedelta(hours=3)


def disaggregate(
    readings: DataFrame,
    signatures: ApplianceSignatures = ApplianceSignatures(),
    local_offset: timedelta = LOCAL_OFFSET,
) -> DataFrame:
    """Estimate ``kwh`` and ``share`` of daily imported energy per meter, local ``usage_date`` and ``appliance``."""
    import_kw = F.col("drawn")
    power_columns = {
        "kw": F.col("active_pow") / 1e3,
        "kvar": finite_or_null("reactive_pow") / 1e3,
    }
    base_load = F.percentile(
        F.when(import_kw > 0, import_kw), signatures.always_on_quantile
    ).over(Window.partitionBy("meter_id"))
    intervals = (
        compute_interval_means(
            filter_valid_readings(readings, "active_pow"), HALF_HOUR, power_columns
        )
        .withColumn("drawn", F.greatest("kw", F.lit(0.0)))
        .withColumn("floor", base_load)
    )

    switched_loads = {
        name: F.when(F.col("appliance") == name, F.col("block_kw")).otherwise(0.0)
        for name in _SWITCHED_APPLIANCES
    }
    components = {
        "always_on": F.least(import_kw - sum(switched_loads.values()), "floor"),
        **switched_loads,
    }
    components["other"] = F.greatest(import_kw - sum(components.values()), F.lit(0.0))
    interval_hours = HALF_HOUR / HOUR
    return (
        _with_appliance(_with_blocks(intervals, signatures), signatures)
        .groupBy(
            "meter_id",
            F.to_date(to_local_time("interval_start", local_offset)).alias(
                "usage_date"
            ),
        )
        .agg(
            (F.sum(import_kw) * interval_hours).alias("total"),
            *(
                (F.sum(kw) * interval_hours).alias(name)
                for name, kw in components.items()
            )
        )
        .unpivot(
            ["meter_id", "usage_date", "total"], list(components), "appliance", "kwh"
        )
        .select(
            "meter_id",
            "usage_date",
            "appliance",
            "kwh",
            F.try_divide("kwh", "total").alias("share"),
        )
    )


def _with_blocks(intervals: DataFrame, signatures: ApplianceSignatures) -> DataFrame:
    """Number the blocks between edges, adding ``block_kw`` and ``reactive_share`` where the on and off edges match."""
    import_kw = F.col("drawn")
    meter_window = Window.partitionBy("meter_id").orderBy("interval_start")
    is_adjacent = micros_between(
        F.lag("interval_start").over(meter_window), "interval_start"
    ) <= to_micros(HOUR)
    step = F.struct(
        *(
            (F.col(name) - F.lag(name).over(meter_window)).alias(name)
            for name in ("drawn", "kvar")
        )
    )
    higher_kw = F.greatest(import_kw, import_kw - F.col("step.drawn"))
    is_edge = F.abs("step.drawn") >= F.greatest(
        F.lit(signatures.edge_kw), signatures.edge_share * higher_kw
    )

    block_window = Window.partitionBy("meter_id", "block").orderBy("interval_start")
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rise = F.col("on.drawn")
    fall = -F.col("off.drawn")
    edges_match = (
        (rise >= signatures.edge_match * fall)
        & (fall >= signatures.edge_match * rise)
        & (rise > 0)
    )
    return (
        intervals.withColumn("step", F.when(is_adjacent, step))
        .withColumns(
            {
                "next_step": F.lead("step").over(meter_window),
                "block": F.count_if(F.coalesce(is_edge, F.lit(True))).over(
                    meter_window
                ),
            }
        )
        .withColumns(
            {
                "on": F.first("step").over(block_window),
                "off": F.last("next_step").over(block_window),
                "half_hours": F.count("*").over(block_window),
            }
        )
        .withColumns(
            {
                "block_kw": F.when(edges_match, F.least(rise, fall, import_kw)),
                "reactive_share": F.when(
                    edges_match, (F.col("on.kvar") - F.col("off.kvar")) / (rise + fall)
                ),
            }
        )
    )


def _with_appliance(blocks: DataFrame, signatures: ApplianceSignatures) -> DataFrame:
    """Add the ``appliance`` whose signature matches each interval's block, or null if none matches."""
    kw = F.col("block_kw")
    duration = F.col("half_hours")
    reactive_share = F.col("reactive_share")
    is_resistive = F.abs(reactive_share) <= signatures.resistive_share
    is_charger = (
        is_resistive
        & kw.between(*signatures.charger_kw)
        & duration.between(*signatures.charger_half_hours)
    )
    is_heater = (
        is_resistive
        & kw.between(*signatures.heater_kw)
        & duration.between(*signatures.heater_half_hours)
    )

    is_motor = (reactive_share >= signatures.motor_share) & duration.between(
        *signatures.compressor_half_hours
    )
    motor_block = F.when(is_motor, F.col("block"))
    cycle_micros = to_micros(signatures.compressor_cycle)
    cycle_window = (
        Window.partitionBy("meter_id")
        .orderBy(F.unix_micros("interval_start"))
        .rangeBetween(-cycle_micros, cycle_micros)
    )
    is_recurring = motor_block.isNotNull() & (
        F.min(motor_block).over(cycle_window) < F.max(motor_block).over(cycle_window)
    )
    appliance = (
        F.when(is_charger, "vehicle_charging")
        .when(is_heater, "heating")
        .when(is_recurring, "cooling")
    )
    return blocks.withColumn("appliance", appliance)
