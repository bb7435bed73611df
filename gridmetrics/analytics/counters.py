"""Energy counters rebuilt from active power, and the snapshot that persists them between runs.

Counters are accumulated as integer micro-kWh. Integer sums are exact and associative, so a counter
does not depend on partitioning, batching or where a run resumes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import latest_value, filter_valid_readings
from gridmetrics.functions.electrical import (
    MICRO_KWH_PER_KWH,
    energy_increment,
    to_micro_kwh,
)
from gridmetrics.operators.series import OrderedSeries

COUNTER_SCHEMA = (
    "meter_id string, total_energy_kwh double, as_of timestamp, outcome string"
)


def with_running_counter(
    df: DataFrame,
    order_by: Sequence[str],
    snapshot: DataFrame | None = None,
    seconds_per_reading: float = 1,
) -> DataFrame:
    """Add each meter's ``opening_kwh`` and its counter after every row, ``running_kwh``.

    A counter starts at the meter's ``total_energy_kwh`` in ``snapshot``, or 0 if absent. Each row adds
    its ``active_pow`` over ``seconds_per_reading``, regardless of the actual elapsed time. Exported power
    decrements the counter, which is clamped at 0.
    """
    opening_balances = None
    if snapshot is not None:
        opening_balances = snapshot.select(
            "meter_id", to_micro_kwh("total_energy_kwh").alias("opening")
        )
    increments = df.withColumn(
        "step", energy_increment("active_pow", seconds_per_reading)
    )
    return (
        OrderedSeries(increments, ["meter_id"], order_by)
        .with_balance("step", opening_balances)
        .select(
            *df.columns,
            (F.col("opening") / MICRO_KWH_PER_KWH).alias("opening_kwh"),
            (F.col("balance") / MICRO_KWH_PER_KWH).alias("running_kwh"),
        )
    )


def cumulative_energy(
    readings: DataFrame,
    snapshot: DataFrame | None = None,
    seconds_per_reading: float = 1,
) -> DataFrame:
    """Return each meter's counter after every reading, accumulated in order of event time and ``reading_id``."""
    valid_readings = filter_valid_readings(readings).select(
        "reading_id", "meter_id", "event_time", "active_pow"
    )
    return with_running_counter(
        valid_readings, ["event_time", "reading_id"], snapshot, seconds_per_reading
    ).drop("active_pow")


def get_latest_registers(readings: DataFrame) -> DataFrame:
    """Return each meter's latest register value. Using the maximum would be wrong because registers can decrease."""
    return (
        filter_valid_readings(readings, "total_energy_kwh")
        .groupBy("meter_id")
        .agg(
            latest_value("total_energy_kwh").alias("total_energy_kwh"),
            F.max("event_time").alias("as_of"),
        )
    )


def merge_counters(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` and their ``as_of`` times into ``snapshot``, keeping the values of meters with no update."""
    existing = snapshot.select("meter_id", F.struct("total_energy_kwh").alias("old"))
    outcome = (
        F.when(F.col("as_of").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return updates.join(existing, "meter_id", "full").select(
        "meter_id",
        F.coalesce("total_energy_kwh", "old.total_energy_kwh").alias(
            "total_energy_kwh"
        ),
        "as_of",
        outcome.alias("outcome"),
    )
