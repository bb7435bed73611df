"""Electrical formulas and thresholds for a 230 V, 50 Hz supply."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.functions.numeric import clamp, finite_or_null, round_to_integer

# 230 V +/- 10%.
SAG_VOLTAGE, SWELL_VOLTAGE = 207.0, 253.0
# 50 Hz +/- 0.2 Hz.
UNDER_FREQUENCY, OVER_FREQUENCY = 49.8, 50.2

# Valid sensor ranges. Out-of-range values indicate a faulty meter rather than a grid event.
PLAUSIBLE_RANGES = {
    "voltage": (100.0, 400.0),
    "current_amp": (0.0, math.inf),
    "frequency": (45.0, 55.0),
    "power_fact": (0.0, 1.0),
    "total_energy_kwh": (0.0, math.inf),
}

MICRO_KWH_PER_KWH = 1e6
WATT_SECONDS_PER_KWH = 3.6e6

_MILLIWATT_SECONDS_PER_MICRO_KWH = 3600
# Added to apparent power so that an idle meter has power factor 0.
_IDLE_VOLT_AMPERES = 1e-6


def is_plausible(measure: str) -> Column:
    """Check whether a measure is within its plausible range. Return null for null or non-finite values."""
    return finite_or_null(measure).between(*PLAUSIBLE_RANGES[measure])


def is_sag() -> Column:
    """Check whether the voltage is plausible but below the sag threshold."""
    return (F.col("voltage") >= PLAUSIBLE_RANGES["voltage"][0]) & (
        F.col("voltage") < SAG_VOLTAGE
    )


def power_factor(active_power: Column, apparent_power: Column) -> Column:
    """Return the ratio of active to apparent power, clamped to [0, 1]. Idle or exporting sites get 0."""
    return clamp(
        F.try_divide(active_power, apparent_power + _IDLE_VOLT_AMPERES), 0.0, 1.0
    )


def energy_increment(active_power: Column | str, seconds: float) -> Column:
    """Return the integer micro-kWh consumed in ``seconds``, rounded half up; 0 if power is null, non-finite or overflows."""
    milliwatts = round_to_integer(finite_or_null(active_power) * 1e3).try_cast("long")
    divisor = _MILLIWATT_SECONDS_PER_MICRO_KWH
    return F.coalesce(
        F.floor((milliwatts * seconds + divisor // 2) / divisor), F.lit(0)
    )


def to_micro_kwh(kwh: Column | str) -> Column:
    """Convert a kWh counter value to integer micro-kWh, or null if it is not finite."""
    return round_to_integer(finite_or_null(kwh) * MICRO_KWH_PER_KWH).try_cast("long")
