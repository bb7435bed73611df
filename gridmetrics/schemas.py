"""Schemas for readings and the window table.

A reading has nine fields. CSV files and the raw table use the long column names; the Parquet
history and every transformation in this package use the short ones.
"""

from pyspark.sql import DataFrame

LONG_NAMES = {
    "meter_id": "meter_id",
    "ts": "timestamp",
    "voltage": "voltage",
    "current_amp": "current",
    "active_pow": "active_power",
    "reactive_pow": "reactive_power",
    "frequency": "frequency",
    "power_fact": "power_factor",
    "total_energy_kwh": "total_energy_kwh",
}
FIELDS = tuple(LONG_NAMES)
TEXT_FIELDS, MEASURES = FIELDS[:2], FIELDS[2:]

_FIELD_TYPES = {name: "double" if name in MEASURES else "string" for name in FIELDS}

READING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _FIELD_TYPES.items()
)
CSV_SCHEMA = ", ".join(
    f"`{LONG_NAMES[name]}` {data_type}" for name, data_type in _FIELD_TYPES.items()
)

# Quotes inside a quoted field are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps each average in the window table to its source measure, in column order.
WINDOW_METRICS = {
    "avg_voltage": "voltage",
    "avg_current": "current_amp",
    "avg_active_power": "active_pow",
    "avg_reactive_power": "reactive_pow",
    "avg_power_factor": "power_fact",
}
# The averages that the main job writes and the dashboard shows.
PANEL_METRICS = {
    name: measure
    for name, measure in WINDOW_METRICS.items()
    if name != "avg_reactive_power"
}

WINDOW_KEY_SCHEMA = "meter_id string, window_start timestamp, window_end timestamp"
WINDOW_FILE_SCHEMA = ", ".join(
    [WINDOW_KEY_SCHEMA, *(f"{name} double" for name in PANEL_METRICS)]
)
WINDOW_TABLE_SCHEMA = ", ".join(
    [WINDOW_KEY_SCHEMA, *(f"{name} double" for name in WINDOW_METRICS)]
)


def to_long_names(readings: DataFrame) -> DataFrame:
    """Select the nine reading fields in file order and rename them to their long names."""
    return readings.select(*FIELDS).toDF(*LONG_NAMES.values())
