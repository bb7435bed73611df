"""Export the device feed as landing files and maintain the counter snapshot."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.analytics.counters import (
    COUNTER_SCHEMA,
    get_latest_registers,
    merge_counters,
)
from gridmetrics.analytics.samples import get_closing_counters, to_readings
from gridmetrics.session import default_settings, materialize
from gridmetrics.sources.landing import ROWS_PER_FILE, export_readings
from gridmetrics.sources.versioned import SnapshotTable


def counter_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table with one counter per meter. A snapshot stays current until the next is complete."""
    return SnapshotTable(spark, path, COUNTER_SCHEMA)


def export_samples(
    samples: DataFrame,
    saved_counters: DataFrame,
    landing_path: str,
    table: SnapshotTable,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write samples as CSV readings that continue from ``saved_counters``, then save the closing counters.

    Counters are saved last so that a failed run does not advance any of them.
    """
    # Write cost scales with file count, not bytes, so stop AQE from coalescing the balanced partitions into fewer tasks.
    with default_settings(
        samples.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        readings = materialize(to_readings(samples, saved_counters))
    export_readings(readings, landing_path, rows_per_file)
    table.publish(merge_counters(saved_counters, get_closing_counters(readings)))


def save_latest_registers(
    readings: DataFrame, saved_counters: DataFrame, table: SnapshotTable
) -> None:
    """Upsert each reporting meter's latest register value into ``saved_counters`` and publish the result."""
    table.publish(merge_counters(saved_counters, get_latest_registers(readings)))
