"""Live tables that are updated after every batch, without waiting for a watermark.

Each batch reads and upserts state only for the meters it contains.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.analytics.counters import with_running_counter
from gridmetrics.analytics.readings import latest_value, filter_valid_readings
from gridmetrics.analytics.windows import WATERMARK_DELAY, is_window_closed, with_window
from gridmetrics.schemas import WINDOW_KEY_SCHEMA
from gridmetrics.session import materialize
from gridmetrics.sources.versioned import AppendTable, UpsertTable
from gridmetrics.streaming.runner import (
    DEFAULT_TRIGGER,
    max_time_literal,
    start_with_keyed_state,
)

_ARRIVAL_ORDER = ("landed_at", "reading_id")
_LATEST_COLUMNS = (
    "reading_id",
    "event_time",
    "voltage",
    "active_pow",
    "total_energy_kwh",
)
_WINDOW_KEYS = ("window_start", "window_end")


def running_energy_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the output table of :func:`start_energy_counters`."""
    return AppendTable(
        spark,
        f"{output}/readings",
        "reading_id bigint, meter_id string, running_kwh double",
    )


def start_energy_counters(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    seconds_per_reading: float = 1,
) -> StreamingQuery:
    """Append each reading's running energy total. Totals accumulate in arrival order, so no reading is late."""
    spark = readings.sparkSession
    meter_readings = readings.filter(F.col("meter_id").isNotNull()).select(
        "meter_id", "active_pow", *_ARRIVAL_ORDER
    )
    counters_table = UpsertTable(
        spark,
        f"{output}/counters",
        "meter_id string, total_energy_kwh double",
        ["meter_id"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        running_totals = materialize(
            with_running_counter(
                batch,
                _ARRIVAL_ORDER,
                counters_table.read(batch_id, batch),
                seconds_per_reading,
            )
        )
        latest_total = F.max_by("running_kwh", F.struct(*_ARRIVAL_ORDER)).alias(
            "total_energy_kwh"
        )
        return running_totals, running_totals.groupBy("meter_id").agg(latest_total)

    return start_with_keyed_state(
        meter_readings,
        process_batch,
        [running_energy_table(spark, output)],
        counters_table,
        checkpoint,
        trigger,
    )


def latest_state_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the output table of :func:`start_latest_state`."""
    schema = (
        "meter_id string, reading_id bigint, event_time timestamp, voltage double, active_pow double, "
        "total_energy_kwh double, readings bigint"
    )
    return UpsertTable(spark, output, schema, ["meter_id"])


def start_latest_state(
    readings: DataFrame, output: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Upsert each meter's latest reading (by event time, not arrival time) and its reading count."""
    valid_readings = filter_valid_readings(readings).select(
        "meter_id", *_LATEST_COLUMNS, F.lit(1).alias("readings")
    )
    state_table = latest_state_table(readings.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> tuple[DataFrame]:
        merged = (
            batch.unionByName(state_table.read(batch_id, batch))
            .groupBy("meter_id")
            .agg(
                latest_value(F.struct(*_LATEST_COLUMNS)).alias("newest"),
                F.sum("readings").alias("readings"),
            )
        )
        return (merged.select("meter_id", "newest.*", "readings"),)

    return start_with_keyed_state(
        valid_readings, process_batch, [], state_table, checkpoint, trigger
    )


def read_fleet_load(spark: SparkSession, output: str) -> DataFrame:
    """Return the output of :func:`start_fleet_load`, with one row per window."""
    return _fleet_table(spark, output).read().drop("newest")


def _fleet_table(spark: SparkSession, output: str) -> UpsertTable:
    schema = "window_start timestamp, window_end timestamp, readings bigint, meters bigint, fleet_kw double"
    return UpsertTable(
        spark, f"{output}/fleet", f"{schema}, newest timestamp", _WINDOW_KEYS
    )


def start_fleet_load(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Upsert the fleet load (the sum of each meter's mean power) per window, including open windows.

    Per-meter sums stay in state until the watermark closes their window; rows arriving after that are dropped.
    """
    spark = readings.sparkSession
    partial_sums = with_window(filter_valid_readings(readings, "active_pow")).select(
        "meter_id",
        *_WINDOW_KEYS,
        F.lit(1).alias("readings"),
        F.col("active_pow").alias("watts"),
        F.col("event_time").alias("newest"),
    )
    fleet_table = _fleet_table(spark, output)
    state_table = UpsertTable(
        spark,
        f"{output}/open_windows",
        f"{WINDOW_KEY_SCHEMA}, readings bigint, watts double, newest timestamp",
        ["meter_id", *_WINDOW_KEYS],
        retain=lambda sums: sums.filter(
            ~is_window_closed("window_end", max_time_literal(sums), delay)
        ),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        fleet_totals = fleet_table.read(batch_id)
        on_time_rows = batch.filter(
            ~is_window_closed("window_end", max_time_literal(fleet_totals), delay)
        )
        return _update_fleet(
            on_time_rows, state_table.read(batch_id, on_time_rows), fleet_totals
        )

    return start_with_keyed_state(
        partial_sums, process_batch, [fleet_table], state_table, checkpoint, trigger
    )


def _update_fleet(
    batch: DataFrame, meter_state: DataFrame, fleet_totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply per-meter deltas to the fleet totals, and return the changed windows and updated per-meter sums."""
    mean_kw = F.col("watts") / F.col("readings") / 1e3
    max_time = F.max("newest").alias("newest")
    prev_sums = meter_state.withColumns(
        {"old_readings": F.col("readings"), "old_kw": mean_kw}
    )
    meter_sums = materialize(
        batch.withColumns({"old_readings": F.lit(0), "old_kw": F.lit(0.0)})
        .unionByName(prev_sums)
        .groupBy("meter_id", *_WINDOW_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings", "watts", "old_readings", "old_kw")
            ),
            max_time,
        )
    )
    deltas = meter_sums.select(
        *_WINDOW_KEYS,
        (F.col("readings") - F.col("old_readings")).alias("readings"),
        (F.col("old_readings") == 0).cast("long").alias("meters"),
        (mean_kw - F.col("old_kw")).alias("fleet_kw"),
        "newest",
        F.lit(True).alias("changed"),
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("readings", "meters", "fleet_kw")]
    updated_totals = (
        deltas.unionByName(fleet_totals, allowMissingColumns=True)
        .groupBy(*_WINDOW_KEYS)
        .agg(*agg_exprs, max_time, F.max("changed").alias("changed"))
    )
    return updated_totals.filter("changed"), meter_sums
