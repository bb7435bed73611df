"""Streaming ingestion of readings: raw ingest, deduplication, and dead-letter routing."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.analytics.readings import filter_valid_event_time
from gridmetrics.analytics.windows import WATERMARK_DELAY, is_window_closed, with_window
from gridmetrics.functions.times import shift_timestamp
from gridmetrics.schemas import FIELDS, MEASURES, READING_SCHEMA, to_long_names
from gridmetrics.sources.versioned import AppendTable, SnapshotTable
from gridmetrics.streaming.runner import (
    DEFAULT_TRIGGER,
    append_to_parquet,
    start_with_snapshot_state,
    max_time_literal,
    publish_updates,
)
from gridmetrics.streaming.windows import watermarked

_LANDED_SCHEMA = (
    f"reading_id bigint, landed_at timestamp, {READING_SCHEMA}, event_time timestamp"
)


def start_ingest(
    readings: DataFrame, output: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append the nine typed fields of each reading to a Parquet directory, using their long column names."""
    return append_to_parquet(to_long_names(readings), output, checkpoint, trigger)


def distinct_readings_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the output table of :func:`start_drop_resent`."""
    return AppendTable(spark, output, READING_SCHEMA)


def start_drop_resent(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Deduplicate readings on all nine fields, keeping the first. State older than the watermark is evicted.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines them
    before the shuffle, and a group is new if and only if it has appeared in a single batch.
    """
    # Preserve the original values, because Spark normalizes -0.0 to 0.0 in grouping keys.
    original_measures = [F.first(name).alias(f"first_{name}") for name in MEASURES]
    deduplicated = (
        watermarked(filter_valid_event_time(readings), delay)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("event_time", *FIELDS)
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            *original_measures,
        )
        .filter("is_new")
        .withColumns({name: F.col(f"first_{name}") for name in MEASURES})
    )
    return publish_updates(
        deduplicated,
        distinct_readings_table(readings.sparkSession, output),
        checkpoint,
        trigger,
    )


def accepted_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of readings accepted by :func:`start_dead_letters`."""
    return AppendTable(spark, f"{output}/accepted", _LANDED_SCHEMA)


def dead_letter_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of readings rejected by :func:`start_dead_letters`, each with its ``reason``."""
    return AppendTable(
        spark, f"{output}/dead_letters", f"{_LANDED_SCHEMA}, reason string"
    )


def start_dead_letters(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    delay: timedelta = WATERMARK_DELAY,
    clock_tolerance: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Route each reading to the accepted table, or to the dead-letter table as 'no_time', 'future' or 'late'.

    Spark's built-in watermark silently drops late rows and is advanced by future-dated ones, so this job
    tracks its own watermark from accepted rows only.
    """
    spark = readings.sparkSession
    windowed_readings = with_window(readings).select(
        "reading_id", "landed_at", *FIELDS, "event_time", "window_end"
    )
    output_tables = [accepted_table(spark, output), dead_letter_table(spark, output)]
    max_time_table = SnapshotTable(spark, f"{output}/horizon", "newest timestamp")
    process_batch = partial(
        _split_dead_letters, delay=delay, clock_tolerance=clock_tolerance
    )
    return start_with_snapshot_state(
        windowed_readings,
        process_batch,
        output_tables,
        max_time_table,
        checkpoint,
        trigger,
    )


def _split_dead_letters(
    batch: DataFrame, horizon: DataFrame, delay: timedelta, clock_tolerance: timedelta
) -> tuple[DataFrame, DataFrame, DataFrame]:
    event_time = F.col("event_time")
    reason = F.col("reason")
    prev_max_time = max_time_literal(horizon)
    classified = batch.withColumn(
        "reason",
        F.when(event_time.isNull(), "no_time")
        .when(event_time > shift_timestamp("landed_at", clock_tolerance), "future")
        .when(is_window_closed("window_end", prev_max_time, delay), "late"),
    )
    accepted = classified.filter(reason.isNull())
    accepted_times = accepted.select(event_time.alias("newest")).unionByName(horizon)
    return (
        accepted,
        classified.filter(reason.isNotNull()),
        accepted_times.agg(F.max("newest").alias("newest")),
    )
