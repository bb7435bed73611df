"""High-load sessions and per-transformer load, appended once the watermark passes the session or interval end.

Both jobs pre-aggregate each batch per meter to avoid skew from high-volume meters. They track their own watermark,
at microsecond precision and only from the rows they use. Each batch upserts only the sums that changed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.analytics.readings import filter_valid_readings, get_meter_node_mapping
from gridmetrics.analytics.windows import WATERMARK_DELAY, is_window_closed
from gridmetrics.functions.numeric import finite_or_null
from gridmetrics.functions.times import (
    HALF_HOUR,
    bucket_end,
    bucket_start,
    shift_timestamp,
)
from gridmetrics.operators.joins import lookup_join
from gridmetrics.session import materialize, stage_to_parquet
from gridmetrics.sources.versioned import AppendTable, UpsertTable, SnapshotTable
from gridmetrics.streaming.runner import (
    DEFAULT_TRIGGER,
    max_time_literal,
    create_single_row_df,
    start_with_keyed_state,
)

_SUMS_SCHEMA = "meter_id string, ends_at timestamp, newest timestamp, readings bigint, watts double"


def session_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the output table of :func:`start_high_load_sessions`."""
    schema = (
        "meter_id string, session_start timestamp, session_end timestamp, readings bigint, mean_power double, "
        "peak_power double"
    )
    return AppendTable(spark, f"{output}/sessions", schema)


def start_high_load_sessions(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    min_watts: float = 3000.0,
    longest_pause: timedelta = timedelta(minutes=20),
) -> StreamingQuery:
    """Append each meter's high-load sessions. A session ends ``longest_pause`` after its last reading."""
    spark = readings.sparkSession
    partial_sums = _to_partial_sums(
        readings.filter(finite_or_null("active_pow") >= min_watts),
        shift_timestamp("event_time", longest_pause),
    )
    partial_sums = partial_sums.withColumns(
        {"session_start": F.col("newest"), "peak_power": F.col("watts")}
    )
    max_time_table, state_table = _state_tables(
        spark, output, "session_start timestamp, peak_power double", ["meter_id"]
    )

    def process_batch(
        batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        prev_max_time = max_time_literal(max_time_table.read(batch_id))
        partial_sessions = batch.unionByName(state_table.read(batch_id, batch)).filter(
            ~is_window_closed("ends_at", prev_max_time)
        )
        sessions = materialize(_merge_sessions(partial_sessions, longest_pause))
        max_time = F.greatest(prev_max_time, max_time_literal(sessions))
        expired_state = state_table.read_where(
            _closed_by_watermark(prev_max_time, max_time), batch_id
        ).join(sessions, "meter_id", "anti")
        closed_sessions = sessions.filter(
            is_window_closed("ends_at", max_time)
        ).unionByName(expired_state)
        output_columns = {
            "session_end": F.col("ends_at"),
            "mean_power": F.col("watts") / F.col("readings"),
        }
        return (
            closed_sessions.withColumns(output_columns),
            create_single_row_df(batch, newest=max_time),
            sessions,
        )

    return start_with_keyed_state(
        partial_sums,
        process_batch,
        [session_table(spark, output), max_time_table],
        state_table,
        checkpoint,
        trigger,
    )


def _merge_sessions(partial_sessions: DataFrame, longest_pause: timedelta) -> DataFrame:
    """Merge overlapping partial sessions for each meter.

    Those starting in the same ``longest_pause`` bucket always overlap, so they are pre-aggregated before sorting.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        *(F.max(name).alias(name) for name in ("ends_at", "newest", "peak_power")),
        *(F.sum(name).alias(name) for name in ("readings", "watts")),
    ]
    meter_window = Window.partitionBy("meter_id").orderBy("session_start")
    prev_max_end = F.max("ends_at").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.groupBy(
            "meter_id", bucket_start("session_start", longest_pause)
        )
        .agg(*agg_exprs)
        .withColumn("starts", F.col("session_start") > prev_max_end)
        .withColumn("session", F.count_if("starts").over(meter_window))
        .groupBy("meter_id", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def transformer_load_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the output table of :func:`start_transformer_load`."""
    schema = "node_id bigint, interval_start timestamp, meters bigint, load_kw double, utilization double"
    return AppendTable(spark, f"{output}/loads", f"{schema}, overloaded boolean")


def start_transformer_load(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    sites: DataFrame,
    nodes: DataFrame,
) -> StreamingQuery:
    """Append half-hourly load and utilization per transformer, using a startup snapshot of ``sites`` and ``nodes``."""
    spark = readings.sparkSession
    key_columns = ["meter_id", "ends_at"]
    ratings = nodes.select(
        "node_id",
        F.when(finite_or_null("rated_kw") > 0, F.col("rated_kw")).alias("rated_kw"),
    )
    meter_lookup = stage_to_parquet(
        lookup_join(
            get_meter_node_mapping(sites), ratings, ["node_id"], spread_by="meter_id"
        )
    )
    partial_sums = _to_partial_sums(readings, bucket_end("event_time", HALF_HOUR))
    max_time_table, state_table = _state_tables(
        spark, output, "node_id bigint, rated_kw double", key_columns
    )
    agg_exprs = [
        F.max("newest").alias("newest"),
        F.sum("readings").alias("readings"),
        F.sum("watts").alias("watts"),
    ]

    def process_batch(
        batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        prev_max_time = max_time_literal(max_time_table.read(batch_id))
        on_time_rows = batch.filter(~is_window_closed("ends_at", prev_max_time))
        meter_sums = stage_to_parquet(
            on_time_rows.union(
                state_table.read(batch_id, on_time_rows).select(*batch.columns)
            )
            .groupBy(*key_columns)
            .agg(*agg_exprs)
        )
        # Drop unmapped meters first so they cannot advance the watermark. Spark can broadcast the smaller join side.
        mapped_sums = stage_to_parquet(meter_sums.join(meter_lookup, "meter_id"))
        max_time = F.greatest(prev_max_time, max_time_literal(mapped_sums))
        expired_state = (
            state_table.read(batch_id)
            .filter(_closed_by_watermark(prev_max_time, max_time))
            .join(mapped_sums, key_columns, "anti")
        )
        closed_sums = mapped_sums.filter(
            is_window_closed("ends_at", max_time)
        ).unionByName(expired_state)
        return (
            _aggregate_node_loads(closed_sums),
            create_single_row_df(batch, newest=max_time),
            mapped_sums,
        )

    return start_with_keyed_state(
        partial_sums,
        process_batch,
        [transformer_load_table(spark, output), max_time_table],
        state_table,
        checkpoint,
        trigger,
    )


def _aggregate_node_loads(meter_sums: DataFrame) -> DataFrame:
    load_kw = F.sum(F.col("watts") / F.col("readings") / 1e3)
    return (
        meter_sums.groupBy(
            "node_id", shift_timestamp("ends_at", -HALF_HOUR).alias("interval_start")
        )
        .agg(
            F.count("*").alias("meters"),
            load_kw.alias("load_kw"),
            (load_kw / F.max("rated_kw")).alias("utilization"),
        )
        .withColumn("overloaded", F.coalesce(F.col("utilization") > 1, F.lit(False)))
    )


def _to_partial_sums(readings: DataFrame, ends_at: Column) -> DataFrame:
    return filter_valid_readings(readings, "active_pow").select(
        "meter_id",
        ends_at.alias("ends_at"),
        F.col("event_time").alias("newest"),
        F.lit(1).alias("readings"),
        F.col("active_pow").alias("watts"),
    )


def _state_tables(
    spark: SparkSession, output: str, extra_schema: str, key_columns: list[str]
) -> tuple[SnapshotTable, UpsertTable]:
    """Return the state tables for the max event time and the sums. Closed sums remain, unused, until compaction."""

    def filter_open_sums(sums: DataFrame) -> DataFrame:
        return sums.filter(~is_window_closed("ends_at", max_time_literal(sums)))

    sums_table = UpsertTable(
        spark,
        f"{output}/open",
        f"{_SUMS_SCHEMA}, {extra_schema}",
        key_columns,
        retain=filter_open_sums,
    )
    return SnapshotTable(spark, f"{output}/horizon", "newest timestamp"), sums_table


def _closed_by_watermark(prev_max_time: Column, max_time: Column) -> Column:
    """Return a predicate for state rows newly closed by the watermark, in a form that allows predicate pushdown."""
    ends_at = F.col("ends_at")
    return (ends_at > shift_timestamp(prev_max_time, -WATERMARK_DELAY)) & (
        ends_at <= shift_timestamp(max_time, -WATERMARK_DELAY)
    )
