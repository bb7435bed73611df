"""Streaming alerts for overcurrent, silent meters, and voltage sags confirmed by a neighbouring meter."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.analytics.availability import (
    OUTAGE_GAP_THRESHOLD,
    compute_meter_activity_spans,
)
from gridmetrics.analytics.readings import (
    build_meter_series,
    filter_valid_readings,
    get_meter_node_mapping,
    filter_liveness_readings,
)
from gridmetrics.analytics.windows import WATERMARK_DELAY
from gridmetrics.functions.electrical import is_sag
from gridmetrics.functions.numeric import finite_or_null
from gridmetrics.functions.times import (
    bucket_start,
    to_micros,
    micros_between,
    shift_timestamp,
)
from gridmetrics.operators.joins import lookup_join
from gridmetrics.session import materialize
from gridmetrics.sources.versioned import AppendTable, UpsertTable, SnapshotTable
from gridmetrics.streaming.runner import (
    DEFAULT_TRIGGER,
    start_with_snapshot_state,
    max_time_literal,
    create_single_row_df,
    start_with_keyed_state,
)

_ALARM_SCHEMA = "raised_by bigint, meter_id string, raised_at timestamp, cleared_at timestamp, peak_current double"
_SILENCE_SCHEMA = (
    "meter_id string, last_heard timestamp, alert_at timestamp, heard_again timestamp"
)
_SAG_SCHEMA = "reading_id bigint, meter_id string, node_id bigint, event_time timestamp, voltage double"


def _ended_and_ongoing_tables(
    spark: SparkSession, output: str, schema: str
) -> tuple[AppendTable, SnapshotTable]:
    return AppendTable(spark, f"{output}/ended", schema), SnapshotTable(
        spark, f"{output}/ongoing", schema
    )


def read_overcurrent_alarms(spark: SparkSession, output: str) -> DataFrame:
    """Return all overcurrent alarms. Active alarms have a null ``cleared_at``."""
    cleared_table, active_table = _ended_and_ongoing_tables(
        spark, output, _ALARM_SCHEMA
    )
    return cleared_table.read(before=active_table.next_version()).unionByName(
        active_table.read()
    )


def start_overcurrent_alarms(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    sites: DataFrame,
    clear_below: float = 0.75,
) -> StreamingQuery:
    """Raise an alarm when current exceeds the fuse rating, and clear it below ``clear_below`` times the rating.

    Each batch is processed in event-time order. Late readings do not update alarms that have already cleared.
    """
    valid_readings = filter_valid_readings(readings, "current_amp").select(
        "meter_id", "event_time", "reading_id", "current_amp"
    )
    fuses = sites.filter(finite_or_null("fuse_amp") > 0).select("meter_id", "fuse_amp")
    cleared_table, active_table = _ended_and_ongoing_tables(
        readings.sparkSession, output, _ALARM_SCHEMA
    )
    process_batch = partial(_track_alarms, fuses=fuses, clear_below=clear_below)
    return start_with_snapshot_state(
        valid_readings,
        process_batch,
        [cleared_table],
        active_table,
        checkpoint,
        trigger,
    )


def _track_alarms(
    batch: DataFrame, raised: DataFrame, fuses: DataFrame, clear_below: float
) -> tuple[DataFrame, DataFrame]:
    """Return the alarms cleared by this batch and the alarms still active after it.

    Readings between the two thresholds are ignored (hysteresis). Among the rest, an alarm is a run of
    high readings followed by low readings.
    """
    current = F.col("current_amp")
    fuse_rating = F.col("fuse_amp")
    is_high = F.col("high")
    # Few meters exceed their fuse rating or have an active alarm, and only their readings need sorting.
    affected_meters = (
        batch.groupBy("meter_id")
        .agg(F.max(current).alias("current_amp"))
        .join(fuses, "meter_id")
        .join(raised, "meter_id", "left")
        .filter((current > fuse_rating) | F.col("raised_by").isNotNull())
        .select("meter_id", fuse_rating)
    )
    outside_deadband = (
        lookup_join(
            batch, materialize(affected_meters), ["meter_id"], spread_by="reading_id"
        )
        .filter((current > fuse_rating) | (current < clear_below * fuse_rating))
        .select(
            "meter_id",
            "event_time",
            "reading_id",
            current,
            (current > fuse_rating).alias("high"),
        )
    )
    # Represent each active alarm as the reading that raised it, with its peak current so far.
    active_alarm_readings = raised.select(
        "meter_id",
        F.col("raised_at").alias("event_time"),
        F.col("raised_by").alias("reading_id"),
        F.col("peak_current").alias("current_amp"),
        F.lit(True).alias("high"),
    )
    runs = build_meter_series(
        materialize(outside_deadband.unionByName(active_alarm_readings)),
        current,
        is_high,
    ).runs(
        compare=["high"],
        breaks=is_high & ~F.col("previous_high"),
        least={
            "raised_at": F.when(is_high, F.col("event_time")),
            "cleared_at": F.when(~is_high, F.col("event_time")),
        },
        greatest={"peak_current": current},
        keep=F.col("raised_at").isNotNull(),
    )
    alarms = materialize(runs.withColumnRenamed("run_id", "raised_by"))
    return alarms.filter(F.col("cleared_at").isNotNull()), alarms.filter(
        F.col("cleared_at").isNull()
    )


def _silence_tables(
    spark: SparkSession, output: str
) -> tuple[AppendTable, UpsertTable]:
    last_seen_table = UpsertTable(
        spark, f"{output}/last_heard", _SILENCE_SCHEMA, ["meter_id"]
    )
    return AppendTable(spark, f"{output}/ended", _SILENCE_SCHEMA), last_seen_table


def read_silence_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return all silence alerts. Alerts for meters that are still silent have a null ``heard_again``."""
    ended_table, last_seen_table = _silence_tables(spark, output)
    next_version = last_seen_table.next_version()
    return ended_table.read(next_version).unionByName(
        last_seen_table.read(next_version).filter(F.col("alert_at").isNotNull())
    )


def start_silence_alerts(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    silence: timedelta = OUTAGE_GAP_THRESHOLD,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Alert once when the watermark is more than ``silence`` past a meter's last reading."""
    liveness_readings = filter_liveness_readings(readings).select(
        "meter_id", "event_time", "landed_at"
    )
    ended_table, last_seen_table = _silence_tables(readings.sparkSession, output)
    max_time_table = SnapshotTable(
        readings.sparkSession, f"{output}/horizon", "newest timestamp"
    )
    deadline = shift_timestamp("last_heard", silence)
    heard_again = F.col("heard_again")

    def is_overdue(max_time: Column) -> Column:
        return F.col("last_heard") < shift_timestamp(max_time, -(silence + delay))

    def process_batch(
        batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return ended alerts, the max event time, and state updates for reporting or newly overdue meters."""
        gaps = materialize(
            _find_reporting_gaps(batch, last_seen_table.read(batch_id, batch), silence)
        )
        prev_max_time = max_time_literal(max_time_table.read(batch_id))
        max_time = F.greatest(prev_max_time, max_time_literal(gaps, "last_heard"))
        reporting_meters = gaps.filter(heard_again.isNull())
        newly_overdue = last_seen_table.read_where(
            is_overdue(max_time) & ~is_overdue(prev_max_time), batch_id
        )
        newly_silent = newly_overdue.join(reporting_meters, "meter_id", "anti")
        state_updates = reporting_meters.unionByName(
            newly_silent.drop("alert_at")
        ).withColumn("alert_at", F.when(is_overdue(max_time), deadline))
        return (
            gaps.filter(heard_again > deadline).withColumn("alert_at", deadline),
            create_single_row_df(batch, newest=max_time),
            state_updates,
        )

    return start_with_keyed_state(
        liveness_readings,
        process_batch,
        [ended_table, max_time_table],
        last_seen_table,
        checkpoint,
        trigger,
    )


def _find_reporting_gaps(
    batch: DataFrame, last_seen: DataFrame, silence: timedelta
) -> DataFrame:
    """Return ``last_heard`` and ``heard_again`` for each candidate gap. Each meter's last gap is open-ended."""
    # The state row has a null first_heard and sorts first; the running maximum handles late readings.
    meter_window = Window.partitionBy("meter_id").orderBy("first_heard")
    return (
        compute_meter_activity_spans(batch, silence)
        .unionByName(
            last_seen.select("meter_id", "last_heard"), allowMissingColumns=True
        )
        .select(
            "meter_id",
            F.max("last_heard").over(meter_window).alias("last_heard"),
            F.lead("first_heard").over(meter_window).alias("heard_again"),
        )
    )


def confirmed_sags_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the output table of :func:`start_confirmed_sags`."""
    return AppendTable(spark, f"{output}/confirmed", _SAG_SCHEMA)


def start_confirmed_sags(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    sites: DataFrame,
    within: timedelta = timedelta(minutes=5),
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append a sag once another meter on the same node reports a sag at most ``within`` before or after it."""
    spark = readings.sparkSession
    sag_readings = filter_valid_readings(readings.filter(is_sag())).select(
        "reading_id", "meter_id", "event_time", "voltage"
    )
    recent_sags_table = SnapshotTable(
        spark, f"{output}/recent", f"{_SAG_SCHEMA}, passed_on boolean"
    )
    process_batch = partial(
        _match_sags, placed=get_meter_node_mapping(sites), within=within, delay=delay
    )
    return start_with_snapshot_state(
        sag_readings,
        process_batch,
        [confirmed_sags_table(spark, output)],
        recent_sags_table,
        checkpoint,
        trigger,
    )


def _match_sags(
    batch: DataFrame,
    recent: DataFrame,
    placed: DataFrame,
    within: timedelta,
    delay: timedelta,
) -> tuple[DataFrame, DataFrame]:
    new_sags = lookup_join(
        batch, placed, ["meter_id"], spread_by="reading_id"
    ).withColumn("passed_on", F.lit(False))
    sags = materialize(
        new_sags.unionByName(recent).withColumn(
            "bucket", bucket_start("event_time", within)
        )
    )
    is_confirmed = F.exists(
        "witnesses",
        lambda candidate: (candidate["meter_id"] != F.col("meter_id"))
        & (F.abs(micros_between(candidate["at"], "event_time")) <= to_micros(within)),
    )
    with_candidates = lookup_join(
        sags,
        materialize(_select_confirmation_candidates(sags, within)),
        ["node_id", "bucket"],
        spread_by="reading_id",
    )
    retention_cutoff = sags.agg(
        shift_timestamp(F.max("event_time"), -(delay + within))
    ).scalar()
    retained_sags = with_candidates.filter(F.col("event_time") >= retention_cutoff)
    already_emitted = F.col("passed_on")
    return with_candidates.filter(
        is_confirmed & ~already_emitted
    ), retained_sags.withColumn("passed_on", already_emitted | is_confirmed)


def _select_confirmation_candidates(sags: DataFrame, within: timedelta) -> DataFrame:
    """Return at most six candidate sags per node and ``bucket``, enough to check every sag in that bucket.

    Buckets are ``within`` long, so a match can only be in the same bucket or the two adjacent ones. From
    each, the nearest sags of two distinct meters suffice, since at least one is not from the meter being checked.
    """
    spans = sags.groupBy("node_id", "bucket", "meter_id").agg(
        F.min("event_time").alias("earliest"), F.max("event_time").alias("latest")
    )
    candidates = [
        F.struct(
            F.lit(offset).alias("side"),
            shift_timestamp("bucket", offset * within).alias("bucket"),
            F.col(time_column).alias("at"),
        )
        for offset, time_column in [(-1, "earliest"), (0, "earliest"), (1, "latest")]
    ]
    nearest_first = Window.partitionBy("node_id", "bucket", "side").orderBy(
        -F.col("side") * F.unix_micros("at")
    )
    return (
        spans.select("node_id", "meter_id", F.inline(F.array(*candidates)))
        .withColumn("place", F.row_number().over(nearest_first))
        .filter(F.col("place") <= 2)
        .groupBy("node_id", "bucket")
        .agg(F.collect_list(F.struct("meter_id", "at")).alias("witnesses"))
    )
