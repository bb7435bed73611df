"""Helpers for starting streaming queries: triggers, state store settings and exactly-once sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridmetrics.session import PARQUET_SETTINGS, default_settings, is_local
from gridmetrics.sources.versioned import UpsertTable, SnapshotTable, VersionedTable

DEFAULT_TRIGGER = "30 seconds"
# Pass instead of a trigger interval to process all available data and then stop.
AVAILABLE_NOW = "available-now"

# Takes a batch and the previous state; returns one DataFrame per output table, followed by the new state.
Step = Callable[[DataFrame, DataFrame], Sequence[DataFrame]]
# Takes a batch and its ID; returns one DataFrame per output table, followed by the changed state rows.
KeyedStep = Callable[[DataFrame, int], Sequence[DataFrame]]

_STATE_SETTINGS = {
    # State grows with the number of meters, so keep it off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge rows into sessions before the shuffle to reduce skew from high-volume meters.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def append_to_parquet(
    stream: DataFrame, output: str, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Append finalized rows to Parquet exactly once.

    Read the output from its root directory, since the sink's metadata log determines which files are committed.
    """
    writer = (
        stream.writeStream.format("parquet").outputMode("append").option("path", output)
    )
    return _start_query(stream.sparkSession, writer, checkpoint, trigger)


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Call ``batch_handler`` with each batch's new or updated rows and its ID. A batch is retried after a crash."""
    return _start_query(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(batch_handler),
        checkpoint,
        trigger,
    )


def publish_updates(
    stream: DataFrame, table: VersionedTable, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Publish each batch's new or updated rows as one version of ``table``."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.publish(batch, batch_id):
            # A retried batch must still be fully evaluated, or its state is never committed.
            batch.write.save(format="noop", mode="append")

    return for_each_batch(stream, publish_batch, checkpoint, trigger)


def start_with_snapshot_state(
    stream: DataFrame,
    step: Step,
    output_tables: Sequence[VersionedTable],
    state_table: SnapshotTable,
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Like :func:`start_with_keyed_state`, but for state small enough to be rewritten in full by every batch."""

    def run_step_with_state(batch: DataFrame, batch_id: int) -> Sequence[DataFrame]:
        return step(batch, state_table.read(before=batch_id))

    return start_with_keyed_state(
        stream, run_step_with_state, output_tables, state_table, checkpoint, trigger
    )


def start_with_keyed_state(
    stream: DataFrame,
    step: KeyedStep,
    output_tables: Sequence[VersionedTable],
    state_table: UpsertTable | SnapshotTable,
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Run ``step`` on each batch and publish its results, using the batch ID as the table version.

    ``step`` must read only table versions before its batch ID. This makes retries idempotent: after a
    crash, the same results are recomputed and only the missing ones are written. If the previous state
    is missing, the job fails rather than resetting every meter's state.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not state_table.has_version(batch_id - 1):
            raise FileNotFoundError(
                f"the state after batch {batch_id - 1} is missing; it belongs with {checkpoint}"
            )
        for table, result in zip(
            [*output_tables, state_table], step(batch, batch_id), strict=True
        ):
            table.publish(result, batch_id)

    return for_each_batch(stream, process_batch, checkpoint, trigger)


def max_time_literal(df: DataFrame, column: str = "newest") -> Column:
    """Return the max timestamp in ``column`` as a literal to allow predicate pushdown, or null if ``df`` is empty."""
    return F.timestamp_micros(
        F.lit(df.agg(F.max(F.unix_micros(column))).first()[0]).cast("long")
    )


def create_single_row_df(batch: DataFrame, **values: Column) -> DataFrame:
    """Create a single-row DataFrame from the given constants, using the batch's SparkSession."""
    return batch.sparkSession.range(1, numPartitions=1).withColumns(values).drop("id")


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    # A query copies the session configuration when it starts.
    with default_settings(spark, _stream_settings(spark)):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs)
            .start()
        )


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = _STATE_SETTINGS | PARQUET_SETTINGS
    if is_local(spark):
        # The number of state store partitions is fixed in the checkpoint on the first run.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
