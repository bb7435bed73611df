"""Spark session configuration and shared storage for intermediate results."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.gridmetrics.taskRows"

# Spark's default, INT96, has no column statistics, which prevents data skipping on timestamp filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Rows are narrow, so a default 128 MB row group would hold millions of them, all read by a single task.
_ROW_GROUP_ROWS = 100_000
_DEFAULT_TASK_ROWS = 250_000

_TIME_ZONE_SETTING = "spark.sql.session.timeZone"
_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00"}
_SESSION_DEFAULTS = {
    _TIME_ZONE_SETTING: "UTC",
    "spark.ui.enabled": "false",
    # Streams checkpoint every micro-batch and run for months, so old checkpoints must be cleaned up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **PARQUET_SETTINGS,
}


def build_session(
    app_name: str = "gridmetrics", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Settings such as master and memory come from ``options`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, which all dates, hours and timestamp strings without an offset use."""
    spark.conf.set(_TIME_ZONE_SETTING, "UTC")


def require_utc(spark: SparkSession) -> None:
    """Raise ``ValueError`` if the session time zone is not UTC, since dates and hours would be shifted."""
    time_zone = spark.conf.get(_TIME_ZONE_SETTING)
    if time_zone not in _UTC_NAMES:
        raise ValueError(
            f"{_TIME_ZONE_SETTING} is {time_zone}; call gridmetrics.session.use_utc(spark) first"
        )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_row_count(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count`` to limit task size."""
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def set_defaults(spark: SparkSession, values: Mapping[str, str]) -> list[str]:
    """Apply the settings in ``values`` that are not already configured and return their keys."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    return unset_keys


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of the ``with`` block."""
    applied_keys = set_defaults(spark, values)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), *, append: bool = False
) -> None:
    """Write a new Parquet folder or append to an existing one. Never overwrites data."""
    writer = df.write.option("parquet.block.row.count.limit", _ROW_GROUP_ROWS)
    with default_settings(df.sparkSession, PARQUET_SETTINGS):
        writer.parquet(
            path, mode="append" if append else "error", partitionBy=list(partition_by)
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. A local session may leave it unset and fall
    back to a temporary folder that is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_path or _get_local_folder(spark))
    return configured_path or sc.getCheckpointDir()


def _get_local_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="gridmetrics-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Paths are grouped by application so they can expire together."""
    app_folder = f"gridmetrics-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark).rstrip('/')}/{app_folder}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that multiple steps can read it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Unlike a checkpoint, Parquet supports partition and column pruning and gives the optimizer accurate
    size statistics, so iterative self-joins do not compound size estimates.
    """
    path = new_work_folder(df.sparkSession, "stage")
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
