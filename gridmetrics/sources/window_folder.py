"""Readers for the window table.

Jobs append files to the window folder. Maintenance compacts those files into daily partitions in the ``_maintained``
subfolder. The table is the union of those partitions and the files not yet compacted, so each window appears
exactly once even while appends and maintenance run concurrently.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.functions.sql_text import sql_text
from gridmetrics.schemas import WINDOW_TABLE_SCHEMA
from gridmetrics.sources.versioned import DailyTable, Manifest

MAINTAINED_SUBFOLDER = "_maintained"
MAINTAINED_SCHEMA = f"{WINDOW_TABLE_SCHEMA}, late_readings bigint, window_date date"
# A new file's modification time is assumed never to precede an existing file's by this much.
FILE_TIME_TOLERANCE = timedelta(minutes=5)


def maintained_window_table(
    spark: SparkSession, folder: str, schema: str = MAINTAINED_SCHEMA
) -> DailyTable:
    """Return the compacted, date-partitioned table within a window folder."""
    return DailyTable(
        spark,
        f"{folder}/{MAINTAINED_SUBFOLDER}",
        schema,
        "window_start",
        day_column="window_date",
    )


def read_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read each window in the folder exactly once, using the eight-column table schema. Missing averages are null."""
    table = maintained_window_table(spark, folder)
    manifest = table.manifest()
    new_df = read_new_windows(spark, folder, manifest)
    return (
        table.read(manifest=manifest).select(*new_df.columns).union(new_df)
        if manifest.days
        else new_df
    )


def read_new_windows(spark: SparkSession, folder: str, manifest: Manifest) -> DataFrame:
    """Read windows from appended files that have not been compacted yet. Other files are not opened."""
    return (
        spark.read.schema(WINDOW_TABLE_SCHEMA)
        .parquet(folder)
        .filter(new_files_condition(manifest))
    )


def new_files_condition(manifest: Manifest) -> str:
    """Build a SQL predicate that selects rows from files not yet compacted.

    The manifest's ``taken`` entry maps recently compacted files to their modification times.
    All older files have already been compacted.
    """
    compacted_files = manifest.notes.get("taken")
    if not compacted_files:
        return "true"
    cutoff_micros = max(compacted_files.values()) - FILE_TIME_TOLERANCE // timedelta(
        microseconds=1
    )
    return (
        f"_metadata.file_modification_time >= timestamp_micros({cutoff_micros}) "
        f"AND _metadata.file_name NOT IN ({', '.join(map(sql_text, sorted(compacted_files)))})"
    )
