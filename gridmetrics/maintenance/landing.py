"""Strict validation of landed CSV files and ingestion into the Parquet archive."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.analytics.data_quality import (
    data_line_count,
    extract_data_lines,
    validate_lines,
)
from gridmetrics.analytics.readings import with_event_time
from gridmetrics.schemas import FIELDS, READING_SCHEMA
from gridmetrics.session import materialize, write_parquet
from gridmetrics.sources.landing import stream_landing
from gridmetrics.sources.versioned import AppendTable
from gridmetrics.streaming.runner import AVAILABLE_NOW, for_each_batch


class ValidationResult(NamedTuple):
    """The stored accepted and quarantine tables, which together contain every validated line."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_uploads(
    uploads: DataFrame, accepted_path: str, quarantine_path: str
) -> ValidationResult:
    """Write valid lines to a typed table and quarantine invalid lines with their reason.

    Returns both stored tables. Raises if their combined row count differs from the uploads' data line count.
    """
    spark = uploads.sparkSession
    reason = F.col("reason")
    # Upload sizes can be heavily skewed, so rebalance the lines before parsing.
    validated = materialize(
        validate_lines(extract_data_lines(uploads).hint("rebalance"))
    )
    write_parquet(
        validated.filter(reason.isNull()).select("upload_id", "line_no", *FIELDS),
        accepted_path,
    )
    write_parquet(
        validated.filter(reason.isNotNull()).select(
            "upload_id", "line_no", "line_text", reason
        ),
        quarantine_path,
    )

    result = ValidationResult(
        spark.read.parquet(accepted_path), spark.read.parquet(quarantine_path)
    )
    expected_count = uploads.agg(F.sum(data_line_count())).first()[0] or 0
    stored_count = result.accepted.count() + result.quarantined.count()
    if stored_count != expected_count:
        raise RuntimeError(
            f"the uploads hold {expected_count} data lines, but {stored_count} were accepted or quarantined"
        )
    return result


class Archive:
    """The Parquet history of readings, partitioned by event date; null dates have their own partition.

    Each row records its source file. Version 0 of the table holds history that predates the
    archive, and every load of the landing folder adds a version.
    """

    _SCHEMA = (
        f"{READING_SCHEMA}, event_time timestamp, source_file string, event_date date"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = AppendTable(
            spark, path, self._SCHEMA, partition_by=["event_date"]
        )
        self._loaded_files = f"{path}/_loaded_files"

    def read(self) -> DataFrame:
        """Return all archived readings with their ``event_time``, ``event_date`` and ``source_file``."""
        return self._table.read()

    def seed(self, readings: DataFrame) -> None:
        """Initialize the archive with existing readings. Must be called before the first load."""
        self._append(
            0, readings.select(*FIELDS, F.lit(None).cast("string").alias("source_file"))
        )

    def load(self, landing_path: str) -> None:
        """Incrementally load new landing files. The streaming checkpoint tracks which files are already loaded."""
        stream = stream_landing(self._spark, landing_path)
        readings = stream.withColumn("source_file", F.col("_metadata.file_name"))

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            self._append(batch_id + 1, batch)

        for_each_batch(
            readings, append_batch, self._loaded_files, AVAILABLE_NOW
        ).awaitTermination()

    def _append(self, version: int, readings: DataFrame) -> None:
        dated_readings = with_event_time(readings).withColumn(
            "event_date", F.to_date("event_time")
        )
        # Rebalancing compacts a small date partition into one file and splits a large one into evenly sized files.
        self._table.publish(dated_readings.hint("rebalance", "event_date"), version)


def summarize_archive(archived: DataFrame) -> DataFrame:
    """Return the archived reading count and the first and last event time per event date and meter."""
    return archived.groupBy("event_date", "meter_id").agg(
        F.count("*").alias("readings"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
