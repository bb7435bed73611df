"""Reading history jobs: incremental loading of uploads, cleaning for analysts and repair of clock resets."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.analytics.clocks import with_clock_repair
from gridmetrics.analytics.data_quality import (
    clean_readings,
    extract_data_lines,
    with_quarantine_reason,
)
from gridmetrics.analytics.readings import with_event_date
from gridmetrics.operators.series import OrderedSeries
from gridmetrics.session import materialize, stage_to_parquet, write_parquet
from gridmetrics.sources.landing import parse_lines
from gridmetrics.sources.versioned import NULL_DAY_PARTITION, DailyTable

# Every load attaches a manifest of its uploads: the ids reserved for their lines and the date partitions holding them.
_LOADED_UPLOADS = "uploads"
_LOADED_UPLOADS_SCHEMA = (
    "file_name string, upload_id bigint, last_id bigint, days array<string>"
)


def load_uploads(uploads: DataFrame, history: DailyTable) -> int:
    """Load each file's latest upload if it is newer than any already loaded, and return the number of uploads loaded.

    Rows from a superseded upload are removed by rewriting their date partitions. Each upload is assigned the
    next free id range, so ids are stable across loads. A load is committed atomically.
    """
    loaded = history.read_attached(_LOADED_UPLOADS, _LOADED_UPLOADS_SCHEMA)
    latest_loaded = loaded.groupBy("file_name").agg(
        F.max(F.struct("upload_id", "days")).alias("replaced")
    )
    line_count = F.regexp_count("csv_text", F.lit("\n")) + 1
    new_uploads = stage_to_parquet(
        uploads.groupBy("file_name")
        .agg(
            F.max("upload_id").alias("upload_id"),
            F.max_by(line_count, "upload_id").alias("lines"),
        )
        .join(latest_loaded, "file_name", "left")
        .filter(
            F.col("replaced").isNull()
            | (F.col("upload_id") > F.col("replaced.upload_id"))
        )
    )
    upload_count, replaced_days = new_uploads.agg(
        F.count("*"), F.array_distinct(F.flatten(F.collect_set("replaced.days")))
    ).first()
    if not upload_count:
        return 0

    id_ranges = stage_to_parquet(
        _with_last_ids(new_uploads, loaded.agg(F.max("last_id")).first()[0] or 0)
    )
    files = uploads.drop("file_name").join(id_ranges, "upload_id")
    # Upload sizes can be heavily skewed, so rebalance the lines before parsing.
    lines = extract_data_lines(
        files, "file_name", "landed_at", "last_id", "lines"
    ).hint("rebalance")
    gateway_id = F.regexp_extract("file_name", r"^gw([0-9]{1,18})_", 1).try_cast("long")
    id_columns = {
        "reading_id": F.col("last_id") - F.col("lines") + F.col("line_no"),
        "file_id": F.col("upload_id"),
        "gateway_id": F.coalesce(gateway_id, F.lit(0)),
    }
    retained_rows = history.read(replaced_days).join(
        new_uploads.select(F.col("replaced.upload_id").alias("file_id")),
        "file_id",
        "anti",
    )
    new_rows = materialize(
        with_event_date(parse_lines(lines))
        .withColumns(id_columns)
        .select(*retained_rows.columns)
    )

    day_partition = F.coalesce(
        F.col("event_date").cast("string"), F.lit(NULL_DAY_PARTITION)
    )
    upload_days = new_rows.groupBy(F.col("file_id").alias("upload_id")).agg(
        F.collect_set(day_partition).alias("days")
    )
    manifest = id_ranges.join(upload_days, "upload_id", "left").select(
        "file_name", "upload_id", "last_id", "days"
    )
    history.publish(
        retained_rows.union(new_rows).hint("rebalance", "event_date"),
        replacing=replaced_days,
        attached={_LOADED_UPLOADS: manifest},
    )
    return upload_count


def _with_last_ids(new_uploads: DataFrame, id_offset: int) -> DataFrame:
    series = OrderedSeries(
        new_uploads.select("upload_id", "file_name", "lines", F.lit(0).alias("all")),
        ["all"],
        ["upload_id"],
    )
    return series.with_sums(so_far={"last_id": F.col("lines")}).withColumn(
        "last_id", F.col("last_id") + id_offset
    )


class CleanHistory(NamedTuple):
    """The stored cleaned and quarantine tables, which together account for every reading."""

    cleaned: DataFrame
    quarantined: DataFrame


def publish_clean_history(
    readings: DataFrame, cleaned_path: str, quarantine_path: str
) -> CleanHistory:
    """Write the cleaned readings, and quarantine invalid ones unchanged with their ``reason``.

    Returns both stored tables. Raises if the cleaned rows' ``copies`` plus the quarantine count differ from the input count.
    """
    validated = with_quarantine_reason(readings)
    reason = F.col("reason")
    expected_count = readings.count()
    tables = {
        cleaned_path: clean_readings(validated.filter(reason.isNull()), expected_count),
        quarantine_path: validated.filter(reason.isNotNull()).select(
            *readings.columns, reason
        ),
    }
    for path, df in tables.items():
        write_parquet(df, path)
    reader = readings.sparkSession.read
    result = CleanHistory(
        *(reader.schema(df.schema).parquet(path) for path, df in tables.items())
    )

    stored_count = (
        result.cleaned.agg(F.sum("copies")).first()[0] or 0
    ) + result.quarantined.count()
    if stored_count != expected_count:
        raise RuntimeError(
            f"there are {expected_count} readings, but {stored_count} were kept, merged or quarantined"
        )
    return result


def publish_repaired_times(readings: DataFrame, path: str) -> DataFrame:
    """Write every reading once with its clock repair columns, updating ``event_time`` only for confirmed repairs."""
    corrected_time = F.when(F.col("confirmed"), F.col("repaired_time")).otherwise(
        F.col("event_time")
    )
    repaired = with_clock_repair(readings).withColumn("event_time", corrected_time)
    write_parquet(repaired, path)
    return readings.sparkSession.read.schema(repaired.schema).parquet(path)
