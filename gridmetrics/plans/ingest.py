"""Landing folder plans: table registration, streaming ingestion, validation, archiving and export."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.analytics.panels import preview
from gridmetrics.analytics.uploads import find_invalid_headers, count_overwrite_losses
from gridmetrics.maintenance.landing import Archive, summarize_archive, validate_uploads
from gridmetrics.plans import sql
from gridmetrics.plans.workspace import (
    create_landing_folder,
    create_namespace,
    create_window_folder,
)
from gridmetrics.schemas import CSV_SCHEMA, LONG_NAMES, to_long_names
from gridmetrics.session import new_work_folder
from gridmetrics.sources.landing import (
    BULK_ROWS_PER_FILE,
    export_readings,
    read_landing,
    stream_landing,
)
from gridmetrics.sources.tables import Tables
from gridmetrics.sources.uploads import (
    RestoredLanding,
    get_earliest_uploads,
    get_latest_uploads,
)
from gridmetrics.streaming.intake import start_ingest
from gridmetrics.streaming.runner import AVAILABLE_NOW


def raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landing folder as an external CSV table with the long column names, and read it."""
    return create_namespace(spark).register_raw(create_landing_folder(spark, data_dir))


RAW_TABLE_SCAN_SQL = f"SELECT * FROM {sql.landed_readings()}"


def raw_table_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landing folder as an unquoted, comma-delimited text table with the short column names."""
    return create_namespace(spark).register_raw_text(
        create_landing_folder(spark, data_dir)
    )


RAW_TABLE_SHORT_NAMES_SQL = f"SELECT * FROM {sql.landed_readings(quoted=False)} AS short_names({sql.FIELD_LIST})"


def preview_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary rows of the raw table to check that the landing files are readable."""
    return preview(raw_table_scan(spark, data_dir))


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both external tables, drop and recreate them, and return each listed table's column and row counts."""
    folders = create_landing_folder(spark, data_dir), create_window_folder(
        spark, data_dir
    )
    namespace = create_namespace(spark)
    with namespace.selected():
        namespace.reset(*folders)
        namespace.reset(*folders)
        return reduce(
            DataFrame.union, map(namespace.table_size, namespace.listing()["tables"])
        )


RESET_TABLES_SQL = f"""
    SELECT 'raw_readings' AS table_name, 9 AS column_count, count(*) AS row_count FROM {sql.landed_readings()}
    UNION ALL
    SELECT 'meter_windows', 8, count(*) FROM {sql.WINDOWS}"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each landing file into a typed table once, ignoring later uploads with the same file name."""
    uploads = Tables(spark, data_dir).uploads
    landing = RestoredLanding(spark)
    work_dir = new_work_folder(spark, "ingest")
    readings = stream_landing(spark, landing.path)
    for upload_batch in (
        get_earliest_uploads(uploads),
        get_latest_uploads(uploads, overwrites_only=True),
    ):
        landing.receive(upload_batch)
        start_ingest(
            readings, f"{work_dir}/output", f"{work_dir}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
    return spark.read.schema(CSV_SCHEMA).parquet(f"{work_dir}/output")


STREAM_CSV_INGEST_SQL = f"SELECT * FROM {sql.landed_readings(upload='min')}"


def landing_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded lines that match the reading schema, and return the quarantined lines with a reason."""
    work_dir = new_work_folder(spark, "validation")
    return validate_uploads(
        Tables(spark, data_dir).uploads,
        f"{work_dir}/accepted",
        f"{work_dir}/quarantine",
    ).quarantined


LANDING_VALIDATION_QUARANTINE_SQL = f"""
    SELECT upload_id, line_no, line_text,
           CASE WHEN len(fields) <> 9 THEN 'field_count'
                WHEN list_contains(fields, '') THEN 'missing_value'
                WHEN {sql.parse_timestamp("fields[2]")} IS NULL THEN 'bad_timestamp'
                WHEN len([x FOR x IN numbers[3:] IF isfinite(x)]) < 7 THEN 'bad_number'
                WHEN numbers[4] < 0 OR numbers[9] < 0 OR numbers[8] NOT BETWEEN 0 AND 1 THEN 'out_of_range'
           END AS reason
    FROM (SELECT *, [try_cast(x AS DOUBLE) FOR x IN fields] AS numbers FROM {sql.data_lines("landing_files")})
    WHERE reason IS NOT NULL"""


def landing_header_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with a reordered or missing header, which positional column mapping would silently misread."""
    return find_invalid_headers(Tables(spark, data_dir).uploads)


LANDING_HEADER_FAULTS_SQL = rf"""
    WITH files AS (
        SELECT *, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF regexp_matches(line, '\S')] AS lines,
               regexp_replace(coalesce(lines[1], ''), '^\s+', '') AS first_line,
               string_split(lower(regexp_replace(first_line, '[\x{{feff}}"\s]', '', 'g')), ',') AS names
        FROM landing_files)
    SELECT upload_id, file_name,
           CASE WHEN len(lines) = 0 THEN 'empty'
                WHEN list_sort(names) = {sorted(LONG_NAMES.values())} THEN 'reordered'
                WHEN {sql.parse_timestamp("split_part(first_line, ',', 2)")} IS NOT NULL THEN 'missing'
                ELSE 'unknown' END AS fault,
           first_line, len(lines[2:])::INT AS data_lines
    FROM files WHERE names <> {list(LONG_NAMES.values())}"""


def landing_overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines missed by the stream and by the raw table for each overwritten file."""
    return count_overwrite_losses(Tables(spark, data_dir).uploads)


LANDING_OVERWRITE_LOSSES_SQL = f"""
    WITH reused AS (
        SELECT upload_id, file_name, count(*) OVER same_name AS uploads,
               upload_id = min(upload_id) OVER same_name AS is_first,
               upload_id = max(upload_id) OVER same_name AS is_last
        FROM landing_files WINDOW same_name AS (PARTITION BY file_name) QUALIFY uploads > 1)
    SELECT file_name, uploads, count(DISTINCT line_text) AS lines,
           lines - count(DISTINCT line_text) FILTER (is_first) AS missed_by_stream,
           lines - count(DISTINCT line_text) FILTER (is_last) AS missed_by_table
    FROM {sql.data_lines("landing_files")} JOIN reused USING (upload_id) GROUP BY 1, 2"""


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing folder into the daily Parquet archive (twice, to exercise idempotency) and summarize it."""
    landing_dir = create_landing_folder(spark, data_dir)
    archive = Archive(spark, new_work_folder(spark, "archive"))
    archive.seed(Tables(spark, data_dir).readings)
    archive.load(landing_dir)
    archive.load(landing_dir)
    return summarize_archive(archive.read())


COMPACT_LANDING_FILES_SQL = f"""
    SELECT event_time::DATE AS event_date, meter_id, count(*) AS readings,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM (SELECT meter_id, event_time FROM {sql.READINGS} UNION ALL SELECT meter_id, event_time FROM {sql.LANDED_READINGS})
    GROUP BY ALL"""


def export_readings_csv(
    spark: SparkSession, data_dir: str, rows_per_file: int = BULK_ROWS_PER_FILE
) -> DataFrame:
    """Export all stored readings as landing files of at most ``rows_per_file`` rows, and read them back."""
    export_dir = new_work_folder(spark, "export")
    export_readings(Tables(spark, data_dir).readings, export_dir, rows_per_file)
    return to_long_names(read_landing(spark, export_dir))


EXPORT_READINGS_CSV_SQL = """
    SELECT nullif(meter_id, '') AS meter_id, nullif(ts, '') AS "timestamp", voltage, current_amp AS "current",
           active_pow AS active_power, reactive_pow AS reactive_power, frequency, power_fact AS power_factor,
           total_energy_kwh
    FROM meter_readings"""
