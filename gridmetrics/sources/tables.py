"""Readers for a deployment's source tables, each stored as a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.schemas import READING_SCHEMA
from gridmetrics.session import use_utc
from gridmetrics.sources.folders import UNLIMITED_FILE_AGE_OPTIONS
from gridmetrics.sources.versioned import DailyTable

# Stored timestamps are timezone-naive UTC values; declaring them as timestamp reads them as UTC.
TABLE_SCHEMAS = {
    "meter_readings": f"reading_id bigint, file_id bigint, gateway_id bigint, landed_at timestamp, {READING_SCHEMA}",
    "landing_files": "upload_id bigint, file_name string, landed_at timestamp, csv_text string",
    "device_samples": (
        "sample_id bigint, meter_no bigint, epoch_seconds double, voltage double, current_amp double, "
        "load_factor double, reactive_ratio double, frequency double"
    ),
    "energy_counters": "meter_id string, total_energy_kwh double",
    "meter_sites": "meter_id string, node_id bigint, site_class string, tariff_code string, fuse_amp double",
    "grid_nodes": "node_id bigint, parent_id bigint, node_kind string, rated_kw double",
    "tamper_reviews": "review_id bigint, meter_id string, reviewed_day date, tampered boolean",
    "tariff_rates": (
        "rate_id bigint, tariff_code string, valid_from date, from_hour int, to_hour int, price_per_kwh double"
    ),
}


class Tables:
    """Reader for the source tables in a folder. Creating an instance sets the session time zone to UTC."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    @property
    def readings(self) -> DataFrame:
        """All ingested CSV records, with their source file and gateway.

        The table is either plain Parquet or a :func:`reading_history_table`, which also has ``event_date``.
        """
        history = reading_history_table(
            self._spark, f"{self._folder}/meter_readings.parquet"
        )
        return (
            history.read() if history.has_version(0) else self._read("meter_readings")
        )

    def stream_readings(self, **options: str | int) -> DataFrame:
        """Stream readings from Parquet files added to the table's folder, processing each file once."""
        reader = self._spark.readStream.schema(TABLE_SCHEMAS["meter_readings"]).options(
            **UNLIMITED_FILE_AGE_OPTIONS | options
        )
        return reader.parquet(f"{self._folder}/meter_readings.parquet")

    @property
    def uploads(self) -> DataFrame:
        """Raw CSV files uploaded by gateways, one row per upload."""
        return self._read("landing_files")

    @property
    def samples(self) -> DataFrame:
        """Raw, unrounded device samples."""
        return self._read("device_samples")

    @property
    def counters(self) -> DataFrame:
        """Each meter's saved energy counter."""
        return read_counters(self._spark, f"{self._folder}/energy_counters.parquet")

    @property
    def sites(self) -> DataFrame:
        """The meter registry, with each meter's site attributes."""
        return self._read("meter_sites")

    @property
    def nodes(self) -> DataFrame:
        """The grid topology as a child-to-parent adjacency list."""
        return self._read("grid_nodes")

    @property
    def verdicts(self) -> DataFrame:
        """Analysts' tamper labels by meter and day."""
        return self._read("tamper_reviews")

    @property
    def rates(self) -> DataFrame:
        """Prices by tariff and local hour."""
        return self._read("tariff_rates")

    def _read(self, table_name: str) -> DataFrame:
        return self._spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            f"{self._folder}/{table_name}.parquet"
        )


def reading_history_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of readings loaded from uploads, with ``line_no`` and partitioned by ``event_date``."""
    schema = f"{TABLE_SCHEMAS['meter_readings']}, line_no int, event_date date"
    return DailyTable(spark, path, schema, "event_date", day_column="event_date")


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved energy counters. Raises on missing files, corrupt files or a schema mismatch.

    The schema is inferred and no file is skipped: an explicit schema or skipped file could silently reset meters to 0.
    """
    counters_df = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    ).parquet(path)
    return counters_df.select("meter_id", "total_energy_kwh")
