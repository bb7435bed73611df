"""Builders for synthetic test readings, DataFrames and CSV files."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmetrics.schemas import FIELDS
from gridmetrics.sources.tables import TABLE_SCHEMAS
from tests.awkward import HEADER, START


def at_minute(minutes: float) -> datetime:
    """Return the naive UTC datetime ``minutes`` after ``START``."""
    return START + timedelta(minutes=minutes)


def reading(minutes: float, **fields: object) -> dict:
    """Build a valid reading for meter A with no arrival delay. ``fields`` overrides the defaults."""
    event_time = at_minute(minutes).replace(tzinfo=timezone.utc)
    defaults = dict(
        zip(
            FIELDS,
            ["A", event_time.isoformat(), 230.0, 5.0, 1000.0, 100.0, 50.0, 0.9, 1.0],
            strict=True,
        )
    )
    return {
        "file_id": 1,
        "gateway_id": 1,
        "landed_at": event_time,
        **defaults,
        **fields,
    }


def make_df(spark: SparkSession, rows: Sequence[tuple | dict], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Naive datetimes are UTC, regardless of the system time zone."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def readings(spark: SparkSession, rows: Sequence[dict], first_id: int = 0) -> DataFrame:
    """Create a ``meter_readings`` DataFrame with sequential reading IDs in input order."""
    records = [
        {"reading_id": reading_id, **row}
        for reading_id, row in enumerate(rows, first_id)
    ]
    return make_df(spark, records, TABLE_SCHEMAS["meter_readings"])


def sites(spark: SparkSession, **node_by_meter: int | None) -> DataFrame:
    """Create a ``meter_sites`` DataFrame in which every meter has a 10 A fuse."""
    rows = [
        (meter, node, "home", "flat", 10.0) for meter, node in node_by_meter.items()
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["meter_sites"])


def write_landing_file(landing_dir: Path, file_name: str, *rows: dict) -> None:
    """Atomically write readings to a single CSV file in the landing directory."""
    lines = [
        ",".join("" if row[field] is None else str(row[field]) for field in FIELDS)
        for row in rows
    ]
    landing_dir.mkdir(parents=True, exist_ok=True)
    temp_path = landing_dir / f".{file_name}"
    temp_path.write_text("\n".join([HEADER, *lines]))
    temp_path.replace(landing_dir / file_name)
