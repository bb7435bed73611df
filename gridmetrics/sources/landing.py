"""Read and write the landing folder, which stores readings as CSV files with a header row.

Fields are mapped by position, regardless of the header. Parsing is permissive: an empty field, missing
field or invalid number becomes null and the rest of the record is kept.

Each record is one line terminated by LF or CRLF. Exports therefore escape embedded line breaks with
U+FDD0, a Unicode noncharacter that does not occur in normal text, and the readers here unescape them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.numeric import parse_number
from gridmetrics.schemas import (
    CSV_DIALECT,
    FIELDS,
    MEASURES,
    TEXT_FIELDS,
    to_long_names,
)
from gridmetrics.session import get_parallelism, set_defaults, use_utc
from gridmetrics.sources.folders import UNLIMITED_FILE_AGE_OPTIONS, Folder

# Rows per gateway file, and rows per bulk file (larger files bring no further benefit).
ROWS_PER_FILE, BULK_ROWS_PER_FILE = 120, 100_000

CSV_OPTIONS = {"header": "true", **CSV_DIALECT}

_READ_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n"}
_STRING_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
_ESCAPE_CHAR = "\ufdd0"
_ESCAPE_SEQUENCES = {
    _ESCAPE_CHAR: f"{_ESCAPE_CHAR}e",
    "\n": f"{_ESCAPE_CHAR}n",
    "\r": f"{_ESCAPE_CHAR}r",
}


def configure_landing_session(spark: SparkSession) -> None:
    """Set the session time zone to UTC and apply small-file tuning where not already configured.

    By default, Spark packs only 32 files into a read task and launches one listing task per file in a batch.
    """
    use_utc(spark)
    small_file_settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
    }
    set_defaults(spark, small_file_settings)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Load all readings in the folder, using the short column names."""
    configure_landing_session(spark)
    return _cast_fields(
        spark.read.schema(_STRING_SCHEMA).options(**_READ_OPTIONS).csv(folder)
    )


def stream_landing(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Stream readings from new files of any age, using the short column names. Each file name is read only once.

    ``options`` are passed to Spark's file source, for example ``maxFilesPerTrigger``.
    """
    configure_landing_session(spark)
    Folder(spark, folder).create()
    return _cast_fields(
        spark.readStream.schema(_STRING_SCHEMA)
        .options(**_READ_OPTIONS | UNLIMITED_FILE_AGE_OPTIONS | options)
        .csv(folder)
    )


def export_readings(
    readings: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Append the nine fields of ``readings`` to a landing folder, with at most ``rows_per_file`` rows per file."""
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    escaped_df = readings.withColumns(
        {name: _replace_all(F.col(name), _ESCAPE_SEQUENCES) for name in TEXT_FIELDS}
    )
    writer = to_long_names(escaped_df).write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
    )
    writer.csv(folder, mode="append")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` with the same rules as a landing file and add its nine fields as columns."""
    fields = F.inline(
        F.array(
            F.from_csv("line_text", _STRING_SCHEMA, {**CSV_DIALECT, "lineSep": "\n"})
        )
    )
    return _cast_fields(lines.select("*", fields))


def _cast_fields(df: DataFrame) -> DataFrame:
    unescape_map = {
        escaped: char for char, escaped in reversed(_ESCAPE_SEQUENCES.items())
    }

    def parse_text(name: str) -> Column:
        # On a CRLF line with missing fields, this field may be last and have a trailing CR.
        field = F.col(name)
        value = F.when(
            field.endswith("\r"),
            F.nullif(F.left(field, F.length(field) - 1), F.lit("")),
        ).otherwise(field)
        return F.when(
            field.contains(_ESCAPE_CHAR), _replace_all(value, unescape_map)
        ).otherwise(value)

    return df.withColumns(
        {
            name: parse_number(name) if name in MEASURES else parse_text(name)
            for name in FIELDS
        }
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
