"""Detect file-level upload problems that readers of the landing directory silently ignore."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.analytics.data_quality import data_line_count, extract_data_lines
from gridmetrics.functions.times import parse_timestamp
from gridmetrics.operators.joins import lookup_join
from gridmetrics.schemas import LONG_NAMES
from gridmetrics.session import materialize

# Characters ignored when comparing headers: byte-order marks, quotes and whitespace.
_HEADER_STRIP_PATTERN = r'[\ufeff"\s]'


def find_invalid_headers(uploads: DataFrame) -> DataFrame:
    """Return uploads that do not start with the expected header. Readers skip that line without validating it.

    ``fault`` is 'reordered' if the column order differs (values may load into the wrong columns),
    'missing' if the first line is a reading (which is lost), 'empty' for a blank file, or otherwise 'unknown'.
    """
    actual_names = F.col("names")
    expected_names = F.lit(list(LONG_NAMES.values()))
    fault = (
        F.when(F.col("first_line") == "", "empty")
        .when(F.sort_array(actual_names) == F.sort_array(expected_names), "reordered")
        .when(
            parse_timestamp(
                F.split_part("first_line", F.lit(","), F.lit(2))
            ).isNotNull(),
            "missing",
        )
        .otherwise("unknown")
    )
    return (
        uploads.withColumn("first_line", F.regexp_extract("csv_text", r"\S[^\r\n]*", 0))
        .withColumn(
            "names",
            F.split(
                F.lower(F.regexp_replace("first_line", _HEADER_STRIP_PATTERN, "")), ","
            ),
        )
        .filter(actual_names != expected_names)
        .select(
            "upload_id",
            "file_name",
            fault.alias("fault"),
            "first_line",
            data_line_count().alias("data_lines"),
        )
    )


def count_overwrite_losses(uploads: DataFrame) -> DataFrame:
    """Count the distinct lines each reader misses for every file name uploaded more than once.

    The stream reads only the first upload of a file name, and the raw table reads only the last.
    """
    overwritten_files = (
        uploads.groupBy("file_name")
        .agg(
            F.count("*").alias("uploads"),
            F.min("upload_id").alias("first"),
            F.max("upload_id").alias("last"),
        )
        .filter(F.col("uploads") > 1)
    )
    upload_id = F.col("upload_id")
    return (
        extract_data_lines(
            lookup_join(
                uploads,
                materialize(overwritten_files),
                ["file_name"],
                spread_by="upload_id",
            ),
            *overwritten_files.columns
        )
        .groupBy("file_name", "uploads", "line_text")
        .agg(
            F.max(upload_id == F.col("first")).alias("streamed"),
            F.max(upload_id == F.col("last")).alias("stored"),
        )
        .groupBy("file_name", "uploads")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~F.col("streamed")).alias("missed_by_stream"),
            F.count_if(~F.col("stored")).alias("missed_by_table"),
        )
    )
