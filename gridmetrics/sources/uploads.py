"""Rebuild a landing folder from the gateway upload log."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.session import new_work_folder
from gridmetrics.sources.folders import Folder

_SAFE_FILE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,200}\.csv")


def get_earliest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the earliest upload for each file name."""
    return uploads.groupBy("file_name").agg(
        F.min_by("csv_text", "upload_id").alias("csv_text")
    )


def get_latest_uploads(
    uploads: DataFrame, *, overwrites_only: bool = False
) -> DataFrame:
    """Return the latest upload for each file name, limited to re-uploaded names if ``overwrites_only`` is set."""
    latest_df = uploads.groupBy("file_name").agg(
        F.max_by("csv_text", "upload_id").alias("csv_text"),
        F.count("*").alias("uploads"),
    )
    return (
        latest_df.filter(F.col("uploads") > 1) if overwrites_only else latest_df
    ).drop("uploads")


class RestoredLanding:
    """A new landing folder for replaying logged uploads, located at ``path`` in the shared folder."""

    def __init__(self, spark: SparkSession):
        self.path = str(Folder(spark, new_work_folder(spark, "landing")).create())

    def receive(self, uploads: DataFrame) -> None:
        """Write each row's ``csv_text``, byte for byte, to its ``file_name``. File names must be unique.

        Spark's writers generate their own file names, so tasks write the files directly. Each file is
        committed atomically by a rename, and task retries are idempotent.
        """
        uri = quote(re.sub("^s3[an]:", "s3:", self.path), safe="/:@")

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
            for batch in batches:
                for name, text in zip(
                    batch["file_name"], batch["csv_text"], strict=True
                ):
                    temp_path = f"{root}/.{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(text.as_buffer())
                    filesystem.move(
                        temp_path, f"{root}/{sanitize_file_name(name.as_py())}"
                    )
                yield batch.select(["file_name"])

        written_df = uploads.select("file_name", "csv_text").mapInArrow(
            write_files, "file_name string"
        )
        written_df.write.save(format="noop", mode="append")


def sanitize_file_name(name: str) -> str:
    """Return ``name`` if it is a safe CSV file name, otherwise a name based on its SHA-256 hash.

    Gateway-supplied names are untrusted: they could cause path traversal or be treated as hidden or compressed files.
    """
    return (
        name
        if _SAFE_FILE_NAME_PATTERN.fullmatch(name)
        else f"{hashlib.sha256(name.encode()).hexdigest()}.csv"
    )
