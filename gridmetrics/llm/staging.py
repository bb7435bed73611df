"""Intermediate tables materialized in the shared folder to truncate lineage and survive executor loss."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.session import default_settings, new_work_folder, write_parquet
from gridmetrics.sources.folders import OwnedFolder

# Once a table is written, its upstream shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StagedTable:
    """Materializes a DataFrame as Parquet in the shared folder.

    ``rows`` reads it back. ``count`` and the named ``aggregates`` (exposed as ``totals``) are computed from the
    table on first access. An ``Observation`` would avoid that extra job, but in Spark 4.1 it leaves the session
    unable to apply fitted MLlib models.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        spark = df.sparkSession
        self._folder = OwnedFolder(spark, new_work_folder(spark, "corpus"))
        self._measures = [
            expr.alias(name)
            for name, expr in {"count": F.count("*"), **aggregates}.items()
        ]
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            write_parquet(df, str(self._folder))
        self.rows = spark.read.schema(df.schema).parquet(str(self._folder))

    @cached_property
    def totals(self) -> dict[str, int]:
        """The aggregate values by name; 0 for an empty table."""
        return {
            name: value or 0
            for name, value in self.rows.agg(*self._measures).first().asDict().items()
        }

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.totals["count"]

    def discard(self) -> None:
        """Delete the table. DataFrames that depend on it must not be evaluated afterwards."""
        self._folder.discard()
