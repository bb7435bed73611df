"""Versioned Parquet tables in which each write adds an immutable, numbered folder.

A write is staged in a hidden folder and then renamed to ``version=<n>``. Commits are therefore
atomic and idempotent: a job that retries an already committed version after a crash skips it.
Each table requires a single writer at a time and a file system with atomic folder renames, such as HDFS.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridmetrics.operators.joins import fits_broadcast
from gridmetrics.session import write_parquet
from gridmetrics.sources.folders import Folder, OwnedFolder

# The partition name that Spark uses for null values.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """Base class for tables stored as version folders. Subclasses define which versions make up the contents."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._last_published: int | None = None

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions in ascending order, optionally only those below ``before``."""
        all_versions = map(int, self._folder.partition_values("version"))
        return sorted(
            version for version in all_versions if before is None or version < before
        )

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` exists."""
        return not self._folder.is_file() and self._version_folder(version).exists()

    def next_version(self) -> int:
        """Return the next version number. The writer caches its last commit to avoid listing the folder."""
        latest_version = (
            max(self.versions(), default=-1)
            if self._last_published is None
            else self._last_published
        )
        return latest_version + 1

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> bool:
        """Commit ``df`` as ``version`` (default: the next). Return False if that is already the latest version.

        ``check`` validates the staged rows before they become visible and can raise to abort the commit.
        """
        return self._publish(version, lambda folder: self._write(df, folder, check))

    def _publish(self, version: int | None, write_fn: Callable[[Folder], None]) -> bool:
        latest_version = self.next_version() - 1
        version = latest_version + 1 if version is None else version
        if version == latest_version:
            return False
        if version < latest_version:
            raise ValueError(
                f"{self._folder} is at version {latest_version} and cannot go back to {version}"
            )
        folder = self._make_folder(self._version_folder(version), write_fn)
        self._last_published = version
        self._after_publishing(folder)
        return True

    def _make_folder(
        self, target: Folder, write_fn: Callable[[Folder], None]
    ) -> OwnedFolder:
        folder = OwnedFolder(self._spark, f"{self._folder}/_pending")
        try:
            write_fn(folder)
        except Exception:
            folder.discard()
            raise
        folder.move_to(target)
        return folder

    def _write(
        self, df: DataFrame, folder: Folder, check: Callable[[DataFrame], None] | None
    ) -> None:
        write_parquet(self._layout(df), str(folder), self._partition_by)
        if check:
            check(self._read([str(folder)]))

    def _layout(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names)

    def _after_publishing(self, folder: OwnedFolder) -> None:
        """Post-commit cleanup hook, called once ``folder`` is visible to readers."""

    def _version_folder(self, version: int) -> Folder:
        return self._folder / f"version={version}"

    def _read(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(*columns).limit(0)
        return self._scan(paths, self._schema).select(*self._schema.names)

    def _scan(
        self, paths: Collection[str], schema: StructType | str, **options: str
    ) -> DataFrame:
        """Read ``paths``, failing on corrupt or missing files regardless of session settings to avoid losing state."""
        reader = self._spark.read.schema(schema).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False, **options
        )
        return reader.parquet(*paths)


class _CompactingTable(VersionedTable):
    """A table whose small versions are periodically compacted into a ``folded=<latest version>`` folder.

    Reads combine the compacted folders with any later versions. The writer deletes only superseded folders that it
    wrote itself, and does so one compaction later, giving in-flight reads a full compaction interval to finish.
    """

    FOLD_EVERY: int

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self._superseded: list[OwnedFolder] = []
        self._next_superseded: list[OwnedFolder] = []

    def _folds(self, before: int | None = None) -> list[int]:
        compactions = map(int, self._folder.partition_values("folded"))
        return sorted(
            version for version in compactions if before is None or version < before
        )

    def _unfolded(
        self, compactions: Sequence[int], before: int | None = None
    ) -> list[int]:
        return [
            version
            for version in self.versions(before)
            if not compactions or version > compactions[-1]
        ]

    def _with_versions(
        self, compactions: Sequence[int], versions: Sequence[int]
    ) -> DataFrame:
        """Read the given compactions and versions, including the ``version`` that wrote each row."""
        schema = StructType([*self._schema, StructField("version", LongType())])
        base = str(self._folder)
        dfs = [
            self._scan(
                [f"{base}/{kind}={number}" for number in numbers], schema, basePath=base
            ).select(*schema.names)
            for kind, numbers in (("folded", compactions), ("version", versions))
            if numbers
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self._read([]).withColumn("version", F.lit(0))
        )

    def _after_publishing(self, folder: OwnedFolder) -> None:
        self._next_superseded.append(folder)
        compactions = self._folds()
        versions = self._unfolded(compactions)
        if len(versions) >= self.FOLD_EVERY:
            self._fold(compactions, versions)

    def _fold(self, compactions: Sequence[int], versions: Sequence[int]) -> OwnedFolder:
        df = self._folded_rows(compactions, versions).hint(
            "rebalance", *self._partition_by
        )
        target = self._folder / f"folded={versions[-1]}"
        compacted_folder = self._make_folder(
            target, lambda folder: write_parquet(df, str(folder), self._partition_by)
        )
        for folder in self._superseded:
            folder.discard()
        self._superseded, self._next_superseded = self._next_superseded, []
        return compacted_folder

    def _folded_rows(
        self, compactions: Sequence[int], versions: Sequence[int]
    ) -> DataFrame:
        raise NotImplementedError


class AppendTable(_CompactingTable):
    """An append-only table. Each compaction merges the versions since the previous compaction into a few files."""

    FOLD_EVERY = 256

    def read(self, before: int | None = None) -> DataFrame:
        """Read the rows of all versions, or only of versions below ``before``."""
        compactions = self._folds()
        df = self._with_versions(compactions, self._unfolded(compactions))
        return (df if before is None else df.filter(F.col("version") < before)).select(
            *self._schema.names
        )

    def _folded_rows(
        self, compactions: Sequence[int], versions: Sequence[int]
    ) -> DataFrame:
        return self._with_versions([], versions)


class UpsertTable(_CompactingTable):
    """A merge-on-read table. Each version upserts rows by key, so only changes need to be written.

    Each compaction writes a full snapshot of the table, filtered by ``retain``.
    """

    FOLD_EVERY = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        retain: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, schema)
        self._key = list(key)
        self._retain = retain

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest rows per key, optionally limited to versions below ``before`` and keys in ``among``.

        The size of the key set is checked first. If it can be broadcast, other keys are filtered out in the scan stage.
        """
        compactions = self._folds(before)[-1:]
        versions = self._unfolded(compactions, before)
        df = self._with_versions(compactions, versions)
        if among is not None and (compactions or versions):
            keys_df = among.select(*self._key)
            keys_df = (
                F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.distinct()
            )
            df = df.join(keys_df, self._key, "semi")
        return (
            self._newest(df) if len(compactions) + len(versions) > 1 else df
        ).select(*self._schema.names)

    def read_where(self, condition: Column, before: int | None = None) -> DataFrame:
        """Read the current rows matching ``condition``. Only keys that match in some version are deduplicated."""
        compactions = self._folds(before)[-1:]
        candidates_df = self._with_versions(
            compactions, self._unfolded(compactions, before)
        ).filter(condition)
        return self.read(before, candidates_df).filter(condition)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(F.desc("version"))
        )
        return (
            df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
        )

    def _fold(self, compactions: Sequence[int], versions: Sequence[int]) -> OwnedFolder:
        compacted_folder = super()._fold(compactions, versions)
        self._next_superseded.append(compacted_folder)
        return compacted_folder

    def _folded_rows(
        self, compactions: Sequence[int], versions: Sequence[int]
    ) -> DataFrame:
        return self._retain(
            self._newest(self._with_versions(compactions[-1:], versions))
        )


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot that replaces the previous one.

    A long-running writer deletes its own old snapshots but retains the last few for in-flight
    reads. Snapshots from earlier runs are not deleted.
    """

    KEPT_VERSIONS = 10

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self._written: list[OwnedFolder] = []

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally below version ``before``. The result is empty if there is none."""
        return self._read(
            [
                str(self._version_folder(version))
                for version in self.versions(before)[-1:]
            ]
        )

    def _after_publishing(self, folder: OwnedFolder) -> None:
        self._written.append(folder)
        if len(self._written) > self.KEPT_VERSIONS:
            self._written.pop(0).discard()


class Manifest(NamedTuple):
    """The state of a :class:`DailyTable`: the active versions of each daily partition, plus writer metadata."""

    days: dict[str, list[int]]
    notes: dict


class DailyTable(VersionedTable):
    """A table partitioned by the UTC date of ``time_column``. A version can overwrite or append to partitions.

    Each version includes a manifest of the whole table, so readers never open superseded files.
    """

    _MANIFEST = "_manifest.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        day_column: str = "day",
    ):
        super().__init__(spark, path, schema, partition_by=[day_column])
        self._day_column = day_column
        self._day = F.to_date(time_column)

    def manifest(self) -> Manifest:
        """Return the manifest of the latest version."""
        latest = self.versions()[-1:]
        if not latest:
            return Manifest({}, {})
        return Manifest(
            **json.loads(self._version_folder(*latest).read_text(self._MANIFEST))
        )

    def read(
        self,
        days: Collection[date | str] | None = None,
        manifest: Manifest | None = None,
    ) -> DataFrame:
        """Read all partitions, or only those in ``days``, as of ``manifest`` (default: the latest)."""
        versions_by_day = (manifest or self.manifest()).days
        base = str(self._folder)
        selected_days = sorted(
            versions_by_day.keys()
            if days is None
            else versions_by_day.keys() & map(str, days)
        )
        paths = [
            f"{base}/version={version}/{self._day_column}={day}"
            for day in selected_days
            for version in versions_by_day[day]
        ]
        return (
            self._scan(paths, self._schema, basePath=base).select(*self._schema.names)
            if paths
            else self._read([])
        )

    def read_attached(self, name: str, schema: str) -> DataFrame:
        """Read the attached table ``name`` across all versions."""
        base = str(self._folder)
        paths = [f"{base}/version={version}/{name}" for version in self.versions()]
        return (
            self._scan(paths, schema)
            if paths
            else VersionedTable(self._spark, base, schema)._read([])
        )

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
        *,
        replacing: Collection[str] | None = None,
        notes: Mapping | None = None,
        attached: Mapping[str, DataFrame] | None = None,
    ) -> bool:
        """Clear the partitions in ``replacing`` (default: those present in ``df``) and append ``df``.

        The ``notes`` metadata and the small ``attached`` tables are committed atomically with the data.
        """

        def write_version(folder: Folder) -> None:
            self._write(df, folder, check)
            written_days = folder.partition_values(self._day_column)
            previous = self.manifest()
            replaced_days = set(written_days if replacing is None else replacing)
            days = {
                day: versions
                for day, versions in previous.days.items()
                if day not in replaced_days
            }
            new_version = self.next_version() if version is None else version
            days |= {day: [*days.get(day, []), new_version] for day in written_days}
            folder.write_text(
                self._MANIFEST,
                json.dumps(
                    {"days": days, "notes": {**previous.notes, **(notes or {})}}
                ),
            )
            for name, attached_df in (attached or {}).items():
                write_parquet(attached_df, str(folder / name))

        return self._publish(version, write_version)

    def _layout(self, df: DataFrame) -> DataFrame:
        data_columns = [name for name in self._schema.names if name != self._day_column]
        partition_column = (
            self._day_column
            if self._day_column in df.columns
            else self._day.alias(self._day_column)
        )
        return df.select(*data_columns, partition_column)
