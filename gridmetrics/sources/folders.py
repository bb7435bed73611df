"""Folder operations on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession

# By default, Spark's file source ignores and stops tracking files over a week older than the latest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Folder:
    """A path on a Hadoop file system. ``folder / "name"`` returns a child; ``str(folder)`` returns the path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        if not self.exists():
            self._files.mkdirs(self._path)
        return self

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the immediate ``column=value`` subfolders, sorted lexicographically."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        prefix = f"{column}="
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder. Fails if the file already exists."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move the folder with a single rename. Fails if ``target`` exists, to avoid replacing or nesting in it."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
        self._path = target._path


class OwnedFolder(Folder):
    """A uniquely named folder owned by this process, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the folder, even if it has been moved."""
        self._files.delete(self._path, True)
