"""Marker files and directory listings on any file system that Spark can access."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class StoredPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.address = path
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoredPath":
        return StoredPath(self._spark, f"{self.address}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def overlaps(self, other: "StoredPath") -> bool:
        """Return True if the paths are equal or one contains the other."""
        self_prefix = self._as_prefix()
        other_prefix = other._as_prefix()
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def touch(self, content: str = "") -> None:
        """Create a file with optional short text content. Fails if it already exists."""
        with closing(self._system.create(self._path, False)) as file:
            file.write(content.encode())

    def note(self) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path)) as file:
            return file.readAllBytes().decode()

    def move_to(self, target: "StoredPath") -> None:
        """Rename this path. Fails if `target` already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.address} to {target.address}.")

    @contextmanager
    def claimed(self) -> Iterator["StoredPath"]:
        """Yield this path for temporary use and delete it on success. It must not exist yet."""
        if self.exists():
            raise FileExistsError(self.address)
        yield self
        self._system.delete(self._path, True)

    def _as_prefix(self) -> str:
        return str(self._system.makeQualified(self._path)).rstrip("/") + "/"
