"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def move_to(self, location: str) -> None:
        """Rename this path to `location`, which must not already exist."""
        target = SharedPath(self._spark, location)
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)


class TemporaryFolder(SharedPath):
    """A randomly named directory under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/haulbook-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def plain_uri(encoded: str) -> str:
    """Normalize a percent-encoded file URI from Spark to the format of `SharedPath.uri`."""
    scheme, host, path, _, _ = urlsplit(encoded)
    return f"{scheme}://{host}{unquote(path)}" if host else f"{scheme}:{unquote(path)}"


def with_ancestors(paths: Iterable[str]) -> set[str]:
    """Return the paths together with all their ancestor directories."""
    return {
        path.rsplit("/", levels_up)[0]
        for path in paths
        for levels_up in range(path.count("/"))
    }
