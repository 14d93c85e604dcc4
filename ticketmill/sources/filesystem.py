"""File system helpers that use the session's Hadoop config and support any URI Spark can read."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class HadoopPath:
    """A local or remote path. ``fs`` and ``handle`` are its Hadoop ``FileSystem`` and ``Path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.path = path
        self.handle = self._path_class(path)
        self.fs = self.handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.fs.exists(self.handle)

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist.")

    def is_file(self) -> bool:
        return self.fs.isFile(self.handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.fs.getContentSummary(self.handle).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.fs.makeQualified(self.handle).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = self.fs.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or [])

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self.fs.create(self.handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self.fs.open(self.handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
