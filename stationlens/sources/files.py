"""Minimal file utilities built on the Hadoop FileSystem API. They work on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """File system operations on paths relative to a base folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self / name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._hadoop_path(self / name))
            if self.has(name)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def create(self) -> None:
        self._system.mkdirs(self._hadoop_path(self.path))

    def discard_at_exit(self) -> None:
        """Mark a scratch folder created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._hadoop_path(self.path))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small text file atomically by renaming a temporary file. Return False if it already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._system.rename(temp_path, target_path)
