"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import SparkSession

# Hadoop's S3 URI schemes, which correspond to `s3:` in PyArrow.
HADOOP_S3_SCHEME_PATTERN = "^s3[an]:"


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, file_system: Any, path_class: Any, path: str) -> None:
        self._file_system = file_system
        self._path_class = path_class
        self._path = path.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> HadoopPath:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        return cls(
            path_class(path).getFileSystem(spark._jsc.hadoopConfiguration()),
            path_class,
            path,
        )

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._file_system, self._path_class, f"{self._path}/{name}")

    @property
    def name(self) -> str:
        return self._path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI for PyArrow, which would treat a path without a scheme as local."""
        return re.sub(
            HADOOP_S3_SCHEME_PATTERN,
            "s3:",
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString(),
        )

    @property
    def _hadoop_path(self) -> Any:
        return self._path_class(self._path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[HadoopPath]:
        """List the entries visible to Spark, sorted by name. Return an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def make_folder(self) -> HadoopPath:
        """Create this directory and its parents if they do not exist."""
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self}")
        return self

    def move_to(self, target: HadoopPath) -> None:
        """Rename this entry to `target`, whose parent must exist."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self} to {target}")

    def claim(self) -> ScratchDirectory:
        """Create this directory, which must not exist, and return a `ScratchDirectory`, the only deletable path type."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        return ScratchDirectory(self._file_system, self._path_class, self._path)


class ScratchDirectory(HadoopPath):
    """A working directory created by this process. The library never deletes any other path."""

    def discard(self) -> None:
        """Recursively delete the directory and its contents."""
        self._file_system.delete(self._hadoop_path, True)
