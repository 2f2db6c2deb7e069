"""File system helpers for tables, supporting any storage that Spark is configured for."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tapeloom.config import STREAM_DEFAULTS


def literal_path(path: str) -> str:
    """Escape glob characters so Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def stream_options(overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Return ``STREAM_DEFAULTS`` with ``overrides`` applied. A per-trigger file limit replaces the byte limit."""
    options = {**STREAM_DEFAULTS, **(overrides or {})}
    if "maxFilesPerTrigger" in options:
        del options["maxBytesPerTrigger"]
    return options


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the absolute path, without a URI scheme."""
        return self._files.makeQualified(self._to_path(self.path)).toUri().getPath()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._to_path(self.path))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def mark(self, name: str) -> None:
        """Create a marker file in this directory. It is empty, so it cannot be partially written."""
        self._files.create(self._child(name), True).close()

    def take(self, path: str) -> None:
        """Move a file or directory on the same file system into this directory, keeping its name."""
        source = self._to_path(path)
        self.create()
        target = self._child(source.getName())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"cannot move {path} into {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a child path. Intended only for paths that the caller has just created."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")
