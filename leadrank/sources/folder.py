"""Directory operations and JSON metadata files, using the Hadoop FileSystem API."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the Spark session.

    Only paths registered with ``claim`` can be deleted, and only paths that do not exist yet can
    be claimed, so this class never deletes data that predates the current run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()
        self._claimed: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        return sorted(self._glob(pattern))

    def first_match(self, pattern: str) -> str | None:
        return next(self._glob(pattern), None)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or directory to its final path in one rename. Fail if the target exists."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise FileExistsError(
                f"could not rename {self / name} to {self / new_name}"
            )

    def write_note(self, name: str, content: Any) -> None:
        """Atomically create a small JSON metadata file. Fail if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_note(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def claim(self, name: str) -> None:
        """Mark ``name`` as owned by this run, unless it already exists."""
        if not self.exists(name):
            self._claimed.add(name)

    def remove_if_claimed(self, name: str) -> bool:
        """Delete ``name`` if this run created it, and return whether it was deleted."""
        if name not in self._claimed:
            return False
        self._claimed.remove(name)
        return self._files.delete(self._at(name), True)

    def _glob(self, pattern: str) -> Iterator[str]:
        depth = pattern.count("/") + 1
        for file_status in self._files.globStatus(self._at(pattern)) or []:
            yield "/".join(file_status.getPath().toString().split("/")[-depth:])

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self / name)
