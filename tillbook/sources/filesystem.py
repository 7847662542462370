"""File system operations that work with the cluster's storage backend."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """List the entry names in a folder, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return [
            name for name in names if "=" in name or not name.startswith(("_", "."))
        ]

    def read_json(self, path: str) -> Any:
        """Read a small JSON file."""
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> bool:
        """Atomically create a small JSON file by renaming a temporary file. Return False if ``path`` already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        return not self.exists(path) and self._fs.rename(temp_path, self._path(path))

    def make_scratch(self, folder: str) -> None:
        """Create a new folder and register it for deletion on application exit."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))

    def remove_scratch(self, folder: str) -> None:
        """Delete a folder created by ``make_scratch`` in this run. Any other path is ignored."""
        if self._fs.cancelDeleteOnExit(self._path(folder)):
            self._fs.delete(self._path(folder), True)
