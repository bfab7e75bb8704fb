"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around a session's Hadoop file systems. Creates and reads files, but never overwrites or deletes them."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size(self, uri: str) -> int:
        """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
        fs, hadoop_path = self._resolve(unquote(uri))
        return fs.getFileStatus(hadoop_path).getLen()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file, failing if it exists."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, path: str, document: Any) -> None:
        """Create a JSON file, preserving the full precision of doubles."""
        self.write_bytes(path, json.dumps(document).encode())

    def read_json(self, path: str) -> Any:
        """Read a JSON file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
