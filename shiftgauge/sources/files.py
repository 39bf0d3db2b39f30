"""Lightweight metadata operations on any Hadoop-compatible file system."""

import ctypes
import json
import sys
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from shiftgauge.errors import SchemaError

# Linux renameat2 arguments: resolve paths against the working directory, and swap them atomically.
_AT_FDCWD, _RENAME_EXCHANGE = -100, 2


class Files:
    """File listing, renaming and JSON I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str) -> str:
        """Return an input path, raising `SchemaError` if it does not exist."""
        if not self.exists(path):
            raise SchemaError(f"{path} does not exist")
        return path

    def mounted(self, path: str) -> str | None:
        """Return the local file system path, or None if it is only accessible through Hadoop."""
        fs, hadoop_path = self._locate(path)
        is_local = fs.getUri().getScheme() == "file"
        return fs.makeQualified(hadoop_path).toUri().getPath() if is_local else None

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the target exists."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def exchange(self, source: str, target: str) -> bool:
        """Atomically swap two files or directories if supported, and return True on success."""
        fs, source_path = self._locate(source)
        renameat2 = sys.platform == "linux" and getattr(
            ctypes.CDLL(None), "renameat2", None
        )
        if not renameat2 or fs.getUri().getScheme() != "file":
            return False
        hadoop_paths = source_path, self._path(target)
        src, dst = (
            Path(fs.makeQualified(path).toUri().getPath()) for path in hadoop_paths
        )
        # Move Hadoop's sidecar checksum files aside, as they would be stale after the swap.
        for checksum_path in (
            path.with_name(f".{path.name}.crc") for path in (src, dst)
        ):
            if checksum_path.exists():
                checksum_path.rename(src.with_name(f".{uuid.uuid4().hex}.crc"))
        return (
            renameat2(_AT_FDCWD, bytes(src), _AT_FDCWD, bytes(dst), _RENAME_EXCHANGE)
            == 0
        )

    def read_json(self, path: str) -> Any:
        """Parse a small JSON document."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, document: Any) -> None:
        """Write a small JSON document, serialising dates in ISO format."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(json.dumps(document, indent=1, default=str).encode())
        finally:
            stream.close()

    def publish_json(self, folder: str, name: str, document: Any) -> None:
        """Atomically create a JSON document, failing if the target already exists."""
        staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        self.write_json(staging_path, document)
        self.rename(staging_path, f"{folder}/{name}")
