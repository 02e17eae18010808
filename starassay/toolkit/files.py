"""Hadoop file system utilities for record files, JSON metadata files and managed directories."""

from __future__ import annotations

import json
from contextlib import AbstractContextManager, closing, suppress
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starassay.session import session_settings

# JSON timestamps are UTC, with optional fractional seconds and an optional trailing Z.
_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']"


class StoragePath:
    """A path on shared storage, usually a directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._own_path = self._to_path(path)
        self._system = self._own_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._system.exists(self._child(name))

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self._system.isDirectory(self._own_path)

    def is_unused(self) -> bool:
        """Return whether this path is missing or is an empty directory."""
        return not (
            self._system.exists(self._own_path)
            and self._system.listStatus(self._own_path)
        )

    def qualified_path(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._own_path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._own_path).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob such as ``*.json``, if any."""
        matches = self._system.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_note(self, name: str) -> dict[str, Any]:
        """Read a JSON metadata file, returning ``{}`` if it is missing or partially written."""
        if self.has(name):
            with closing(self._system.open(self._child(name))) as stream, suppress(
                ValueError
            ):
                return json.loads(bytes(stream.readAllBytes()))
        return {}

    def write_note(self, name: str, /, **metadata: Any) -> None:
        """Write a small JSON metadata file, overwriting any existing one."""
        with closing(self._system.create(self._child(name))) as stream:
            stream.write(json.dumps(metadata).encode())

    def add_note(self, name: str, /, **metadata: Any) -> None:
        """Atomically create a JSON metadata file, failing if it already exists."""
        temp_name = f".{uuid4().hex}"
        self.write_note(temp_name, **metadata)
        if self.has(name) or not self._system.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"another job has written {self.path}/{name}")

    def _child(self, name: str) -> Any:
        return self._to_path(f"{self.path}/{name}")


class ManagedFolder(StoragePath):
    """A new, uniquely named directory. The library only ever deletes directories of this kind."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "starassay"
    ) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._system.mkdirs(self._own_path)

    def close(self) -> None:
        """Recursively delete the directory created by this instance."""
        self._system.delete(self._own_path, True)
        self._system.cancelDeleteOnExit(self._own_path)


class TemporaryFolder(ManagedFolder):
    """A ``ManagedFolder`` that is deleted on application exit unless closed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self._system.deleteOnExit(self._own_path)


def infer_format(path: str) -> str:
    """Return ``json`` if the path or glob ends in ``.json`` or ``.json.gz``, else ``parquet``."""
    return "json" if path.rstrip("/").endswith((".json", ".json.gz")) else "parquet"


def read_records(
    spark: SparkSession, path: str, schema: StructType, fmt: str | None = None
) -> DataFrame:
    """Read Parquet or JSON Lines with an explicit schema. By default the path sets the format."""
    with parallel_file_io(spark):
        reader = spark.read.option("timestampNTZFormat", _JSON_TIME_FORMAT)
        return reader.load(path, fmt or infer_format(path), schema)


def parallel_file_io(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark to list and write many small directories using all cores.

    By default, Spark launches one listing task per directory, and writes all directories from a
    single task if their combined size is small.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    return session_settings(spark, settings)
