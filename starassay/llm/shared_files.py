"""Direct file I/O from Spark tasks on storage shared by all nodes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader
from typing import BinaryIO
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from starassay.toolkit.files import StoragePath

_BUFFER_BYTES = 2**20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the filesystem Spark resolves it to, so that tasks can use it."""
    return StoragePath(spark, path).qualified_path()


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Split a path returned by ``qualify_path`` into its filesystem and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    if "://" not in path:
        raise ValueError(
            f"{path} names no file system, so it may differ from machine to machine"
        )
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> BinaryIO:
    """Open a file for sequential reading, decompressing it based on its extension."""
    filesystem, fs_path = locate(path)
    return BufferedReader(filesystem.open_input_stream(fs_path), _BUFFER_BYTES)


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file, then rename it, so a failed task leaves no partial file at ``path``."""
    filesystem, fs_path = locate(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
