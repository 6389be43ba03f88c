"""Binary file I/O from within Spark tasks, on storage shared by all executors."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from meterwash.sources.locations import hadoop_path

_BUFFER_BYTES = 1 << 20


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a file or directory, so that any task can resolve it."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def ensure_directory(spark: SparkSession, directory: str) -> str:
    """Create a directory if it does not exist and return its URI from :func:`qualify_path`."""
    file_system, path = hadoop_path(spark, directory)
    file_system.mkdirs(path)
    return qualify_path(spark, directory)


def attempt_file_name(file_index: int) -> str:
    """Return a file name unique to this task attempt. Names sort by partition ID, then by ``file_index``."""
    return f"{TaskContext.get().partitionId():010d}-{file_index:06d}-{uuid.uuid4().hex}"


def open_random_access(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def open_stream(location: str) -> BinaryIO:
    """Open a file for buffered sequential reads of its raw bytes."""
    file_system, path = _resolve_filesystem(location)
    return io.BufferedReader(
        file_system.open_input_stream(path, compression=None), _BUFFER_BYTES
    )


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``location`` on success, so readers never see a partial file."""
    file_system, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )
