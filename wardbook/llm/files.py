"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from wardbook.sources.storage import exists, qualify_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified, percent-encoded URI that tasks can open."""
    return quote(qualify_path(spark, path), safe=":/@")


def resolve_new_output_uri(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Fail if it exists, to prevent overwrites."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    uri = as_uri(spark, path)
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    return uri


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def publish(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` once the write completes.

    A failed task leaves a hidden temporary file behind, and its retry writes the file again.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    tmp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(tmp_path, f"{folder}/{name}")
