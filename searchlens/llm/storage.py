"""Streaming binary file I/O for tasks, on any shared storage that ``pyarrow.fs`` supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from searchlens.sources import files

_BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder, or raise ``FileExistsError`` if it is not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    return files.qualify_path(spark, folder)


def _locate(address: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, path = address.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), address
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(path, safe='/:@')}"
    )


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _locate(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``address`` on success.

    A failed task leaves no visible output, and a retried task overwrites the file from its earlier attempt.
    """
    filesystem, path = _locate(address)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
