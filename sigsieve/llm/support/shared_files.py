"""Read and write files directly from tasks, on any file system that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def mounted_path(uri: str) -> str | None:
    """Return the local file system path for a URI, or None for remote storage."""
    if uri.startswith("file:"):
        return "/" + uri.removeprefix("file:").lstrip("/")
    return uri if uri.startswith("/") else None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    path = mounted_path(uri)
    return (fs.LocalFileSystem(), path) if path else fs.FileSystem.from_uri(uri)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    file_system, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    file_system.create_dir(parent_dir)
    temp_path = posixpath.join(parent_dir, f"_{uuid.uuid4().hex}")
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    file_system.move(temp_path, path)
