"""File I/O from within a task, on any filesystem that Arrow supports."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Convert the Hadoop URI for Arrow: Hadoop uses the s3a scheme for S3 and does not percent-encode paths.
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def make_attempt_filename(partition_id: int, suffix: str) -> str:
    """Return a filename that is unique across task attempts. The file is only read if a committed index lists it."""
    return f"{partition_id:06d}-{uuid.uuid4().hex}{suffix}"


def create(directory_uri: str, filename: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(directory_uri)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{filename}", compression=None, buffer_size=1 << 20
    )


def open_for_reading(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
