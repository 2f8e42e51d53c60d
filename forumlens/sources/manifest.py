"""JSON manifest that stores a folder's read metadata. It is written last and serves as a completion marker."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from forumlens.errors import ForumLensError, MissingInputError
from forumlens.sources.files import Location


def _manifest_path(spark: SparkSession, folder: str) -> Location:
    return Location(spark, f"{folder}/_manifest.json")


def has_manifest(spark: SparkSession, folder: str) -> bool:
    return _manifest_path(spark, folder).is_file()


def write_manifest(spark: SparkSession, folder: str, **facts: Any) -> None:
    _manifest_path(spark, folder).write_bytes(json.dumps(facts).encode())


@contextmanager
def saving(spark: SparkSession, folder: str, **facts: Any) -> Iterator[None]:
    """Invalidate the manifest until a multi-part write succeeds, so readers never see a mix of old and new parts."""
    _manifest_path(spark, folder).write_bytes(b"")
    yield
    write_manifest(spark, folder, **facts)


def read_manifest(
    spark: SparkSession,
    folder: str,
    error_cls: type[ForumLensError] = MissingInputError,
) -> dict[str, Any]:
    """Return the manifest metadata. Raises ``error_cls`` if the folder is missing or only partially written."""
    content = has_manifest(spark, folder) and _manifest_path(spark, folder).read_bytes()
    if not content:
        raise error_cls(f"Nothing complete has been saved at {folder}.")
    return json.loads(content)
