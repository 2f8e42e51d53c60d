"""Output directories that tasks write to directly, bypassing Spark's writers.

Each task attempt writes uniquely named files and reports them as rows, which Spark commits as an index.
Readers only open indexed files, so orphaned files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from forumlens.errors import ConfigurationError
from forumlens.sources.files import Location


def resolve_new_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, or raise ``ConfigurationError`` if it already exists."""
    location = Location(spark, path)
    if location.exists():
        raise ConfigurationError(f"{path} exists already; choose a new folder.")
    return location.uri()
