"""Locate tokenizer definitions and broadcast them to the executors."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from forumlens.errors import ConfigurationError, MissingModelError
from forumlens.sources.files import Location

MAX_DEFINITION_BYTES = 64 << 20


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files."
        )
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def share_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON definition so that executors do not need access to the file."""
    file = Location(spark, path)
    if not file.is_file():
        raise MissingModelError(f"There is no tokenizer at {path}.")
    if file.size() > MAX_DEFINITION_BYTES:
        raise ConfigurationError(
            f"{path} is larger than {MAX_DEFINITION_BYTES:,} bytes."
        )
    return spark.sparkContext.broadcast({"definition": file.read_bytes().decode()})
