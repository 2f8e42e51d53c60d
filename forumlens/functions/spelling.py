"""Parse numbers, booleans and timestamps from strings. Parsing is strict, so ``007`` is not a valid number."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from forumlens.functions.times import parse_iso_timestamp

# Integers and numbers follow JSON syntax. Booleans are case-insensitive.
_INTEGER = r"\A-?(0|[1-9]\d*)\z"
_NUMBER = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_BOOLEAN = r"(?i)\A(true|false)\z"


def spelled_integer(text: Column) -> Column:
    """Parse ``text`` as an integer, returning null if it is invalid or overflows 64 bits."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def spelled_number(text: Column) -> Column:
    """Parse ``text`` as the nearest double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER), when(F.abs(number) < math.inf, number))


def spelled_truth(text: Column) -> Column:
    """Parse ``text`` as a boolean, accepting only the full words ``true`` and ``false``."""
    return when(text.rlike(_BOOLEAN), text.try_cast("boolean"))


def spelled_time(text: Column) -> Column:
    """Parse ``text`` as an ISO date or timestamp. Failed casts are slow, so check for a year prefix first."""
    return when(text.rlike(r"\A\d{4}-"), parse_iso_timestamp(text))


# Parser for each supported type, in order of precedence. Each returns null for unparseable text.
TYPE_PARSERS = {
    "bigint": spelled_integer,
    "double": spelled_number,
    "boolean": spelled_truth,
    "timestamp": spelled_time,
}
