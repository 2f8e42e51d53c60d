"""Timestamp parsing and date parts. Invalid values return null, and nothing depends on the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    next_day,
    pmod,
    regexp_extract,
    rint,
    substring,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, NumericType, TimestampType

# Larger magnitudes are not seconds; they are usually milliseconds.
MAX_EPOCH_SECONDS = 9.2e9

_SECONDS_PER_DAY = 86_400
_EPOCH_NTZ = "timestamp_ntz'1970-01-01'"
_PLAIN_NUMBER = r"\A-?\d+(\.\d+)?\z"
# An ISO date with an optional time and offset. Group 1 is everything but the offset.
_ISO_TIME = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d+)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return when(
        F.abs(seconds) <= MAX_EPOCH_SECONDS,
        timestamp_micros(rint(seconds * 1e6).cast("bigint")),
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to fractional epoch seconds, rounded to the nearest double."""
    return unix_micros(timestamp) / 1e6


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp. Values without an offset are treated as UTC."""
    timestamp_ntz = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    micros = timestamp_diff("MICROSECOND", expr(_EPOCH_NTZ), timestamp_ntz)
    return timestamp_micros(micros - _offset_minutes(text) * 60_000_000)


def from_time_text(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp from a string in ISO format, epoch seconds or one of ``formats``.

    ``formats`` are Spark datetime patterns. Values without an offset are treated as UTC.
    """
    return coalesce(
        parse_iso_timestamp(text),
        when(text.rlike(_PLAIN_NUMBER), from_epoch_seconds(text.try_cast("double"))),
        *(
            try_to_timestamp(concat(text, lit(" UTC")), lit(f"{pattern} VV"))
            for pattern in formats
        ),
    )


def _offset_minutes(text: Column) -> Column:
    """Return the trailing ``+HH:MM`` or ``-HH:MM`` offset in minutes, or 0 if there is none."""
    hours, minutes = (
        substring(text, start, 2).try_cast("bigint") for start in (-5, -2)
    )
    offset = hours * 60 + minutes
    sign = substring(text, -6, 1)
    separator = substring(text, -3, 1)
    return (
        when(separator != ":", 0)
        .when(sign == "+", offset)
        .when(sign == "-", -offset)
        .otherwise(0)
    )


def parse_timestamp(
    value: Column, data_type: DataType, formats: Sequence[str] = ()
) -> Column:
    """Convert a column of timestamps, dates, epoch seconds or strings to a timestamp column."""
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, NumericType):
        return from_epoch_seconds(value.cast("double"))
    return from_time_text(value.cast("string"), formats)


def to_utc_ntz(timestamp: Column) -> Column:
    """Return the UTC date and time as a ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH_NTZ))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY)) / 3600).cast(
        "int"
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week."""
    return date_sub(next_day(utc_date(timestamp), "Mon"), 7)
