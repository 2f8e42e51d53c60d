"""Infer the data types of string columns from a full scan of their values.

Spark's built-in schema inference is too lenient: it converts the id ``007`` to 7 and the string ``NaN`` to a
number, and it parses timestamps in the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField, TimestampType

from forumlens.functions.spelling import TYPE_PARSERS
from forumlens.functions.times import to_epoch_seconds
from forumlens.schemas import quoted


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer each column's type: the first of bigint, double, boolean and timestamp to parse all values, else string.

    Null and empty values are ignored, and a column with no other values is inferred as string. Runs in a single
    pass, with each task partially aggregating its rows to a small set of observed types per column.
    """
    cells = df.select(
        posexplode(array(*map(quoted, df.columns))).alias("place", "value")
    )
    type_matches = (
        when(parse(col("value")).isNotNull(), dtype)
        for dtype, parse in TYPE_PARSERS.items()
    )
    distinct_types = collect_set(coalesce(*type_matches, lit("string")))
    observed_types = dict(
        cells.filter("value != ''").groupBy("place").agg(distinct_types).collect()
    )
    return {
        name: _common_type(observed_types.get(position, ()))
        for position, name in enumerate(df.columns)
    }


def _common_type(types: Collection[str]) -> str:
    if set(types) == {"bigint", "double"}:
        return "double"
    return min(types) if len(types) == 1 else "string"


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types returned by ``infer_types``."""
    casts = {
        name: TYPE_PARSERS[dtype](col(quoted(name)))
        for name, dtype in types.items()
        if dtype != "string"
    }
    return df.withColumns(casts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, ``column_type``, the non-null count ``n_values``, min and max.

    ``min_value`` and ``max_value`` are doubles (epoch seconds for timestamps), or null for other non-numeric types.
    """
    stats = df.agg(array(*map(_column_stats, df.schema)).alias("columns"))
    return stats.select(inline("columns"))


def _column_stats(field: StructField) -> Column:
    value = col(quoted(field.name))
    if isinstance(field.dataType, TimestampType):
        numeric_value = to_epoch_seconds(value)
    else:
        numeric_value = (
            value if isinstance(field.dataType, NumericType) else lit(None)
        ).cast("double")
    return struct(
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("column_type"),
        count(value).alias("n_values"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
