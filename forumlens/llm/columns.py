"""Helpers for reading and passing through input columns with arbitrary names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

from forumlens.schemas import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def word_count(name: str) -> Column:
    return regexp_count(sanitize_text(name), lit(WORD)).cast("long")


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a direct Parquet scan, whose metadata column gives each row's file and index."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``extra_columns`` without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def unpack_columns(packed: DataFrame, *result_columns: str) -> DataFrame:
    """Select the original columns followed by ``result_columns``, which replace any originals of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in names), *result_columns
    )
