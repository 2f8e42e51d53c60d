"""Parse and validate exports of a schemaless post store, given as ``(line_id, doc)`` rows of JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    map_filter,
    posexplode_outer,
    schema_of_variant,
    struct,
    to_json,
    transform_values,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from forumlens.functions import patterns
from forumlens.functions.arrays import bind_once
from forumlens.functions.times import from_epoch_seconds, from_time_text
from forumlens.functions.tokens import null_to_empty
from forumlens.operators.posts import STORE_KEY
from forumlens.runtime import checkpoint, with_column_no_pushdown
from forumlens.schemas import RAW_POSTS, require_columns
from forumlens.sources.formats import detect_format, read_posts

# Fields to extract from each document and their SQL types, derived from the raw post schema.
POST_FIELD_TYPES = dict(column.split() for column in RAW_POSTS.split(", "))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, doc)`` rows from a table, or from JSON Lines files by assigning increasing line IDs."""
    if detect_format(spark, path) == "json":
        return spark.read.text(path).selectExpr(
            "monotonically_increasing_id() AS line_id", "value AS doc"
        )
    return read_posts(spark, path, "line_id", "doc")


def _parse_json_strict(doc: Column) -> Column:
    """Parse ``doc`` as a variant, returning null unless the entire text is a single JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is parsed as
    the first element of an array, followed by its hash as a sentinel that must parse as the second element.
    """
    sentinel = xxhash64(doc)
    parsed_array = try_parse_json(
        concat(lit("["), doc, lit(","), sentinel.cast("string"), lit("]"))
    )
    return bind_once(
        parsed_array,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            variant_get(pair, "$[0]", "variant"),
        ),
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, a map of the top-level fields. It is null unless the line is a single valid JSON object."""
    lines = require_columns(lines, "line_id", "doc").select("line_id", "doc")
    return with_column_no_pushdown(
        lines, "fields", _parse_json_strict(col("doc")).try_cast("map<string, variant>")
    )


def _json_type(value: Column) -> Column:
    variant_type = schema_of_variant(value)
    return (
        when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _cast_strict(value: Column, sql_type: str) -> Column:
    """Cast a JSON value, or return null on a type mismatch such as a quoted number. Timestamps accept strings or numbers."""
    if sql_type == "timestamp":
        parsed_timestamp = bind_once(_cast_strict(value, "string"), from_time_text)
        return when(
            _json_type(value) == "number", from_epoch_seconds(value.try_cast("double"))
        ).otherwise(parsed_timestamp)
    return when(schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type))


def _with_rejection_reason(lines: DataFrame) -> DataFrame:
    reason = (
        when(~null_to_empty("doc").rlike(patterns.NON_SPACE), "empty")
        .when(col("fields").isNull(), "not_an_object")
        .when(
            null_to_empty(_cast_strict(col("fields")["post_id"], "string")) == "",
            "no_post_id",
        )
    )
    return (
        _with_parsed_fields(lines)
        .withColumn("reason", reason)
        .withColumn("doc", when(isnotnull("reason"), col("doc")))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its typed post fields, plus a ``reason`` and the original ``doc`` for invalid lines.

    The rejection reasons are ``empty``, ``not_an_object`` and ``no_post_id``. Any other field that
    is missing or has the wrong type is set to null.
    """
    typed_cols = (
        _cast_strict(col("fields")[name], sql_type).alias(name)
        for name, sql_type in POST_FIELD_TYPES.items()
    )
    return _with_rejection_reason(lines).select("line_id", *typed_cols, "reason", "doc")


def validate_documents(lines: DataFrame) -> DataFrame:
    """Like ``validate_lines``, but return a ``fields`` map of all non-null fields, known or not, except the store key.

    Each value is a struct of ``text_value``, ``number_value`` and, for any other type, ``json_value``.
    """

    def to_value_struct(value: Column, json_type: Column) -> Column:
        return struct(
            when(json_type == "string", value.try_cast("string")).alias("text_value"),
            when(json_type == "number", value.try_cast("double")).alias("number_value"),
            when(~json_type.isin("string", "number"), to_json(value)).alias(
                "json_value"
            ),
        )

    non_null_fields = map_filter(
        "fields",
        lambda name, value: (name != STORE_KEY) & (_json_type(value) != "null"),
    )
    fields = transform_values(
        non_null_fields,
        lambda _, v: bind_once(_json_type(v), lambda t: to_value_struct(v, t)),
    )
    return _with_rejection_reason(lines).select(
        "line_id", fields.alias("fields"), "reason", "doc"
    )


def extract_string_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return ``line_id``, ``post_id`` (null for invalid lines) and the given fields as strings for later casting.

    Strings are decoded and whole numbers are formatted as integers. Other values are serialized as JSON.
    """

    def to_string(value: Column) -> Column:
        json_type = _json_type(value)
        int_value = value.try_cast("bigint")
        return (
            when(json_type == "string", value.try_cast("string"))
            .when(
                (json_type == "number") & (int_value == value.try_cast("double")),
                int_value.cast("string"),
            )
            .when(json_type != "null", to_json(value))
        )

    post_id = when(
        isnull("reason"), _cast_strict(col("fields")["post_id"], "string")
    ).alias("post_id")
    string_cols = (
        to_string(col("fields")[name]).alias(name)
        for name in field_names
        if name not in ("line_id", "post_id")
    )
    return _with_rejection_reason(lines).select("line_id", post_id, *string_cols)


def accepted_documents(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``validate_documents``."""
    return validated_df.filter("reason IS NULL").select("line_id", "fields")


def accepted_posts(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``validate_lines`` as posts."""
    return validated_df.filter("reason IS NULL").select("line_id", *POST_FIELD_TYPES)


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_lines``, with their original text and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select("line_id", "reason", "doc")


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the document count, share of documents and first line ID for each top-level field and JSON type."""
    entries = (
        _with_parsed_fields(lines)
        .filter("fields IS NOT NULL")
        .select("line_id", posexplode_outer("fields"))
    )
    # Each document, even {}, has exactly one first entry, so counting those gives the document total in the same pass.
    counts = checkpoint(
        entries.groupBy(
            col("key").alias("field"), _json_type(col("value")).alias("json_type")
        ).agg(
            count("*").alias("n_docs"),
            expr("count_if(coalesce(pos, 0) = 0)").alias("n_first_entries"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    n_objects = counts.agg(F.sum("n_first_entries")).scalar()
    return counts.filter("field IS NOT NULL").select(
        "field",
        "json_type",
        "n_docs",
        (col("n_docs") / n_objects).alias("share"),
        "first_line_id",
    )
