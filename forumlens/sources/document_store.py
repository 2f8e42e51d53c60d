"""Storage for schemaless documents, using schema evolution to preserve every field.

Each field is stored in a column named ``doc_<name>``. Because its type can vary between documents, each value is a
struct with one of ``text_value``, ``number_value`` or ``json_value`` set. A batch writes only its own fields, and
schemas are merged on read. Once the store has ``MAX_COLUMNS`` field columns, new fields overflow into the
``other_fields`` map so that unexpected names cannot grow the schema indefinitely. Batch order determines which fields
overflow, but does not affect the result of ``read_field_values``. With a limit of 0, all fields go into the map.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    map_concat,
    map_filter,
    map_keys,
)

from forumlens.sources.store import Store

MAX_COLUMNS = 200

_FIELD_COLUMN_PREFIX = "doc_"
_OVERFLOW_COLUMN = "other_fields"
_FIELD_VALUES_SCHEMA = "line_id bigint, field string, text_value string, number_value double, json_value string"


def column_of(field: str) -> str:
    """Return a field's percent-encoded column name. Uppercase letters are encoded too, as Spark is case-insensitive."""
    return _FIELD_COLUMN_PREFIX + re.sub(
        "[^a-z0-9_]", lambda match: "%" + match[0].encode().hex("%"), field
    )


def append_documents(
    store: Store, documents: DataFrame, max_columns: int = MAX_COLUMNS
) -> None:
    """Append a batch of ``(line_id, fields)`` rows from ``post_docs.accepted_documents``."""
    existing_cols = {
        name
        for name in (store.read().columns if store.exists() else ())
        if name.startswith(_FIELD_COLUMN_PREFIX)
    }
    field_counts = (
        documents.select(explode(map_keys("fields")).alias("field"))
        .groupBy("field")
        .count()
    )
    has_column = col("field").isin(
        [unquote(name.removeprefix(_FIELD_COLUMN_PREFIX)) for name in existing_cols]
    )
    ranked_fields = [
        row.field
        for row in field_counts.orderBy(~has_column, desc("count"), "field").take(
            max_columns + 1
        )
    ]
    batch_column_limit = max(
        max_columns - len(existing_cols - set(map(column_of, ranked_fields))), 0
    )
    promoted_fields = ranked_fields[:batch_column_limit]
    overflow_fields = ranked_fields[batch_column_limit:]

    columns = [
        col("fields")[field].alias(column_of(field)) for field in promoted_fields
    ]
    if overflow_fields:
        columns.append(
            map_filter("fields", lambda field, _: ~field.isin(promoted_fields)).alias(
                _OVERFLOW_COLUMN
            )
        )
    store.append(documents.select("line_id", *columns))


def read_field_values(store: Store) -> DataFrame:
    """Unpivot the stored documents to one row per ``line_id`` and non-null ``field``, flattening the value struct."""
    if not store.exists():
        return store.spark.createDataFrame([], _FIELD_VALUES_SCHEMA)
    stored_df = store.read()
    field_cols = [
        name for name in stored_df.columns if name.startswith(_FIELD_COLUMN_PREFIX)
    ]
    fields = create_map(
        *(
            arg
            for name in field_cols
            for arg in (lit(unquote(name.removeprefix(_FIELD_COLUMN_PREFIX))), name)
        )
    )
    if _OVERFLOW_COLUMN in stored_df.columns:
        fields = coalesce(
            map_concat(
                map_filter(fields, lambda _, value: value.isNotNull()), _OVERFLOW_COLUMN
            ),
            fields,
        )
    exploded_df = stored_df.select("line_id", explode(fields).alias("field", "value"))
    return exploded_df.filter("value IS NOT NULL").select("line_id", "field", "value.*")
