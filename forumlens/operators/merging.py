"""Upserts by key, with uniqueness checks and change detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from forumlens.errors import DuplicateKeyError
from forumlens.runtime import broadcast_if_small, is_broadcastable
from forumlens.schemas import quoted


def duplicate_keys(
    df: DataFrame, key: str = "post_id", versioned_by: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n_rows``.

    If ``versioned_by`` is given, ``n_versions`` counts the distinct combinations of those columns. They are
    compared by SHA-256 hash to avoid shuffling the full text.
    """
    count_exprs = [count("*").alias("n_rows")]
    if versioned_by:
        digest = unhex(sha2(to_json(struct(*versioned_by)), 256))
        count_exprs.append(count_distinct(digest).alias("n_versions"))
    return df.groupBy(key).agg(*count_exprs).filter("n_rows > 1")


def require_unique(df: DataFrame, key: str = "post_id") -> None:
    """Raise ``DuplicateKeyError`` if any key occurs more than once."""
    duplicate = duplicate_keys(df, key).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{key} must be unique, but {duplicate[key]!r} has {duplicate.n_rows} rows."
        )


def _full_outer_join(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, returning the sides as ``old`` and ``new`` structs that are null if unmatched."""
    return old.select(key, struct("*").alias("old")).join(
        new.select(key, struct("*").alias("new")), key, "full"
    )


def union_layers(layers: Sequence[DataFrame]) -> DataFrame:
    """Union ``layers`` by column name, allowing missing columns, and record each row's layer index in ``_layer``."""
    indexed_layers = (
        layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers)
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        indexed_layers,
    )


def filter_by_keys(
    df: DataFrame, key_dfs: Sequence[DataFrame], key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose key appears in any of ``key_dfs``, or exclude them with ``how="left_anti"``."""
    return df.join(
        broadcast_if_small(_keys(key_dfs, key)), col(key).eqNullSafe(col("_key")), how
    )


def _keys(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    return reduce(DataFrame.union, (df.select(col(key).alias("_key")) for df in dfs))


def upsert(target: DataFrame, *updates: DataFrame, key: str = "post_id") -> DataFrame:
    """Upsert ``updates`` into ``target`` in order. Every input must have one row per key.

    On a match, the update's columns overwrite the target's, even with null, and other columns are preserved. New keys
    are inserted and new columns are added. If the update keys can be broadcast, unmatched rows of a large target are
    not shuffled.
    """
    if not updates:
        return target
    if is_broadcastable(target) or not is_broadcastable(_keys(updates, key)):
        return _get_latest_values([target, *updates], key)
    upserted = _get_latest_values([filter_by_keys(target, updates, key), *updates], key)
    return upserted.unionByName(
        filter_by_keys(target, updates, key, "left_anti"), allowMissingColumns=True
    )


def _get_latest_values(layers: Sequence[DataFrame], key: str) -> DataFrame:
    """For each key and column, return the value from the last layer that contains both.

    Columns that appear in the same set of layers are aggregated together.
    """
    columns = [c for c in union_layers(layers).columns if c != "_layer"]
    cols_by_layers = {}
    for c in columns:
        cols_by_layers.setdefault(
            tuple(i for i, layer in enumerate(layers) if c in layer.columns), []
        ).append(c)
    agg_exprs, field_paths = [], {}
    for group_id, (layer_ids, group_cols) in enumerate(cols_by_layers.items()):
        precedence = when(col("_layer").isin(*layer_ids), col("_layer"))
        agg_exprs.append(
            max_by(struct(*map(quoted, group_cols)), precedence).alias(f"_{group_id}")
        )
        field_paths |= {c: f"_{group_id}.{quoted(c)}" for c in group_cols}
    return (
        union_layers(layers)
        .groupBy(key)
        .agg(*agg_exprs)
        .select(*(key if c == key else field_paths[c] for c in columns))
    )


def overlaid(
    layers: Sequence[DataFrame],
    updates: DataFrame,
    key: str,
    only_changes: bool = False,
) -> DataFrame:
    """Return the upsert result with a ``_status`` as in ``changes``. ``only_changes`` keeps just new and changed rows.

    The target is given as ``layers`` with a common schema; the first layer that contains a key takes precedence. The
    schema must include every column of ``updates`` with the same type. Layers are joined separately, so bucketed ones
    are not shuffled.
    """
    joined = updates.select(key, struct("*").alias("new"))
    old_cols = [f"old_{i}" for i in range(len(layers))]
    for layer, name in zip(layers, old_cols):
        joined = joined.join(
            layer.select(key, struct("*").alias(name)),
            key,
            "left" if only_changes else "full",
        )

    dtypes = {quoted(name): dtype for name, dtype in updates.dtypes}
    old, new = (
        ", ".join(
            _to_comparable_expr(f"{side}.{name}", dtypes[name]) for name in dtypes
        )
        for side in ("old", "new")
    )
    status_expr = (
        "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'orphan' "
        f"WHEN struct({old}) <=> struct({new}) THEN 'same' ELSE 'changed' END AS _status"
    )
    value_exprs = (
        (
            f"if(new IS NULL, old.{name}, new.{name}) AS {name}"
            if name in dtypes
            else f"old.{name}"
        )
        for name in map(quoted, layers[0].columns)
    )
    merged = joined.withColumn("old", coalesce(*old_cols)).selectExpr(
        *value_exprs, status_expr
    )
    return merged.filter("_status != 'same'") if only_changes else merged


def _to_comparable_expr(column: str, kind: str) -> str:
    """Serialize maps and variants to JSON with microsecond timestamps, since Spark cannot compare them directly."""
    options = "map('timestampFormat', 'y-M-d H:m:s.SSSSSSZ', 'timestampNTZFormat', 'y-M-d H:m:s.SSSSSS')"
    return (
        f"to_json(array({column}), {options})"
        if "map<" in kind or "variant" in kind
        else column
    )


def changes(
    target: DataFrame,
    updates: DataFrame,
    compare_cols: Sequence[str],
    key: str = "post_id",
) -> DataFrame:
    """Preview an upsert, returning each key's ``status`` and, if ``changed``, its ``changed_columns``.

    The other statuses are ``new``, ``same`` and ``orphan`` (the key exists only in ``target``).
    """
    columns = [key, *map(quoted, compare_cols)]
    old, new = col("old"), col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    changed_cols = array(
        *(
            when(is_matched & ~old[name].eqNullSafe(new[name]), name)
            for name in compare_cols
        )
    )
    status = (
        when(old.isNull(), "new")
        .when(new.isNull(), "orphan")
        .when(size("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    return (
        _full_outer_join(target.select(*columns), updates.select(*columns), key)
        .withColumn("changed_columns", array_compact(changed_cols))
        .select(key, status.alias("status"), "changed_columns")
    )
