"""Upserts that store valid rows and quarantine the rest, so that one bad value does not block a refresh."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from forumlens.operators.conforming import rejection_reason
from forumlens.operators.merging import duplicate_keys
from forumlens.operators.ranking import best_per_key
from forumlens.operators.skew import join_lookup
from forumlens.runtime import materialize, scratch_scope, write_with_metrics
from forumlens.schemas import quoted, require_columns
from forumlens.sources.formats import require_separate_paths, write_table
from forumlens.sources.post_docs import extract_string_fields, read_lines
from forumlens.sources.store import Store

log = logging.getLogger(__name__)

REASON_COLUMN = "quarantine_reason"
COUNT_FIELDS = ("score", "num_comments")


class UpsertResult(NamedTuple):
    """Row counts by outcome for one batch. A superseded row is valid, but a later row has the same key."""

    n_new: int
    n_changed: int
    n_same: int
    n_superseded: int
    n_quarantined: int


def upsert_or_quarantine(
    store: Store,
    updates: DataFrame,
    quarantine_path: str,
    key: str = "post_id",
    order: str | None = None,
) -> UpsertResult:
    """Upsert valid rows, and write invalid rows unchanged to ``quarantine_path`` with a ``REASON_COLUMN``.

    A row is quarantined if its key is null, or if a value can neither be cast nor stored by widening its column.
    Valid rows are deduplicated by key, keeping the row with the greatest value in the ``order`` column, which is not
    stored. Without ``order`` there is no way to choose among duplicates, so all of them are quarantined.

    An existing ``REASON_COLUMN`` is ignored, so corrected quarantine rows can be resubmitted. The quarantine is written
    before the table is modified, and a run that fails between the two steps is safe to retry.
    """
    require_columns(updates, key, *([order] if order else []))
    require_separate_paths(store.spark, store.path, quarantine_path)
    schema = store.read().schema if store.exists() or store.schema else StructType()
    with scratch_scope():
        payload = updates.drop(REASON_COLUMN, *([order] if order else []))
        reason = when(isnull(key), f"no {key}").otherwise(
            rejection_reason(payload, schema, fixed=[key])
        )
        validated = materialize(updates.withColumn(REASON_COLUMN, reason))
        if not order:
            validated = _flag_duplicate_keys(validated, key)
        _, metrics = write_with_metrics(
            lambda df: write_table(
                df.filter(isnotnull(REASON_COLUMN)), quarantine_path
            ),
            validated,
            n_rows=count("*"),
            n_quarantined=count(REASON_COLUMN),
        )
        accepted = validated.filter(isnull(REASON_COLUMN)).drop(REASON_COLUMN)
        if order:
            accepted = best_per_key(accepted, [key], struct(quoted(order))).drop(order)
        counts = store.upsert_with_tally(accepted, key)
    result = UpsertResult(
        *counts,
        metrics.n_rows - metrics.n_quarantined - sum(counts),
        metrics.n_quarantined,
    )
    log.info(
        "Upserted into %s: %d new, %d changed, %d unchanged, %d superseded, %d quarantined",
        store.path,
        *result,
    )
    return result


def upsert_export(
    store: Store,
    export_path: str,
    quarantine_path: str,
    fields: Sequence[str] = COUNT_FIELDS,
) -> UpsertResult:
    """Upsert the given ``fields`` of a schemaless export into the store, using each post's last valid line.

    Values are validated against the store's schema, so a count may arrive as ``5``, ``5.0`` or ``"5"``. Fields not in
    the schema are stored as strings, and fields missing from a line are null. Quarantined rows keep their ``line_id``.
    """
    require_separate_paths(store.spark, export_path, quarantine_path)
    updates = extract_string_fields(read_lines(store.spark, export_path), fields)
    return upsert_or_quarantine(store, updates, quarantine_path, order="line_id")


def _flag_duplicate_keys(validated: DataFrame, key: str) -> DataFrame:
    """Set a quarantine reason on valid rows with duplicate keys. If there are none, only the keys are shuffled."""
    duplicates = duplicate_keys(validated.filter(isnull(REASON_COLUMN)), key)
    duplicates = materialize(
        duplicates.select(key, lit(f"{key} repeats").alias("_repeats"))
    )
    if duplicates.isEmpty():
        return validated
    flagged = join_lookup(validated, duplicates, key, "left").withColumn(
        REASON_COLUMN, coalesce(REASON_COLUMN, "_repeats")
    )
    return materialize(flagged.select(*map(quoted, validated.columns)))
