"""Top-k, row numbering and median operators that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from forumlens.runtime import (
    broadcast_if_small,
    checkpoint,
    is_broadcastable,
    materialize,
)
from forumlens.schemas import quoted

Order = Sequence[Column | str]

# Maximum k for which Spark applies a window group limit before the shuffle.
_MAX_GROUP_TOP = 1_000
# Maximum global k for which a single task may merge the candidates from all partitions.
_MAX_OVERALL_TOP = 10_000
# Number of tasks whose candidates are combined in each intermediate merge before the final one.
_TASKS_PER_MERGE = 1_000


def best_per_key(
    df: DataFrame, key: Sequence[str], priority: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``priority`` for each key, plus any ``extra_aggs``.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    values = struct(*(quoted(name) for name in df.columns if name not in key))
    aggregated = df.groupBy(*key).agg(
        max_by(values, priority).alias("_best"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    return aggregated.select(
        *(name if name in key else f"_best.{quoted(name)}" for name in df.columns),
        *extra_aggs,
    )


def top_k(
    df: DataFrame, k: int, order_by: Order, per: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, globally or ``per`` group, ranked from 1 in column ``name``."""
    if k > (_MAX_GROUP_TOP if per else _MAX_OVERALL_TOP) and not is_broadcastable(df):
        ranked = number_rows(df, order_by, per, name)
    else:
        candidates = df if per else df.orderBy(*order_by).limit(k)
        ranked = candidates.withColumn(
            name, row_number().over(Window.partitionBy(*per).orderBy(*order_by))
        )
    return ranked.filter(col(name) <= k)


def first_rows(df: DataFrame, k: int, key: str, name: str = "position") -> DataFrame:
    """Return the ``k`` rows with the lowest non-null ``key``, ranked from 1 in column ``name``.

    Intended for wide rows: runs a two-level top-k on the keys alone, then joins back to fetch the full rows.
    """
    keys = df.select(
        key, F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE} AS _merge")
    )
    candidates = (
        top_k(keys, k, [key], per=["_merge"])
        if k <= _MAX_GROUP_TOP
        else number_rows(keys, [key], name="rank")
    )
    top_keys = top_k(candidates.filter(col("rank") <= k).select(key), k, [key])
    # Keys are not necessarily unique, so the cutoff can fall within a group of ties.
    offsets = materialize(
        top_keys.groupBy(key).agg((F.min("rank") - 1).alias("_before"))
    )
    position = col("_before") + row_number().over(Window.partitionBy(key).orderBy(key))
    ranked = df.join(broadcast_if_small(offsets), key).withColumn(name, position)
    return ranked.filter(col(name) <= k).drop("_before")


def number_rows(
    df: DataFrame,
    order_by: Order,
    per: Sequence[str] = (),
    name: str = "position",
    weight: str | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 by ``order_by``, globally or ``per`` group, for groups of any size.

    If ``weight`` names a column of positive weights, its running total replaces the row number. If ``previous``
    names columns, their values from the preceding row are added as a struct called ``previous``.

    Rows are range-partitioned and numbered within each partition. Only the last group of a partition can
    continue into the next, so just one offset row per partition needs to be broadcast.
    """
    window = Window.partitionBy("_range", *per).orderBy(*order_by)
    local_ranks = checkpoint(
        df.repartitionByRange(*per, *order_by)
        .withColumn("_range", spark_partition_id())
        .withColumns(
            {
                name: F.sum(weight or lit(1)).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_previous": lag(_null_safe_key(previous)).over(window),
            }
        )
    )

    row_struct = struct(
        _null_safe_key(per).alias("key"),
        col(name).alias("total"),
        _null_safe_key(previous).alias("row"),
    )
    last_rows = local_ranks.groupBy("_range").agg(F.max(row_struct).alias("last"))
    offsets = last_rows.select(
        lead("_range").over(Window.orderBy("_range")).alias("_to_range"),
        col("last.key").alias("_to_key"),
        F.sum("last.total")
        .over(Window.partitionBy("last.key").orderBy("_range"))
        .alias("_total_before"),
        col("last.row").alias("_row_before"),
    )
    join_condition = (col("_range") == col("_to_range")) & (
        _null_safe_key(per) == col("_to_key")
    )
    return local_ranks.join(broadcast(offsets), join_condition, "left").select(
        *map(quoted, df.columns),
        (col(name) + coalesce("_total_before", lit(0))).alias(name),
        *([coalesce("_previous", "_row_before").alias("previous")] if previous else []),
    )


def _null_safe_key(columns: Sequence[str]) -> Column:
    """Combine columns into a composite key in which nulls compare equal."""
    return struct(*columns) if columns else lit(0)


def count_mean_median(df: DataFrame, per: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``count``, ``mean`` and exact ``median`` of ``value_col``, ignoring nulls."""
    values = df.select(
        _null_safe_key(per).alias("key"), col(value_col).alias("value")
    ).filter("value IS NOT NULL")
    ranked = number_rows(
        values.groupBy("key", "value").count(),
        ["value"],
        ["key"],
        name="through",
        weight="count",
    )
    group_sizes = materialize(ranked.groupBy("key").agg(F.sum("count").alias("size")))
    lower_median = F.expr("min(value) FILTER (WHERE 2 * through >= size)")
    upper_median = F.expr("min(value) FILTER (WHERE 2 * through > size)")
    return (
        ranked.join(broadcast_if_small(group_sizes), "key")
        .groupBy(*(col("key")[name].alias(name) for name in per))
        .agg(
            F.sum("count").alias("count"),
            F.expr("sum(value * count) / sum(count)").alias("mean"),
            ((lower_median + upper_median) / 2).alias("median"),
        )
    )
