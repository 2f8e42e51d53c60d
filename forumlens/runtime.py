"""Shared scratch storage, lineage truncation and size checks for broadcasts and collects."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import array, broadcast, explode

from forumlens.errors import ConfigurationError
from forumlens.sources.files import Location

# Maximum in-memory size of a broadcast table.
BROADCAST_BYTES = "spark.forumlens.broadcastBytes"
# Row count above which a join key is salted.
HOT_KEY_ROWS = "spark.forumlens.hotKeyRows"
# Number of posts per block when a topic model is too large to broadcast.
BLOCK_POSTS = "spark.forumlens.blockPosts"
# Initial on-disk size of each bucket in a keyed table.
BUCKET_BYTES = "spark.forumlens.bucketBytes"
_DEFAULTS = {
    BROADCAST_BYTES: 128 << 20,
    HOT_KEY_ROWS: 1_000_000,
    BLOCK_POSTS: 100_000,
    BUCKET_BYTES: 128 << 20,
}

# Approximate number of times a loop joins the same table, or one of the same size.
_MAX_LOOP_JOINS = 64

_RUN_SCRATCH_DIR = f"forumlens-{uuid.uuid4().hex}"
# Track the path of each materialized DataFrame and the tables owned by the innermost ``scratch_scope``.
_SCRATCH_PATH_BY_DF: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_int_setting(spark: SparkSession, key: str) -> int:
    """Read an integer forumlens setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if checkpoint_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="forumlens-"))
    return checkpoint_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under this run's scratch directory."""
    return f"{_get_shared_dir(spark).rstrip('/')}/{_RUN_SCRATCH_DIR}/{uuid.uuid4().hex[:12]}-{name}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory, invalidating any DataFrames that read from it."""
    (Location(spark, _get_shared_dir(spark)) / _RUN_SCRATCH_DIR).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint that survives executor loss."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table, optionally partitioned by ``partition_by``, and read it back.

    Unlike a checkpoint, the result supports column pruning and has size statistics that can be used
    to choose between broadcast and shuffle joins.
    """
    spark = rows.sparkSession

    def write_and_reload(path: str) -> DataFrame:
        rows.write.parquet(path, partitionBy=partition_by)
        return spark.read.schema(rows.schema).parquet(path)

    return create_scratch_table(spark, write_and_reload)


def create_scratch_table(
    spark: SparkSession, write_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Call ``write_fn`` to write and reload a table at a new scratch path, and register the result as materialized."""
    path = new_scratch_path(spark, "table")
    df = write_fn(path)
    _SCRATCH_PATH_BY_DF[df] = path
    _SCRATCH_SCOPE.get([]).append(df)
    return df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files backing materialized DataFrames. Other DataFrames are ignored."""
    for df in dfs:
        if path := _SCRATCH_PATH_BY_DF.pop(df, None):
            Location(df.sparkSession, path).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables that this thread materializes inside the block and release them on exit.

    Yields a function that materializes a DataFrame in the parent scope so that it outlives the block.
    """
    parent_scope = _SCRATCH_SCOPE.get([])
    current_scope = []

    def materialize_in_parent_scope(rows: DataFrame) -> DataFrame:
        materialized_df = materialize(rows)
        _SCRATCH_SCOPE.get().remove(materialized_df)
        parent_scope.append(materialized_df)
        return materialized_df

    token = _SCRATCH_SCOPE.set(current_scope)
    try:
        yield materialize_in_parent_scope
    finally:
        _SCRATCH_SCOPE.reset(token)
        release_materialized(*current_scope)


def write_with_metrics[T](
    write_fn: Callable[[DataFrame], T], rows: DataFrame, **metrics: Column
) -> tuple[T, Row]:
    """Return the result of ``write_fn(rows)`` and the metrics observed during the write, without an extra job.

    The first action in ``write_fn`` must process every row and must not shuffle, so that retried tasks count only once.
    """
    observation = Observation()
    result = write_fn(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, Row(**observation.get)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to improve cluster utilization, and return their results in order.

    If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a very large value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame, growth: int = 8) -> bool:
    """Check whether ``rows`` is known to fit the broadcast limit, given an in-memory expansion factor of ``growth``."""
    return growth * estimate_size_bytes(rows) <= get_int_setting(
        rows.sparkSession, BROADCAST_BYTES
    )


def is_broadcastable_in_loop(rows: DataFrame) -> bool:
    """Check whether ``rows`` can be broadcast on every iteration, with the limit applied to total driver traffic."""
    return is_broadcastable(rows, growth=8 * _MAX_LOOP_JOINS)


def hint_shuffle_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a lookup table with unique keys, even if Spark would otherwise broadcast it."""
    return lookup_df.hint("shuffle_hash")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast limit; otherwise leave it for a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def hint_broadcast_or_shuffle(lookup_df: DataFrame) -> DataFrame:
    """Hint the join strategy for one of a job's many unique-key lookup tables: broadcast if tiny, otherwise shuffle."""
    return (
        broadcast(lookup_df)
        if is_broadcastable_in_loop(lookup_df)
        else hint_shuffle_join(lookup_df)
    )


def collect_bounded(rows: DataFrame, max_rows: int, table_name: str) -> list[Row]:
    """Collect a config table to the driver, raising if it has too many rows to inline in a query plan."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ConfigurationError(
            f"The {table_name} table has more than {max_rows:,} rows."
        )
    return collected


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits. Large inputs are not shuffled."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if 2 * scan_df.rdd.getNumPartitions() <= parallelism
        else scan_df
    )


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, preventing predicate pushdown from duplicating its expensive expression in downstream filters."""
    return rows.withColumn(name, explode(array(expr)))
