"""Many-to-one joins on skewed keys."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
)

from forumlens.runtime import (
    HOT_KEY_ROWS,
    broadcast_if_small,
    cached,
    estimate_size_bytes,
    is_broadcastable,
    is_broadcastable_in_loop,
    materialize,
    get_int_setting,
)
from forumlens.schemas import quoted

# Maximum number of salt buckets per key.
MAX_SALTS = 16_384
# Target on-disk partition size for a table that is joined repeatedly.
_TASK_BYTES = 4 << 20


@dataclass(frozen=True)
class HotKeys:
    """Skewed join key values that would overload the partition they hash to.

    ``table`` has one row per hot key, with the number of salt buckets its load requires. Bucket counts
    are powers of two, and ``most_salts`` is the largest.
    """

    table: DataFrame | None = None
    most_salts: int = 1

    @classmethod
    def find(cls, rows: DataFrame, key: str, weight: str | None = None) -> HotKeys:
        """Find keys whose row count or total ``weight`` exceeds the threshold. Broadcastable tables have none."""
        if is_broadcastable(rows):
            return cls()
        threshold = get_int_setting(rows.sparkSession, HOT_KEY_ROWS)
        key_loads = rows.groupBy(col(key).alias("_hot")).agg(
            F.sum(weight or lit(1)).alias("_load")
        )
        n_salts = least(
            F.pow(2, ceil(log2(col("_load") / threshold)) + 1), lit(MAX_SALTS)
        ).cast("int")
        hot_keys = materialize(
            key_loads.filter(col("_load") > threshold).select(
                "_hot", n_salts.alias("_salts")
            )
        )
        max_salt_count = hot_keys.agg(F.max("_salts")).first()[0]
        return cls(hot_keys, max_salt_count) if max_salt_count else cls()

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        extra_keys: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner or left join on ``key`` and ``extra_keys``.

        For hot keys, ``rows`` is salted by row hash and the ``lookup`` row is replicated for every salt
        value. Other keys are joined as usual.
        """
        return (
            self.scatter(rows, key)
            .join(self.copy(lookup, key), [*self.columns(key), *extra_keys], how)
            .drop("_salt")
        )

    def columns(self, key: str) -> list[str]:
        """Return the join columns, including ``_salt`` if there are hot keys."""
        return [key] if self.table is None else [key, "_salt"]

    def scatter(self, rows: DataFrame, key: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        if self.table is None:
            return rows
        hot_keys = self.table.withColumnRenamed("_hot", key)
        rows = rows.withColumn("_salt", pmod(_content_hash(rows), lit(self.most_salts)))
        if is_broadcastable(self.table):
            joined = rows.join(broadcast(hot_keys), key, "left")
        else:
            # Fully salt the hot key lookup so that this join is not skewed itself.
            joined = rows.join(
                hot_keys.withColumn("_salt", _explode_salts(lit(self.most_salts))),
                [key, "_salt"],
                "left",
            )
        # Null keys never match, so their rows can be spread across all salt buckets.
        n_salts = when(col(key).isNull(), self.most_salts).otherwise(
            coalesce("_salts", lit(1))
        )
        return joined.withColumn("_salt", col("_salt") % n_salts).drop("_salts")

    def copy(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each lookup row across all of its key's salt buckets."""
        if self.table is None:
            return lookup
        joined = lookup.join(
            broadcast_if_small(self.table).withColumnRenamed("_hot", key), key, "left"
        )
        return joined.withColumn(
            "_salt", _explode_salts(coalesce("_salts", lit(1)))
        ).drop("_salts")


def _content_hash(rows: DataFrame) -> Column:
    """Hash the entire row, casting maps and variants to strings because Spark cannot hash them."""
    columns = (
        (col(quoted(name)), re.search("map<|variant", dtype))
        for name, dtype in rows.dtypes
    )
    return F.hash(
        *(
            column.cast("string") if unhashable else column
            for column, unhashable in columns
        )
    )


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per ``key``, broadcasting it if small and salting otherwise."""
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), key, how)
    return HotKeys.find(rows, key).join(rows, lookup, key, how=how)


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, hot: HotKeys | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to successive lookup tables without reshuffling or re-sorting ``rows``.

    Neither side passes through the driver unless ``rows`` is small enough to broadcast repeatedly.
    """
    if is_broadcastable_in_loop(rows):
        yield lambda lookup: broadcast(rows).join(lookup, key)
        return
    hot = hot or HotKeys.find(rows, key)
    join_keys = hot.columns(key)
    n_partitions = _estimate_partitions(rows)
    with cached(
        hot.scatter(rows, key)
        .repartition(n_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    ) as cached_df:
        # Populate the cache so that Spark knows its partitioning and plans no further shuffle for it.
        cached_df.count()
        yield lambda lookup: cached_df.join(
            hot.copy(lookup, key).hint("merge"), join_keys
        ).drop("_salt")


def _estimate_partitions(rows: DataFrame) -> int:
    """Choose a partition count from the data size and core count, as Spark does not coalesce cached partitions."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(
        estimate_size_bytes(rows) // _TASK_BYTES,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return n_cores * max(1, math.ceil(n_partitions / n_cores))
