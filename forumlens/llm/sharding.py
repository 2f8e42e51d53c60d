"""Uniform random shuffle into shards of exact sizes, using only DataFrame operations.

Implements Gustedt, "Efficient Sampling of Random Permutations" (2008). The number of rows each input partition
sends to each shard is sampled first, from the multivariate hypergeometric distribution that a uniform permutation
would give. Each partition then permutes its rows and assigns them to shards by those counts. Rows are exchanged in
a single shuffle, and each shard permutes the rows it receives.

The final permutation is a sort by random key. The key space is split into equal ranges ("lanes"), one per task, so
a few large shards can use any level of parallelism without enlarging the communication matrix.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import pack_columns, unpack_columns
from forumlens.runtime import materialize, new_scratch_path
from forumlens.sources.files import Location

# Maximum size of the communication matrix, which is sampled on the driver and broadcast.
MAX_MATRIX_CELLS = 1 << 24
MAX_SHARDS = 1 << 16
# Maximum number of reduce tasks. One value per task is collected and broadcast.
MAX_LANES = 1 << 20


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard``, from 0 to ``n_shards - 1``, and ``slot``, a contiguous zero-based row index within the shard.

    Shard sizes differ by at most one row, with larger shards first, and every permutation is equally likely.
    The result is deterministic for a given seed and input partitions, even after executor loss. The session's
    shuffle partitions set the number of reduce tasks but do not affect the result.

    Column values are never inspected, so nulls, long texts, duplicates and hot keys need no special handling. Empty
    input returns an empty DataFrame. Other columns pass through unless they share a name with an output column.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ConfigurationError(f"n_shards must lie between 1 and {MAX_SHARDS}.")
    spark = df.sparkSession

    # Materialize before counting, because the counts are only valid for this exact partitioning.
    ranked_df = materialize(
        _permute_locally(pack_columns(df).coalesce(MAX_MATRIX_CELLS // n_shards), seed)
    )
    partition_sizes = dict(sorted(ranked_df.groupBy("sender").count().collect()))
    shard_sizes = _split_evenly(sum(partition_sizes.values()), n_shards)
    matrix = sample_communication_matrix(
        np.array(list(partition_sizes.values()), np.int64), shard_sizes, seed
    )

    end_offsets = (
        {"sender": sender, "ends": counts.cumsum().tolist()}
        for sender, counts in zip(partition_sizes, matrix)
    )
    assigned_df = _assign_shard(
        ranked_df.join(
            _broadcast(spark, end_offsets, "sender int, ends array<long>"), "sender"
        ),
        n_shards,
    )
    return unpack_columns(
        _permute_within_shards(assigned_df, n_shards, seed), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``shuffle_into_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: np.ndarray, shard_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard when shards draw rows uniformly without replacement."""
    rng = np.random.default_rng(seed)
    remaining = partition_sizes.copy()
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    for shard, shard_size in enumerate(shard_sizes):
        matrix[:, shard] = _multivariate_hypergeometric(rng, remaining, shard_size)
        remaining -= matrix[:, shard]
    return matrix


def _multivariate_hypergeometric(
    rng: np.random.Generator, group_sizes: np.ndarray, n: int
) -> np.ndarray:
    """Draw an exact sample for any population size; NumPy's implementation is limited to a billion items.

    Each item is sampled with equal probability, and any shortfall or surplus is corrected the same way, so the final
    ``n`` items are a uniform subset. Each iteration reduces the error to roughly its square root.
    """
    sampled = np.zeros_like(group_sizes)
    while shortfall := n - sampled.sum():
        pool = group_sizes - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _permute_locally(df: DataFrame, seed: int) -> DataFrame:
    """Add ``sender``, the row's partition id, and ``rank``, its index in a random permutation of that partition."""
    keyed_df = df.withColumn("draw", xxhash64(lit(seed), monotonically_increasing_id()))
    # Spark stores the partition id in the upper 31 bits of this id, and the row index in the lower 33.
    rank = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranked_df = keyed_df.sortWithinPartitions("draw").withColumns(
        {"sender": spark_partition_id(), "rank": rank}
    )
    return ranked_df.drop("draw")


def _assign_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` by binary searching for ``rank`` in ``ends``, the source partition's cumulative shard counts."""
    df = df.withColumn("shard", lit(0))
    for bit in reversed(range(n_shards.bit_length())):
        candidate = col("shard") + (1 << bit)
        reaches_bound = try_element_at("ends", candidate) <= col("rank")
        df = df.withColumn(
            "shard", when(reaches_bound, candidate).otherwise(col("shard"))
        )
    return df.drop("ends")


def _permute_within_shards(
    assigned_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Repartition by lane and add ``slot``. Lane sizes are computed up front from only ``sender`` and ``rank``."""
    spark = assigned_df.sparkSession
    n_lanes = math.ceil(
        min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_LANES) / n_shards
    )
    keyed_df = assigned_df.withColumn(
        "draw", xxhash64(lit(seed), "shard", "sender", "rank")
    )
    # Scale the upper 32 bits of the signed key to the shard's lane count, so that lanes preserve key order.
    lane_expr = f"int(shiftright((shiftright(draw, 32) + {1 << 31}) * {n_lanes}, 32))"
    keyed_df = keyed_df.withColumn("lane", expr(f"shard * {n_lanes} + {lane_expr}"))

    rows_per_shard, lane_offsets = Counter(), []
    for lane_id, size in sorted(keyed_df.groupBy("lane").count().collect()):
        lane_offsets.append(
            {"lane": lane_id, "first": rows_per_shard[lane_id // n_lanes]}
        )
        rows_per_shard[lane_id // n_lanes] += size
    index_in_lane = (
        row_number().over(Window.partitionBy("lane").orderBy("draw", "sender", "rank"))
        - 1
    )
    shuffled_df = keyed_df.repartitionById(n_shards * n_lanes, "lane").withColumn(
        "place", index_in_lane
    )
    joined_df = shuffled_df.join(
        _broadcast(spark, lane_offsets, "lane int, first long"), "lane"
    )
    return joined_df.withColumn("slot", col("first") + col("place"))


def _broadcast(spark: SparkSession, records: Iterable[dict], schema: str) -> DataFrame:
    """Broadcast a table of at most ``MAX_MATRIX_CELLS`` values, staged in a file so executors need no Python."""
    path = new_scratch_path(spark, "counts.json")
    Location(spark, path).write_bytes("\n".join(map(json.dumps, records)).encode())
    return broadcast(spark.read.schema(schema).json(path))
