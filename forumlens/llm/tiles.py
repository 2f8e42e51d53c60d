"""Partitioning for similarity joins: sample values to define cells, then split cells into tiles of bounded size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from forumlens.operators.skew import join_lookup
from forumlens.runtime import materialize


def draw_sample(materialized: DataFrame, col_name: str, size: int) -> pa.Array:
    """Sample up to ``size`` values of a column. Tasks emit about twice that in total, regardless of task count."""
    sampled = materialized.select(col_name).sample(
        min(2 * size / max(materialized.count(), 1), 1.0), seed=0
    )
    return (
        sampled.orderBy(xxhash64(col_name))
        .limit(size)
        .toArrow()[col_name]
        .combine_chunks()
    )


def group_into_tiles(members: DataFrame, block_rows: int) -> GroupedData:
    """Group cell members into tiles so that each candidate pair is compared in exactly one tile.

    ``members`` has the columns ``cell``, ``node`` and ``guest``. Guest-guest pairs need no comparison. Within a
    cell, host (non-guest) rows and guest rows are hashed separately into blocks of about ``block_rows``. A tile
    pairs a block with itself (``side`` is 0) or with another block (``side`` is 1 or 2). A cell that fits in one
    block, including its guest rows, forms a single tile.
    """
    sizes = members.groupBy("cell").agg(
        count_if(~col("guest")).alias("hosts"), count_if("guest").alias("guests")
    )
    oversized_cells = sizes.filter(col("hosts") + col("guests") > block_rows).select(
        "cell",
        *(
            ceil(col(f"{role}s") / block_rows).alias(f"{role}_blocks")
            for role in ("host", "guest")
        ),
    )
    host_blocks = col("host_blocks")
    guest_blocks = col("guest_blocks")
    node_hash = xxhash64("node")
    block = when(col("guest"), host_blocks + pmod(node_hash, guest_blocks)).otherwise(
        pmod(node_hash, host_blocks)
    )
    n_partners = when(col("guest"), host_blocks).otherwise(host_blocks + guest_blocks)
    replicated = (
        join_lookup(members, materialize(oversized_cells), "cell", "left")
        .filter(host_blocks.isNull() | (host_blocks > 0))
        .withColumn("block", coalesce(block, lit(0)))
        .withColumn(
            "partner", explode(sequence(lit(0), coalesce(n_partners, lit(1)) - 1))
        )
    )
    side = expr(
        "CASE WHEN block = partner THEN 0 WHEN block < partner THEN 1 ELSE 2 END"
    )
    return replicated.select(
        *members.columns,
        least("block", "partner").alias("first_block"),
        greatest("block", "partner").alias("second_block"),
        side.alias("side"),
    ).groupBy("cell", "first_block", "second_block")
