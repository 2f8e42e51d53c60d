"""Pair each document with the next one without using an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    explode,
    expr,
    get,
    lead,
    lit,
    spark_partition_id,
    try_element_at,
    when,
)

from forumlens.llm.fingerprints import with_sketches


def with_next_sketches(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``sketch``, plus ``next_text`` and ``next_sketch`` in descending id order.

    Texts are shuffled once and sketched once. Ids are split into one range per shuffle partition, and only each
    range's upper bound is collected. Documents with that id are also replicated to the next higher range, where they
    sort last and only supply ``lead`` values across the partition boundary.

    The order wraps around, so a single document is paired with itself. Null texts are treated as empty, null ids sort
    last, and duplicate ids are ordered by text. Empty input returns an empty DataFrame, and other columns are not
    read.
    """
    documents = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    sort_key = expr(
        "struct(doc_id IS NOT NULL AS known, bigint(coalesce(doc_id, 0)) AS id)"
    )
    n_ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = documents.select(sort_key.alias("place")).repartitionByRange(
        n_ranges, "place"
    )
    bounds_df = keys_df.groupBy(spark_partition_id()).agg(F.max("place").alias("top"))
    bounds = sorted(tuple(row.top) for row in bounds_df.collect())
    literals = (
        f"named_struct('known', {has_id}, 'id', bigint('{max_id}'))"
        for has_id, max_id in bounds or [(False, 0)]
    )
    upper_bounds = expr(f"array({', '.join(literals)})")
    n_ranges = max(len(bounds), 1)

    df = documents.withColumns({"place": sort_key, "range": lit(0)})
    for bit in reversed(range(n_ranges.bit_length())):
        candidate = col("range") + (1 << bit)
        exceeds_bound = try_element_at(upper_bounds, candidate) < col("place")
        df = df.withColumn(
            "range", when(exceeds_bound, candidate).otherwise(col("range"))
        )
    replica_flags = when(
        get(upper_bounds, col("range")) == col("place"), lit([False, True])
    ).otherwise(lit([False]))
    df = df.withColumn("guest", explode(replica_flags))
    df = df.withColumn("range", (col("range") + col("guest").cast("int")) % n_ranges)

    range_window = Window.partitionBy("range").orderBy(
        "guest", desc_nulls_last("doc_id"), "text"
    )
    sketched_df = with_sketches(df.drop("place").repartitionById(n_ranges, "range"))
    lead_cols = {
        f"next_{name}": lead(name).over(range_window) for name in ("text", "sketch")
    }
    return (
        sketched_df.withColumns(lead_cols).filter(~col("guest")).drop("range", "guest")
    )
