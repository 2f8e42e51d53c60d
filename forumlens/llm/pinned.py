"""Join per-document results of any size back to the documents without shuffling the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from forumlens.runtime import is_broadcastable, materialize, create_scratch_table
from forumlens.sources.buckets import MAX_BUCKETS, BucketSpec

_BLOCK_ROWS = 4_096
_BLOCK = f"row_id div {_BLOCK_ROWS} AS block"


class BucketedRows:
    """Wide ``rows`` with a ``row_id``, materialized without a shuffle.

    Rows are bucketed by blocks of consecutive ids, and each block belongs to a single task. Results too large to
    broadcast are aggregated into one array per block and shuffled to its bucket, so the wide rows are never shuffled.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        bucket_spec = BucketSpec(
            "block",
            min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS),
        )
        indexed_df = df.withColumn("row_id", monotonically_increasing_id()).selectExpr(
            "*", _BLOCK
        )

        def write(path: str) -> DataFrame:
            bucket_spec.write(indexed_df, path)
            return bucket_spec.read(spark, path, indexed_df.schema)

        self.rows = create_scratch_table(spark, write)

    def join(self, results_df: DataFrame) -> DataFrame:
        """Inner join on ``row_id`` with a narrow, materialized table that has at most a few rows per id."""
        if is_broadcastable(results_df):
            return self.rows.join(broadcast(results_df), "row_id")
        values = struct(*(name for name in results_df.columns if name != "row_id"))
        # Give every row an entry so that its offset in the block matches its array index.
        entries_df = results_df.select("row_id", values.alias("found")).union(
            self.rows.select("row_id", lit(None))
        )
        per_row_df = entries_df.groupBy("row_id").agg(
            collect_list("found").alias("found")
        )
        sorted_results = expr(
            "sort_array(collect_list(struct(row_id, found))).found AS found"
        )
        joined_df = self.rows.join(
            per_row_df.groupBy(expr(_BLOCK)).agg(sorted_results).hint("shuffle_hash"),
            "block",
        )
        return joined_df.selectExpr(
            "*", f"inline(found[int(row_id % {_BLOCK_ROWS})])"
        ).drop("found")

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the rows whose ``row_id`` is not in ``excluded_df`` (a left anti join)."""
        excluded_ids_df = materialize(excluded_df.select("row_id"))
        if is_broadcastable(excluded_ids_df):
            return self.rows.join(broadcast(excluded_ids_df), "row_id", "left_anti")
        retained_ids_df = self.rows.select("row_id", lit(True).alias("stays")).join(
            excluded_ids_df, "row_id", "left_anti"
        )
        return self.join(materialize(retained_ids_df)).drop("stays")
