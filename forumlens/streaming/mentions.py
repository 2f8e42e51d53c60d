"""Incrementally build a mention graph from the feed, deduplicating posts across polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.tokens import mentions
from forumlens.operators.feed import to_stored_posts
from forumlens.runtime import cached
from forumlens.sources.store import MergeOnReadStore, Store
from forumlens.streaming.runner import Schedule, not_yet_stored, start

_LINK_KEY = ("src", "dst", "post_id")


def _merge_edges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src", "dst").agg(
        F.sum("n_posts").alias("n_posts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def edge_table(spark: SparkSession, path: str) -> MergeOnReadStore:
    """Return the store of mention edges, each with its post count and first and last poll timestamps."""
    schema = "src string, dst string, n_posts bigint, first_seen timestamp, last_seen timestamp"
    return MergeOnReadStore(
        spark, f"{path}/edges", schema, _merge_edges, key=("src", "dst")
    )


def _counted_links_store(spark: SparkSession, path: str) -> Store:
    """Return the deduplication store of posts already counted for each edge."""
    return Store(
        spark,
        f"{path}/counted",
        "src string, dst string, post_id string",
        sorted_by="post_id",
    )


def track_mention_graph(
    submissions: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Merge each batch's mentions into ``edge_table``. Editing a post can add an edge but never removes one."""

    def write_batch(batch: DataFrame, label: str) -> None:
        dedup_store = _counted_links_store(batch.sparkSession, path)
        timestamp_aggs = F.min("fetched_at").alias("first_seen"), F.max(
            "fetched_at"
        ).alias("last_seen")
        links = batch.groupBy(*_LINK_KEY).agg(*timestamp_aggs)
        with cached(links) as cached_links, not_yet_stored(
            cached_links, dedup_store, _LINK_KEY
        ) as unseen_links:
            updates = cached_links.withColumn("n_posts", lit(0))
            # On replay, this returns the links appended by the original attempt.
            new_links = dedup_store.append(unseen_links.select(*_LINK_KEY), label)
            if new_links is not None:
                updates = updates.unionByName(
                    new_links.withColumn("n_posts", lit(1)), allowMissingColumns=True
                )
            edge_table(batch.sparkSession, path).merge_in(_merge_edges(updates), label)

    mention_events = to_stored_posts(submissions, "fetched_at").select(
        col("author").alias("src"),
        explode(mentions("text")).alias("dst"),
        "post_id",
        "fetched_at",
    )
    return start(mention_events, write_batch, schedule)
