"""Jobs that ingest the polled feed into raw post tables."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import feed
from forumlens.sources.formats import (
    read_feed,
    require_separate_paths,
    write_report,
    write_table,
)

log = logging.getLogger(__name__)


def collect_hot_posts(
    spark: SparkSession,
    feed_path: str,
    output: str,
    forums: Collection[str] = feed.WATCHED_FORUMS,
    limit: int = feed.HOT_POSTS_PER_FORUM,
) -> DataFrame:
    """Write the ``limit`` highest-scoring posts of each watched forum to the raw post CSV."""
    require_separate_paths(spark, feed_path, output)
    posts = write_report(
        feed.hot_listing(read_feed(spark, feed_path), forums, limit),
        output,
        "subreddit",
        "post_id",
    )
    log.info("Collected %d posts into %s", posts.count(), output)
    return posts


def backfill(spark: SparkSession, feed_path: str, output: str) -> DataFrame:
    """Write the latest snapshot of every post in the feed dumps to the raw post table."""
    require_separate_paths(spark, feed_path, output)
    posts = write_table(
        feed.to_raw_posts(feed.get_latest_snapshots(read_feed(spark, feed_path))),
        output,
    )
    log.info("Wrote the raw posts to %s", output)
    return posts
