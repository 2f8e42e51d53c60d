"""Operators on the polled feed, which has one snapshot row per post per poll."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from forumlens.functions.measures import nan_to_null
from forumlens.operators.posts import with_parsed_time
from forumlens.operators.ranking import best_per_key, number_rows, top_k

# The platform label used in the post tables, and the placeholder author for deleted accounts.
PLATFORM = "Reddit"
DELETED_AUTHOR = "None"

WATCHED_FORUMS = ("marketing", "socialmedia")
HOT_POSTS_PER_FORUM = 100
NEW_POSTS_PER_FORUM = 50


def to_stored_posts(submissions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map submissions to the post store schema, leaving ``created_utc`` in epoch seconds."""
    return submissions.select(
        lit(PLATFORM).alias("platform"),
        col("id").alias("post_id"),
        coalesce("author", lit(DELETED_AUTHOR)).alias("author"),
        "title",
        col("selftext").alias("text"),
        "score",
        nan_to_null("created_utc").alias("created_utc"),
        "num_comments",
        "subreddit",
        *passthrough_cols,
    )


def to_raw_posts(submissions: DataFrame) -> DataFrame:
    """Map submissions to the raw post file schema, with ``created_utc`` as a timestamp."""
    return with_parsed_time(to_stored_posts(submissions))


def get_latest_snapshots(
    submissions: DataFrame, forums: Collection[str] | None = None
) -> DataFrame:
    """Return the latest snapshot of each post, optionally only if that snapshot is from one of ``forums``.

    Rows from other forums are only needed for their id and fetch time, so their text is never read.
    """
    if forums is None:
        return best_per_key(submissions, ["id"], "fetched_at")
    in_forums = col("subreddit").isin(*forums)
    other_forum_times = (
        submissions.filter(~in_forums)
        .groupBy("id")
        .agg(F.max("fetched_at").alias("seen_elsewhere"))
    )
    return (
        get_latest_snapshots(submissions.filter(in_forums))
        .join(other_forum_times, "id", "left")
        .filter("seen_elsewhere IS NULL OR seen_elsewhere <= fetched_at")
        .drop("seen_elsewhere")
    )


def hot_listing(
    submissions: DataFrame,
    forums: Collection[str] = WATCHED_FORUMS,
    limit: int = HOT_POSTS_PER_FORUM,
    rank_by: str = "score",
) -> DataFrame:
    """Return the top ``limit`` posts per forum by ``rank_by``, using each post's latest snapshot."""
    posts = to_raw_posts(get_latest_snapshots(submissions, forums))
    return top_k(posts, limit, [desc(rank_by), "post_id"], per=["subreddit"]).drop(
        "rank"
    )


def new_listing(
    submissions: DataFrame,
    forum: str = WATCHED_FORUMS[0],
    limit: int = NEW_POSTS_PER_FORUM,
) -> DataFrame:
    """Return the latest snapshots of a forum's ``limit`` newest posts, numbered by ``position``."""
    posts = to_raw_posts(get_latest_snapshots(submissions, [forum])).drop("subreddit")
    newest_posts = top_k(
        posts, limit, [desc("created_utc"), "post_id"], name="position"
    )
    return newest_posts.select("position", *posts.columns)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union post tables by column name, labelling each row with its ``source``."""
    labelled = (
        with_parsed_time(posts).select(lit(name).alias("source"), "*")
        for name, posts in feeds.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def ingest_counts(submissions: DataFrame) -> DataFrame:
    """Return each forum's row count, distinct post and poll counts, and first and last poll times."""
    return submissions.groupBy("subreddit").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_posts"),
        count_distinct("fetched_at").alias("n_polls"),
        F.min("fetched_at").alias("first_poll"),
        F.max("fetched_at").alias("last_poll"),
    )


def engagement_growth(submissions: DataFrame) -> DataFrame:
    """Compute the changes in score, comment count and text between consecutive snapshots of each post."""
    # Compare post bodies by hash to avoid shuffling the full text.
    snapshots = submissions.selectExpr(
        "id AS post_id",
        "fetched_at",
        "score",
        "num_comments",
        "unhex(sha2(selftext, 256)) AS digest",
    ).distinct()
    lag_cols = ["fetched_at", "score", "num_comments", "digest"]
    return number_rows(
        snapshots, ["fetched_at"], ["post_id"], "sighting", previous=lag_cols
    ).selectExpr(
        "post_id",
        "fetched_at",
        "int(sighting) AS sighting",
        "(unix_micros(fetched_at) - unix_micros(previous.fetched_at)) / 3.6e9 AS hours_since",
        "try_subtract(score, previous.score) AS score_change",
        "try_subtract(num_comments, previous.num_comments) AS comment_change",
        "if(sighting = 1, NULL, digest IS DISTINCT FROM previous.digest) AS text_changed",
    )


def split_at_times(
    submissions: DataFrame, boundaries: Sequence[Column | datetime]
) -> list[DataFrame]:
    """Split the feed on ``fetched_at`` at ascending ``boundaries``. Rows on a boundary go to the later split."""
    at_or_after = [
        lit(True),
        *(col("fetched_at") >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [submissions.filter(start & ~end) for start, end in pairwise(at_or_after)]


def split_by_arrival(submissions: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed on ``fetched_at`` into batches of roughly equal size for replay."""
    percentiles = [i / n_batches for i in range(1, n_batches + 1)]
    (bounds,) = submissions.agg(
        percentile_approx(unix_micros("fetched_at"), percentiles)
    ).first()
    return split_at_times(
        submissions, [timestamp_micros(lit(bound)) for bound in (bounds or [])[:-1]]
    )
