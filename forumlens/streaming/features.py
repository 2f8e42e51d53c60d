"""Streaming feature jobs: the latest feature values per post, and topic labels for each polled snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.cleaning import clean_basic
from forumlens.functions.measures import engagement_score, word_count
from forumlens.functions.tokens import word_tokens
from forumlens.operators.ranking import best_per_key
from forumlens.operators.sentiment import with_sentiment
from forumlens.operators.topics.model import TopicModel
from forumlens.runtime import ensure_min_partitions
from forumlens.sources.store import MergeOnReadStore, Store
from forumlens.sources.word_tables import Lexicon
from forumlens.streaming.runner import Schedule, start


def _get_latest_per_post(rows: DataFrame) -> DataFrame:
    return best_per_key(rows, ["post_id"], "fetched_at")


def live_features(spark: SparkSession, path: str) -> MergeOnReadStore:
    """Return the feature store, which has one row per post from its latest snapshot."""
    schema = (
        "post_id string, fetched_at timestamp, score bigint, num_comments bigint, clean_text string, "
        "sent_compound double, word_count bigint, engagement_raw double"
    )
    return MergeOnReadStore(spark, path, schema, _get_latest_per_post)


def upsert_features(
    submissions: DataFrame, path: str, lexicon: Lexicon, schedule: Schedule
) -> StreamingQuery:
    """Upsert each batch into ``live_features``. A late-arriving snapshot never overwrites a newer one."""

    def write_batch(batch: DataFrame, label: str) -> None:
        posts = (
            _get_latest_per_post(batch)
            .withColumn("clean_text", clean_basic("selftext"))
            .drop("selftext")
        )
        scored_posts = with_sentiment(posts, lexicon).select(
            *posts.columns, "sent_compound"
        )
        features = scored_posts.withColumns(
            {
                "word_count": word_count("clean_text"),
                "engagement_raw": engagement_score(),
            }
        )
        live_features(batch.sparkSession, path).merge_in(features, label)

    snapshots = submissions.selectExpr(
        "id AS post_id", "fetched_at", "score", "num_comments", "selftext"
    )
    return start(snapshots, write_batch, schedule)


def topic_labels(spark: SparkSession, path: str) -> Store:
    """Return the topic label store, which has one row per post snapshot."""
    schema = "post_id string, fetched_at timestamp, n_terms bigint, dominant_topic int, topic_confidence double"
    return Store(spark, path, schema, sorted_by="post_id")


def assign_topics(
    submissions: DataFrame, path: str, model_path: str, schedule: Schedule
) -> StreamingQuery:
    """Append each snapshot's dominant topic to ``topic_labels``, using a model saved by the topic job."""
    model = TopicModel.load(submissions.sparkSession, model_path).require_terms()
    # Stop words removed during training have no weights in the model, so no stop list is needed here.
    tokens = word_tokens("selftext")

    def write_batch(batch: DataFrame, label: str) -> None:
        assignments = model.assign(ensure_min_partitions(batch), tokens).drop(
            "selftext", "topic_shares"
        )
        topic_labels(batch.sparkSession, path).append(assignments, label)

    return start(
        submissions.select(col("id").alias("post_id"), "fetched_at", "selftext"),
        write_batch,
        schedule,
    )
