"""Train a topic model online from the feed, deduplicating posts across polls.

Each batch with new posts saves a new model, then appends its rows to the history. That append commits the
model, so a failure at any earlier point leaves the previous model active and the replay produces the same update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.tokens import word_tokens
from forumlens.operators.ranking import best_per_key
from forumlens.operators.topics.model import TopicModel
from forumlens.operators.topics.online import (
    LearningSchedule,
    topic_drift,
    update_topics,
)
from forumlens.runtime import broadcast_if_small, cached, scratch_scope
from forumlens.sources.formats import require_separate_paths
from forumlens.sources.store import Store
from forumlens.streaming.runner import Schedule, not_yet_stored, start

_HISTORY_SCHEMA = "revision int, topic_id int, n_new_posts bigint, share double, drift double, keywords array<string>"


def topic_history(spark: SparkSession, path: str) -> Store:
    """Return the store of ``topic_drift`` results and ``n_new_posts`` for each model ``revision``, starting at 1."""
    return Store(spark, f"{path}/history", _HISTORY_SCHEMA, sorted_by="revision")


def latest_model_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of the current model (same format as the topic job's), or ``None`` before the first update."""
    labels = topic_history(spark, path).labels()
    return _model_path(path, labels[-1]) if labels else None


def train_topics_online(
    submissions: DataFrame,
    path: str,
    model_path: str,
    schedule: Schedule,
    lr_schedule: LearningSchedule = LearningSchedule(),
) -> StreamingQuery:
    """Continue training a model saved by the topic job on each post's first snapshot. The original is not modified.

    Later snapshots and edits are ignored, so a post that stays on the front page for days cannot dominate a topic.
    """
    TopicModel.load(submissions.sparkSession, model_path).require_terms()
    require_separate_paths(submissions.sparkSession, path, model_path)

    def write_batch(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        if label in topic_history(spark, path).labels():
            return
        dedup_store = Store(
            spark, f"{path}/learned", "post_id string", sorted_by="post_id"
        )
        first_seen = best_per_key(batch, ["post_id"], -unix_micros("fetched_at"))
        with cached(first_seen), not_yet_stored(
            first_seen, dedup_store, ["post_id"]
        ) as unseen_posts, scratch_scope():
            # On replay, this returns the post IDs appended by the original attempt.
            if (
                new_post_ids := dedup_store.append(
                    unseen_posts.select("post_id"), label
                )
            ) is None:
                return
            old_model = TopicModel.load(
                spark, latest_model_path(spark, path) or model_path
            )
            posts = first_seen.join(
                broadcast_if_small(new_post_ids), "post_id", "left_semi"
            )
            new_model = update_topics(
                old_model, posts, word_tokens("selftext"), lr_schedule
            )
            new_model.save(_model_path(path, label))
            _append_drift_history(
                topic_history(spark, path),
                old_model,
                new_model,
                new_post_ids.count(),
                label,
            )

    return start(
        submissions.selectExpr("id AS post_id", "fetched_at", "selftext"),
        write_batch,
        schedule,
    )


def _model_path(path: str, label: str) -> str:
    return f"{path}/models/{label}"


def _append_drift_history(
    history: Store,
    old_model: TopicModel,
    new_model: TopicModel,
    n_new_posts: int,
    label: str,
) -> None:
    metadata_cols = {
        "revision": lit(history.count() // new_model.n_topics + 1),
        "n_new_posts": lit(n_new_posts),
    }
    history.append(topic_drift(old_model, new_model).withColumns(metadata_cols), label)
