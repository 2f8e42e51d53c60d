"""Query plans that run each streaming job over an entire input table and return its output."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from forumlens.functions.tokens import word_tokens
from forumlens.operators.feed import split_by_arrival
from forumlens.operators.topics.analysis import learn_topics
from forumlens.plans.inputs import raw_posts
from forumlens.runtime import new_scratch_path
from forumlens.schemas import SUBMISSIONS
from forumlens.sources.formats import read_landing_stream
from forumlens.sources.tables import Tables
from forumlens.streaming import features, ingest, mentions, topics, trends
from forumlens.streaming.runner import Schedule


def _run_once_schedule(spark: SparkSession) -> Schedule:
    return Schedule(new_scratch_path(spark, "progress"), every=None)


def _replay_feed(tables: Tables, n_batches: int) -> Iterator[DataFrame]:
    """Append feed batches to a landing directory in arrival order, yielding a stream over it after each batch."""
    landing_dir = new_scratch_path(tables.spark, "landing")
    for batch in split_by_arrival(tables["submissions"], n_batches):
        batch.write.parquet(landing_dir, mode="append")
        yield read_landing_stream(tables.spark, landing_dir, SUBMISSIONS)


def _fit_and_save_topic_model(tables: Tables) -> str:
    """Fit a topic model on the raw posts, save it and return its path."""
    path = new_scratch_path(tables.spark, "model")
    learn_topics(raw_posts(tables), word_tokens("text", tables.stop_lists.vector)).save(
        path
    )
    return path


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every feed row into the post store with strict text cleaning."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "post_store")
    ingest.ingest(
        tables.stream("submissions"),
        path,
        tables.stop_lists.clean,
        _run_once_schedule(spark),
    ).awaitTermination()
    return ingest.post_store(spark, path).read()


def stream_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the post store, deduplicating by post ID."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "post_store")
    ingest.ingest_once(
        tables.stream("submissions"),
        path,
        tables.stop_lists.clean,
        _run_once_schedule(spark),
    ).awaitTermination()
    return ingest.post_store(spark, path).read()


def stream_dedupe_within(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Ingest each post's first snapshot, then any snapshot fetched at least 24 hours after the last stored one.

    The feed is replayed in batches in arrival order, and the streaming query is restarted after each batch.
    """
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "post_store")
    schedule = _run_once_schedule(spark)
    for stream in _replay_feed(tables, n_batches):
        ingest.ingest_within(
            stream, path, tables.stop_lists.clean, schedule
        ).awaitTermination()
    return ingest.sighting_store(spark, path).read()


def stream_upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's sentiment, word count and engagement from its latest snapshot."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "live_features")
    features.upsert_features(
        tables.stream("submissions"), path, tables.lexicon, _run_once_schedule(spark)
    ).awaitTermination()
    return features.live_features(spark, path).read()


def stream_assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed row its dominant topic, using a saved model trained on the raw posts."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "labels")
    features.assign_topics(
        tables.stream("submissions"),
        path,
        _fit_and_save_topic_model(tables),
        _run_once_schedule(spark),
    ).awaitTermination()
    return features.topic_labels(spark, path).read()


def stream_topic_drift(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Return each topic's drift and keywords after every feed batch, starting from a model trained on the raw posts."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "live_topics")
    schedule = _run_once_schedule(spark)
    model_path = _fit_and_save_topic_model(tables)
    for stream in _replay_feed(tables, n_batches):
        topics.train_topics_online(
            stream, path, model_path, schedule
        ).awaitTermination()
    return topics.topic_history(spark, path).read()


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly post count and mean sentiment of the rated posts."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "hourly_sentiment")
    trends.track_hourly_sentiment(
        tables.stream("rated_posts"), path, _run_once_schedule(spark)
    ).awaitTermination()
    return trends.hourly_table(spark, path).read()


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags in the rated posts over a 24-hour sliding window."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "hashtag_windows")
    trends.track_hashtag_windows(
        tables.stream("rated_posts"), path, _run_once_schedule(spark)
    ).awaitTermination()
    return trends.window_table(spark, path).read()


def stream_mention_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mention graph's edge list from all snapshots in the feed."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "mention_graph")
    mentions.track_mention_graph(
        tables.stream("submissions"), path, _run_once_schedule(spark)
    ).awaitTermination()
    return mentions.edge_table(spark, path).read()
