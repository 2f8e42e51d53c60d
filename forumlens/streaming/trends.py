"""Running sentiment and hashtag aggregates over a stream of rated posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.operators.hashtags import hashtag_windows
from forumlens.operators.trends import mean_sentiment, prepare_report_posts
from forumlens.sources.store import MergeOnReadStore, Store
from forumlens.streaming.runner import Schedule, start


def hourly_table(spark: SparkSession, path: str) -> Store:
    """Return the store of post counts and mean sentiment per UTC date and hour."""
    return Store(
        spark, path, "date date, hour int, count bigint, mean_sentiment double"
    )


def track_hourly_sentiment(
    posts: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Overwrite ``hourly_table`` after each batch. The streaming state and the table grow by one row per hour."""

    def write_batch(hourly_df: DataFrame, _: str) -> None:
        hourly_table(hourly_df.sparkSession, path).replace(hourly_df.repartition(1))

    return start(
        mean_sentiment(prepare_report_posts(posts), "date", "hour"),
        write_batch,
        schedule,
        output_mode="complete",
    )


def _merge_hashtag_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "window_end", "hashtag").agg(
        F.sum("count").alias("count")
    )


def window_table(spark: SparkSession, path: str) -> MergeOnReadStore:
    """Return the store of hashtag counts over 24-hour windows that slide every 6 hours."""
    schema = (
        "window_start timestamp, window_end timestamp, hashtag string, count bigint"
    )
    return MergeOnReadStore(
        spark, path, schema, _merge_hashtag_counts, key=("hashtag", "window_start")
    )


def track_hashtag_windows(
    posts: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Add each batch's hashtag counts to ``window_table``."""

    def write_batch(batch: DataFrame, label: str) -> None:
        window_table(batch.sparkSession, path).merge_in(hashtag_windows(batch), label)

    return start(
        prepare_report_posts(posts).select("created_at", "text"), write_batch, schedule
    )
