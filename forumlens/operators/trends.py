"""Sentiment and topic trends over time. ``prepare_report_posts`` produces the input for all other operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, expr, lit, row_number
from pyspark.sql.types import TimestampType

from forumlens.functions.measures import nan_to_null, polarity
from forumlens.functions.times import parse_timestamp, utc_date, utc_hour
from forumlens.runtime import with_column_no_pushdown
from forumlens.schemas import resolve_column_name

# Candidate column names, in order of preference.
TIME_COLUMNS = ("created_at", "created_utc_parsed", "created_utc", "date")
SENTIMENT_COLUMNS = ("sentiment", "sent_compound")

TREND_DAYS = 7


def prepare_report_posts(
    posts: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Prepare any post table for reporting, dropping rows without a valid timestamp.

    Sets ``created_at``, its UTC ``date`` and ``hour``, ``sentiment`` and ``polarity`` from the first available
    columns in ``TIME_COLUMNS`` and ``SENTIMENT_COLUMNS``.
    """
    time_col = resolve_column_name(posts, TIME_COLUMNS, "time")
    sentiment = nan_to_null(
        col(resolve_column_name(posts, SENTIMENT_COLUMNS, "sentiment")).try_cast(
            "double"
        )
    )
    time_type = posts.schema[time_col].dataType
    if isinstance(time_type, TimestampType):
        timestamped = posts.withColumn("created_at", col(time_col))
    else:
        timestamped = with_column_no_pushdown(
            posts, "created_at", parse_timestamp(col(time_col), time_type, time_formats)
        )
    return timestamped.filter("created_at IS NOT NULL").withColumns(
        {
            "date": utc_date("created_at"),
            "hour": utc_hour("created_at"),
            "sentiment": sentiment,
            "polarity": polarity(sentiment),
        }
    )


def mean_sentiment(posts: DataFrame, *per: str) -> DataFrame:
    """Return each group's ``mean_sentiment`` and post ``count``. The count includes posts with null sentiment."""
    return posts.groupBy(*per).agg(
        avg("sentiment").alias("mean_sentiment"), count("*").alias("count")
    )


def sentiment_timeline(
    posts: DataFrame, per: Sequence[str] = (), trend_days: int = TREND_DAYS
) -> DataFrame:
    """Aggregate daily sentiment and volume, overall or ``per`` group. Dates without posts are not filled in.

    ``rolling_mean`` averages the last ``trend_days`` daily means, regardless of gaps between dates.
    ``relative_volume`` is the day's count as a percentage of the maximum daily count.
    """
    # These windows run over one row per date, so partition size is bounded by the date range, not the post count.
    group_window = Window.partitionBy(*per)
    rolling_window = group_window.orderBy("date").rowsBetween(1 - trend_days, 0)
    return mean_sentiment(posts, *per, "date").withColumns(
        {
            "rolling_mean": avg("mean_sentiment").over(rolling_window),
            "relative_volume": 100.0 * col("count") / F.max("count").over(group_window),
        }
    )


def sentiment_heatmap(posts: DataFrame) -> DataFrame:
    """Pivot mean sentiment into one row per date with hourly columns ``h00`` to ``h23``. Empty cells are null."""
    hours = list(range(24))
    pivoted = posts.groupBy("date").pivot("hour", hours).avg("sentiment")
    return pivoted.toDF("date", *(f"h{hour:02d}" for hour in hours))


def _with_topic_id(posts: DataFrame, topic_col: str) -> DataFrame:
    return posts.withColumn("topic_id", col(topic_col).cast("int")).filter(
        "topic_id IS NOT NULL"
    )


def topic_distribution(
    posts: DataFrame, topic_col: str = "dominant_topic"
) -> DataFrame:
    """Return each topic's ``post_count`` and ``rank`` by count. The unpartitioned window has only one row per topic."""
    counts = (
        _with_topic_id(posts, topic_col)
        .groupBy("topic_id")
        .agg(count("*").alias("post_count"))
    )
    return counts.withColumn(
        "rank", row_number().over(Window.orderBy(desc("post_count"), "topic_id"))
    )


def topic_trend(posts: DataFrame, topic_col: str = "dominant_topic") -> DataFrame:
    """Return the post ``count`` for each observed combination of date and topic."""
    return _with_topic_id(posts, topic_col).groupBy("date", "topic_id").count()


def summary(
    posts: DataFrame, topics: DataFrame | None, hashtags: DataFrame
) -> DataFrame:
    """Return five ``(metric, value)`` rows: post count, date range, mean sentiment, top topic and top hashtag."""
    top_topic = (
        lit(None)
        if topics is None
        else topics.filter("rank = 1").select("topic_id").scalar()
    )
    metrics = {
        "Total Posts": col("n_posts"),
        "Date Range": expr("concat(first_date, ' → ', last_date)"),
        "Avg Sentiment": col("mean").try_cast("decimal(38, 3)"),
        "Most Common Topic": top_topic,
        "Top Hashtag": hashtags.filter("rank = 1").select("hashtag").scalar(),
    }
    totals = posts.selectExpr(
        "count(*) AS n_posts",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "avg(sentiment) AS mean",
    )
    formatted_metrics = (
        coalesce(value.cast("string"), lit("N/A")).alias(name)
        for name, value in metrics.items()
    )
    return totals.select(*formatted_metrics).unpivot([], None, "metric", "value")
