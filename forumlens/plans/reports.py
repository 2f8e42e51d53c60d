"""Query plans for the timeline and dashboard tables, built from rated posts with a valid timestamp."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.jobs.reports import report_dashboard, report_timeline
from forumlens.operators import hashtags, trends, word_cloud
from forumlens.plans.inputs import dated_posts
from forumlens.runtime import new_scratch_path
from forumlens.sources.tables import Tables


def resolve_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base columns for all reports: each post's timestamp, date, hour, sentiment and polarity."""
    return dated_posts(Tables(spark, data_dir)).select(
        "post_id", "created_at", "date", "hour", "sentiment", "polarity"
    )


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the timeline job and return the daily mean sentiment, post count and seven-day rolling mean."""
    return report_timeline(
        spark,
        Tables(spark, data_dir).path("rated_posts"),
        new_scratch_path(spark, "timeline.csv"),
    )


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job, which writes a table for each chart, and return its five-row summary."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "dashboard")
    return report_dashboard(
        spark,
        tables.path("rated_posts"),
        output_dir,
        tables.stop_lists,
        topic_column="topic_label",
    )


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentiment and post count by date and hour."""
    return trends.mean_sentiment(dated_posts(Tables(spark, data_dir)), "date", "hour")


def sentiment_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean sentiment into one row per date and one column per hour."""
    return trends.sentiment_heatmap(dated_posts(Tables(spark, data_dir)))


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by topic."""
    return trends.topic_distribution(
        dated_posts(Tables(spark, data_dir)), "topic_label"
    )


def topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by date and topic."""
    return trends.topic_trend(dated_posts(Tables(spark, data_dir)), "topic_label")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and post count for each hashtag."""
    return hashtags.hashtag_counts(dated_posts(Tables(spark, data_dir)))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent hashtags."""
    return hashtags.top_hashtags(dated_posts(Tables(spark, data_dir)))


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 hashtags per day, with their counts from the previous day."""
    return hashtags.daily_top_hashtags(dated_posts(Tables(spark, data_dir)))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment by hashtag."""
    return hashtags.hashtag_sentiment(dated_posts(Tables(spark, data_dir)))


def polarity_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences separately for positive and negative posts."""
    tables = Tables(spark, data_dir)
    return word_cloud.word_counts(dated_posts(tables), tables.stop_lists.cloud)


def polarity_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations separately for positive and negative posts."""
    tables = Tables(spark, data_dir)
    return word_cloud.collocations(dated_posts(tables), tables.stop_lists.cloud)


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 weighted words and phrases for each of the positive and negative word clouds."""
    tables = Tables(spark, data_dir)
    return word_cloud.cloud_terms(dated_posts(tables), tables.stop_lists.cloud)
