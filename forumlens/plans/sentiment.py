"""Query plans for scoring the sentiment of raw post text and aggregating the scores."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.functions.cleaning import remove_links
from forumlens.operators import insights, sentiment
from forumlens.plans.inputs import raw_posts
from forumlens.sources.tables import Tables


def sentiment_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the context-adjusted valence of each sentiment word, which explains a post's score."""
    tables = Tables(spark, data_dir)
    return sentiment.word_valences(
        raw_posts(tables), tables.lexicon, remove_links("text")
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's negative, neutral, positive and compound sentiment scores."""
    tables = Tables(spark, data_dir)
    return insights.score_raw_text(raw_posts(tables), tables.lexicon)


def sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sentiment with the full rule set, including idioms and special cases like "no", "least" and "kind of"."""
    tables = Tables(spark, data_dir)
    return sentiment.sentiment_scores(
        raw_posts(tables), tables.lexicon, remove_links("text"), full_rules=True
    )


def text_to_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw posts and return the daily mean sentiment with its seven-day rolling mean."""
    tables = Tables(spark, data_dir)
    return insights.text_timeline(raw_posts(tables), tables.lexicon)


def subreddit_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean sentiment and its rolling mean for each subreddit in the feed."""
    tables = Tables(spark, data_dir)
    return insights.forum_timelines(tables["submissions"], tables.lexicon)


def engagement_by_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by polarity (positive, neutral or negative) and posting hour."""
    tables = Tables(spark, data_dir)
    return insights.engagement_by_polarity(raw_posts(tables), tables.lexicon)
