"""Fast approximate aggregations for feeds that are too large to count exactly."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import sketches
from forumlens.runtime import ensure_min_partitions
from forumlens.sources.tables import Tables


def approx_subreddit_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post and author counts for each forum, by week and overall."""
    return sketches.forum_reach(Tables(spark, data_dir)["submissions"])


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words and bigrams make up at least 0.1% of the feed's text."""
    tables = Tables(spark, data_dir)
    return sketches.frequent_terms(
        ensure_min_partitions(tables["submissions"]), tables.stop_lists.vector
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement quantiles for each forum."""
    return sketches.engagement_quantiles(Tables(spark, data_dir)["submissions"])
