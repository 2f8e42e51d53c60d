"""Query plans for text cleaning, tokenization and per-post metrics on the raw posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forumlens.functions import cleaning, measures, tokens
from forumlens.jobs.clean import clean
from forumlens.operators.posts import ensure_clean_text, with_engagement
from forumlens.plans.inputs import raw_posts
from forumlens.runtime import new_scratch_path
from forumlens.sources.formats import write_csv
from forumlens.sources.tables import Tables


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-CSV cleaning job, which removes links and stop words from each post body."""
    tables = Tables(spark, data_dir)
    raw_csv = new_scratch_path(spark, "raw_posts.csv")
    write_csv(raw_posts(tables), raw_csv)
    return clean(
        spark, raw_csv, new_scratch_path(spark, "cleaned_posts.csv"), tables.stop_lists
    )


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove links from each post body but keep stop words. This is the feature job's fallback for uncleaned input."""
    return ensure_clean_text(raw_posts(Tables(spark, data_dir))).select(
        "post_id", "clean_text"
    )


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each post body to lowercase ASCII words without stop words, as streaming ingestion does."""
    tables = Tables(spark, data_dir)
    clean_text = cleaning.clean_strict("text", tables.stop_lists.clean)
    return raw_posts(tables).select("post_id", clean_text.alias("clean_text"))


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, word, URL, uppercase and punctuation statistics for each post body."""
    stats = measures.text_stats("text")
    return (
        raw_posts(Tables(spark, data_dir)).withColumns(stats).select("post_id", *stats)
    )


def engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's engagement from votes and comments, both raw and min-max scaled across all posts."""
    return with_engagement(
        Tables(spark, data_dir)["raw_posts"].select("post_id", "score", "num_comments")
    )


def tags_and_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hashtags and user mentions from each post body."""
    return Tables(spark, data_dir)["raw_posts"].select(
        "post_id",
        tokens.hashtags("text").alias("hashtags"),
        tokens.mentions("text").alias("mentions"),
    )


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post body for coherence scoring, topic modeling and TF-IDF."""
    tables = Tables(spark, data_dir)
    tokenized_posts = raw_posts(tables).select(
        "post_id",
        tokens.space_tokens("text").alias("space_tokens"),
        tokens.alpha_tokens("text").alias("alpha_tokens"),
        tokens.word_tokens("text", tables.stop_lists.vector).alias("word_tokens"),
    )
    return tokenized_posts.withColumn("bigrams", tokens.bigrams(col("word_tokens")))
