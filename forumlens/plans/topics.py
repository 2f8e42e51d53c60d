"""Topic modeling plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from forumlens.functions.tokens import word_tokens
from forumlens.jobs.topics import report_topics
from forumlens.operators import insights
from forumlens.operators.posts import with_engagement
from forumlens.operators.topics import analysis
from forumlens.operators.topics.coherence import keyword_lists, with_coherence
from forumlens.plans.inputs import raw_posts
from forumlens.runtime import materialize, new_scratch_path
from forumlens.sources.formats import write_table
from forumlens.sources.tables import Tables


def _words(tables: Tables) -> Column:
    return word_tokens("text", tables.stop_lists.vector)


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an eight-topic model on the raw text and return each term's probability and rank per topic."""
    tables = Tables(spark, data_dir)
    return analysis.learn_topics(raw_posts(tables), _words(tables)).ranked_terms()


def topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's topic distribution and dominant topic, ranking the top five example posts per topic."""
    tables = Tables(spark, data_dir)
    posts, tokens = raw_posts(tables), _words(tables)
    assigned_df = analysis.learn_topics(posts, tokens).assign(posts, tokens)
    post_topics_df = assigned_df.select(
        "post_id", "topic_shares", "dominant_topic", "topic_confidence"
    )
    return analysis.with_example_rank(materialize(post_topics_df))


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic job and return each topic's keywords, example posts, size and coherence."""
    tables = Tables(spark, data_dir)
    return report_topics(
        spark,
        tables.path("raw_posts"),
        new_scratch_path(spark, "topics"),
        tables.stop_lists,
    )


def topic_count_sweep(
    spark: SparkSession, data_dir: str, topic_counts: Sequence[int] = (5, 6, 8)
) -> DataFrame:
    """Compare model coherence across candidate topic counts."""
    tables = Tables(spark, data_dir)
    return analysis.compare_topic_counts(
        raw_posts(tables), _words(tables), topic_counts
    )


def topic_sentiment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment and engagement across the learned topics."""
    tables = Tables(spark, data_dir)
    posts, tokens = raw_posts(tables), _words(tables)
    model = analysis.learn_topics(posts, tokens)
    assigned_df = model.assign(with_engagement(posts), tokens)
    scored_df = insights.score_raw_text(
        assigned_df,
        tables.lexicon,
        "dominant_topic",
        "topic_confidence",
        "engagement_norm",
    )
    return insights.topic_sentiment_engagement(
        model, write_table(scored_df, new_scratch_path(spark, "topic_assignments"))
    )


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most frequent terms for each manually labeled topic in the rated posts."""
    tables = Tables(spark, data_dir)
    return analysis.label_keywords(tables["rated_posts"], "topic_label", _words(tables))


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the coherence of each labeled topic's keywords, using the raw posts as the reference corpus."""
    topics = keyword_lists(topic_keywords(spark, data_dir), "topic_id")
    return with_coherence(topics, raw_posts(Tables(spark, data_dir))).drop("keywords")
