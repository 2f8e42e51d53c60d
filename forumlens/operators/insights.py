"""Reports that combine sentiment, engagement, topics and the mention graph, computed directly from raw posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
)

from forumlens.functions.cleaning import remove_links
from forumlens.functions.tokens import mentions
from forumlens.operators import trends
from forumlens.operators.feed import get_latest_snapshots
from forumlens.operators.graph.mentions import author_of
from forumlens.operators.posts import with_engagement
from forumlens.operators.ranking import count_mean_median, top_k
from forumlens.operators.sentiment import sentiment_scores, with_sentiment
from forumlens.operators.skew import join_lookup
from forumlens.operators.topics.analysis import PRUNING
from forumlens.operators.topics.coherence import keyword_lists
from forumlens.operators.topics.model import N_KEYWORDS, TopicModel
from forumlens.operators.vocabulary import build_vocabulary
from forumlens.runtime import materialize, release_materialized
from forumlens.sources.word_tables import Lexicon


def score_raw_text(
    posts: DataFrame, lexicon: Lexicon, *passthrough_cols: str
) -> DataFrame:
    """Return ``post_id``, ``passthrough_cols`` and the sentiment scores of ``text`` with links removed."""
    return sentiment_scores(
        posts, lexicon, remove_links("text"), keys=["post_id", *passthrough_cols]
    )


def _prepare_scored_posts(
    posts: DataFrame, lexicon: Lexicon, *passthrough_cols: str
) -> DataFrame:
    return trends.prepare_report_posts(
        score_raw_text(posts, lexicon, "created_utc", *passthrough_cols)
    )


def text_timeline(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build a daily sentiment timeline from unscored posts."""
    return trends.sentiment_timeline(_prepare_scored_posts(posts, lexicon))


def forum_timelines(submissions: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build a daily sentiment timeline per forum from each post's latest snapshot."""
    latest = get_latest_snapshots(
        submissions.select("id", "fetched_at", "subreddit", "created_utc", "selftext")
    )
    posts = latest.withColumnsRenamed({"id": "post_id", "selftext": "text"})
    timelines = trends.sentiment_timeline(
        _prepare_scored_posts(posts, lexicon, "subreddit"), per=["subreddit"]
    )
    return timelines.select(
        "subreddit", "date", "count", "mean_sentiment", "rolling_mean"
    )


def engagement_by_polarity(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the post count and the mean and median engagement by sentiment polarity and hour."""
    scored = _prepare_scored_posts(
        with_engagement(posts), lexicon, "engagement_norm"
    ).fillna({"polarity": "neutral"})
    summary = count_mean_median(scored, ["polarity", "hour"], "engagement_norm")
    return summary.toDF(
        "polarity", "hour", "n_posts", "mean_engagement", "median_engagement"
    )


def influencer_profiles(
    posts: DataFrame, ranks: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Enrich ``(user, pagerank)`` rows with the user's post engagement and the sentiment of mentions by others."""
    posts = posts.withColumn("writer", author_of(posts))
    author_stats = (
        with_engagement(posts)
        .groupBy(col("writer").alias("user"))
        .agg(
            count("*").alias("n_posts"), avg("engagement_norm").alias("mean_engagement")
        )
    )
    posts_with_mentions = posts.filter(col("text").contains("@"))
    non_self_mentions = array_except(mentions("text"), array("writer"))
    mention_stats = (
        with_sentiment(posts_with_mentions, lexicon, remove_links("text"))
        .select("sent_compound", explode(non_self_mentions).alias("user"))
        .groupBy("user")
        .agg(
            count("*").alias("n_mentioning_posts"),
            avg("sent_compound").alias("mean_mention_sentiment"),
        )
    )
    profiles = ranks.join(author_stats, "user", "left").join(
        mention_stats, "user", "left"
    )
    return profiles.fillna({"n_posts": 0, "n_mentioning_posts": 0})


def community_profiles(
    posts: DataFrame,
    communities: DataFrame,
    lexicon: Lexicon,
    tokens: Column,
    n_keywords: int = N_KEYWORDS,
) -> DataFrame:
    """Summarize the keywords, sentiment and engagement of each community, given ``(user, community)`` rows.

    Returns ``n_posts``, ``mean_sentiment`` (full rules), ``mean_engagement`` (normalized over all posts) and the most
    frequent ``keywords`` in the topic job's vocabulary. Communities without posts get null means and an empty list.
    """
    communities = materialize(communities)
    posts = posts.withColumn("user", author_of(posts))
    scored = with_sentiment(
        with_engagement(posts), lexicon, remove_links("text"), full_rules=True
    )
    # Pre-aggregate per author to keep text out of the join and avoid skew from prolific authors.
    sum_exprs = (
        F.sum(name).alias(name) for name in ("sent_compound", "engagement_norm")
    )
    user_totals = scored.groupBy("user").agg(count("*").alias("n_posts"), *sum_exprs)
    stats = (
        communities.join(user_totals, "user", "left")
        .groupBy("community")
        .agg(
            expr("coalesce(sum(n_posts), 0) AS n_posts"),
            expr("sum(sent_compound) / sum(n_posts) AS mean_sentiment"),
            expr("sum(engagement_norm) / sum(n_posts) AS mean_engagement"),
        )
    )

    # Materialize so that the vocabulary, the counts and Spark's empty-array filter don't each re-tokenize the text.
    tokenized = materialize(posts.select("user", tokens.alias("tokens")))
    vocabulary = materialize(
        build_vocabulary(tokenized, col("tokens"), PRUNING).select("term")
    )
    terms = join_lookup(tokenized, communities, "user").select(
        "community", explode("tokens").alias("term")
    )
    term_counts = materialize(terms.groupBy("community", "term").count())
    release_materialized(tokenized)
    vocab_counts = join_lookup(term_counts, vocabulary, "term")
    keywords = keyword_lists(
        top_k(vocab_counts, n_keywords, [desc("count"), "term"], ["community"]),
        "community",
    )
    return stats.join(keywords, "community", "left").withColumn(
        "keywords", coalesce("keywords", array())
    )


def topic_sentiment_engagement(model: TopicModel, assignments: DataFrame) -> DataFrame:
    """Return each topic's keywords, post count, mean sentiment and mean engagement, grouping by dominant topic.

    ``assignments`` must have ``dominant_topic``, ``sent_compound`` and ``engagement_norm``.
    """
    stats = assignments.groupBy(col("dominant_topic").alias("topic_id")).agg(
        count("*").alias("n_posts"),
        avg("sent_compound").alias("mean_sentiment"),
        avg("engagement_norm").alias("mean_engagement"),
    )
    return (
        keyword_lists(model.keywords(), "topic_id")
        .join(stats, "topic_id", "left")
        .fillna({"n_posts": 0})
    )
