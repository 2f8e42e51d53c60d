"""Vocabularies pruned by document frequency, and bag-of-words representations of posts."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, count, desc, explode, floor, lit

from forumlens.errors import EmptyVocabularyError
from forumlens.operators.ranking import top_k
from forumlens.operators.skew import HotKeys
from forumlens.operators.terms import term_counts
from forumlens.runtime import broadcast_if_small


@dataclass(frozen=True)
class Pruning:
    """Keep terms found in at least ``min_posts`` posts and at most the fraction ``max_share`` of all posts.

    ``max_terms``, if set, then caps the vocabulary size, keeping the terms with the highest document frequency.
    """

    min_posts: int = 5
    max_share: float = 0.5
    max_terms: int | None = None


def build_vocabulary(posts: DataFrame, tokens: Column, pruning: Pruning) -> DataFrame:
    """Return ``(term, doc_freq)`` for the terms retained by ``pruning``, plus ``term_id`` if ``max_terms`` is set."""
    # Use decimal arithmetic to avoid floating-point error, so that 95% of 100 posts is exactly 95.
    max_posts = posts.agg(
        floor(count("*") * lit(Decimal(str(pruning.max_share))))
    ).scalar()
    terms = (
        posts.select(explode(array_distinct(tokens)).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("doc_freq"))
        .filter(col("doc_freq").between(pruning.min_posts, max_posts))
    )
    if pruning.max_terms is None:
        return terms
    top_terms = top_k(terms, pruning.max_terms, [desc("doc_freq"), "term"])
    return top_terms.selectExpr("term", "int(rank - 1) AS term_id", "doc_freq")


def require_terms(vocabulary: DataFrame) -> DataFrame:
    """Return ``vocabulary``, or raise ``EmptyVocabularyError`` if it is empty."""
    if vocabulary.isEmpty():
        raise EmptyVocabularyError()
    return vocabulary


def bag_of_words(posts: DataFrame, tokens: Column, vocabulary: DataFrame) -> DataFrame:
    """Return ``(post_id, term, tf)`` and the vocabulary's columns for each vocabulary term in each post.

    Pass a materialized vocabulary. If it is small it is broadcast and the posts are not shuffled at all;
    otherwise the join is salted for the terms with the highest document frequency.
    """
    counts = term_counts(posts, tokens, "post_id")
    hot_keys = HotKeys.find(vocabulary, "term", weight="doc_freq")
    return hot_keys.join(counts, broadcast_if_small(vocabulary), "term")
