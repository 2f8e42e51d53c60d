"""Approximate feed aggregations. Each task keeps a fixed-size sketch instead of the raw values."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from forumlens.functions.measures import engagement_score
from forumlens.functions.times import utc_week
from forumlens.functions.tokens import word_tokens
from forumlens.operators.feed import get_latest_snapshots
from forumlens.operators.terms import explode_words_and_bigrams
from forumlens.runtime import checkpoint

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Per-task frequent-term sketches are merged into at most this many, so that no single task receives them all.
_MAX_SKETCHES = 1_000


def forum_reach(submissions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct posts and authors per forum and ``week``, with totals as week ``'all'``."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _LOG2_REGISTERS
        )

    def estimate_distinct(column: str) -> Column:
        # A merged sketch is estimated from its registers alone, making the result independent of row order.
        merged = hll_union_agg(column)
        return hll_sketch_estimate(hll_union(merged, merged))

    weekly_sketches = submissions.groupBy(
        "subreddit", utc_week("fetched_at").alias("monday")
    ).agg(
        count("*").alias("n_rows"),
        build_sketch("id").alias("posts"),
        build_sketch("author").alias("authors"),
    )
    return (
        weekly_sketches.withColumn(
            "week", expr("explode(array(string(monday), 'all'))")
        )
        .groupBy("subreddit", "week")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            estimate_distinct("posts").alias("approx_posts"),
            estimate_distinct("authors").alias("approx_authors"),
        )
    )


def frequent_terms(
    submissions: DataFrame,
    stop_words: Collection[str],
    support: float = 0.001,
    error: float = 0.0002,
) -> DataFrame:
    """Return the words and bigrams whose relative frequency is at least ``support``.

    Counts are accurate to within ``error * total_terms``, and no term rarer than ``support - error`` is returned.
    """
    # A quarter of the error budget covers the sketches, each off by less than 3.5 / max_tracked of its
    # total. Another quarter covers terms that are too rare to appear in a sketch's top k.
    max_tracked = math.ceil(3.5 / (error / 4))
    k = math.ceil(1 / (error / 4))
    sketches = checkpoint(
        explode_words_and_bigrams(submissions, word_tokens("selftext", stop_words))
        .withColumn("sketch", spark_partition_id() % _MAX_SKETCHES)
        .groupBy("sketch")
        .agg(
            expr(f"approx_top_k(term, {k}, {max_tracked}) AS leaders"),
            count("*").alias("n_terms"),
        )
    )
    return (
        sketches.selectExpr("inline(leaders) AS (term, uses)", "n_terms")
        .filter(f"uses >= n_terms / {k}")
        .groupBy("term")
        .agg(F.sum("uses").alias("approx_count"))
        .withColumn("total_terms", sketches.agg(F.sum("n_terms")).scalar())
        .filter(col("approx_count") >= (support - error / 2) * col("total_terms"))
    )


def engagement_quantiles(submissions: DataFrame) -> DataFrame:
    """Compute ``n_posts`` and approximate engagement percentiles (``p50``, ``p90``, ``p99``) per forum."""
    posts = get_latest_snapshots(
        submissions.select(
            "id", "fetched_at", "subreddit", engagement_score().alias("value")
        )
    )
    return (
        posts.groupBy("subreddit")
        .agg(
            count("*").alias("n_posts"),
            percentile_approx("value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr("subreddit", "n_posts", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )
