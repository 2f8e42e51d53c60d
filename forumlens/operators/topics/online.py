"""Incremental topic model updates from new posts only, using online variational Bayes (Hoffman, Blei and Bach 2010).

New posts are split into mini-batches. For each one, expected counts are computed under the current topics and scaled
to the size of the corpus seen so far, and the topics move towards that estimate. The learning rate decays as the corpus
grows relative to the mini-batch, so a small batch cannot dominate a model trained on many posts.

The number of tokens a model has seen is the sum of its weights minus the prior, so any saved model can be updated
repeatedly without storing additional state.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, count, crc32, explode, expr, get, lit

from forumlens.errors import ConfigurationError
from forumlens.kernels.dirichlet import expected_counts, term_affinities
from forumlens.kernels.matrices import SparseRows
from forumlens.operators.topics.model import TopicModel
from forumlens.operators.topics.term_weights import TermWeights
from forumlens.runtime import materialize, release_materialized, hint_shuffle_join


@dataclass(frozen=True)
class LearningSchedule:
    """The mini-batch count and learning rate decay for an update.

    The learning rate is ``(offset + t) ** -decay``, where ``t`` is the ratio of tokens already seen to tokens in the
    mini-batch. With ``offset`` and ``decay`` both 1, posts are weighted equally regardless of arrival order. A lower
    ``decay`` favours recent posts, and a higher ``offset`` dampens early updates. The number of mini-batches is fixed
    rather than their size, so that each one can use the whole cluster on large inputs.
    """

    n_batches: int = 4
    decay: float = 0.7
    offset: float = 1.0

    def __post_init__(self) -> None:
        if self.n_batches < 1 or not 0.5 <= self.decay <= 1 or self.offset < 1:
            raise ConfigurationError(
                "An update needs a mini-batch, a decay from 0.5 to 1 and an offset of at least 1."
            )

    def step(self, seen_tokens: float, new_tokens: float) -> float:
        return (self.offset + seen_tokens / new_tokens) ** -self.decay


def update_topics(
    model: TopicModel,
    posts: DataFrame,
    tokens: Column,
    schedule: LearningSchedule = LearningSchedule(),
) -> TopicModel:
    """Return the model updated by one pass over new posts, with the same vocabulary and topic IDs.

    Posts are assigned to mini-batches by a hash of their tokens, so the result does not depend on row order or
    partitioning. Posts without vocabulary terms have no effect, and an empty model is returned unchanged.
    """
    if model.is_empty:
        return model
    batch_col = (crc32(array_join("_tokens", " ")) % schedule.n_batches).alias("_batch")
    batched_posts = materialize(
        posts.select(tokens.alias("_tokens")).select("_tokens", batch_col),
        partition_by="_batch",
    )
    weights = model.weights
    for batch_id in range(schedule.n_batches):
        weights = _apply_minibatch(
            weights,
            batched_posts.filter(col("_batch") == batch_id).select("_tokens"),
            schedule,
        )
    release_materialized(batched_posts)
    return TopicModel(weights)


def _apply_minibatch(
    weights: TermWeights, batch: DataFrame, schedule: LearningSchedule
) -> TermWeights:
    totals, prior = weights.totals, 1 / weights.width

    def run_e_step(counts: SparseRows, local_weights: np.ndarray) -> np.ndarray:
        return expected_counts(counts, term_affinities(local_weights, totals))

    with weights.counted(batch) as corpus:
        expected = weights.summed(corpus, run_e_step, start=np.zeros(weights.width))
    release_materialized(corpus.posts)
    seen_tokens = float(totals.sum()) - weights.n_terms
    new_tokens = float(expected.totals.sum())
    if not new_tokens:
        return weights
    learning_rate = schedule.step(seen_tokens, new_tokens)
    total_tokens = seen_tokens + new_tokens
    retention_factor = (1 - learning_rate) * total_tokens / seen_tokens
    return weights.blended(
        retention_factor,
        expected,
        learning_rate * total_tokens / new_tokens,
        (1 - retention_factor) * prior,
    )


def term_shifts(
    before: TopicModel, after: TopicModel, posts: DataFrame, tokens: Column
) -> DataFrame:
    """Return the ``new_count`` in ``posts`` and the probability before and after an update, per ``topic_id`` and ``term``."""
    new_counts = (
        posts.select(explode(tokens).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("new_count"))
    )
    shifts = (
        _join_before_after(before, after)
        .join(new_counts, "term", "left")
        .fillna({"new_count": 0})
    )
    return shifts.select(
        "topic_id", "term", "new_count", "probability_before", "probability_after"
    )


def topic_drift(before: TopicModel, after: TopicModel) -> DataFrame:
    """Return each topic's ``drift``, with its ``share`` of the total weight and its ``keywords`` after an update.

    ``drift`` is the Hellinger distance between the old and new term distributions: 0 if identical and 1 if disjoint.
    """
    distance = expr(
        "sqrt(sum(pow(sqrt(probability_after) - sqrt(probability_before), 2)) / 2) AS drift"
    )
    sorted_keywords = expr(
        "sort_array(collect_list(struct(rank, term))).term AS keywords"
    )
    share = get(
        lit((after.weights.totals / after.weights.totals.sum()).tolist()), "topic_id"
    )
    drift = _join_before_after(before, after).groupBy("topic_id").agg(distance)
    drift_with_keywords = drift.join(
        after.keywords().groupBy("topic_id").agg(sorted_keywords), "topic_id"
    )
    return drift_with_keywords.select(
        "topic_id", share.alias("share"), "drift", "keywords"
    )


def _join_before_after(before: TopicModel, after: TopicModel) -> DataFrame:
    before_df, after_df = (
        model.term_probabilities().withColumnRenamed(
            "probability", f"probability_{suffix}"
        )
        for model, suffix in ((before, "before"), (after, "after"))
    )
    return before_df.join(hint_shuffle_join(after_df), ["topic_id", "term"])
