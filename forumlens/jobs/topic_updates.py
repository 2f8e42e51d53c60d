"""Job that incrementally updates a saved topic model."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from forumlens.errors import MissingModelError
from forumlens.functions.tokens import alpha_tokens, word_tokens
from forumlens.operators.features import FeatureModels
from forumlens.operators.posts import ensure_clean_text
from forumlens.operators.topics.model import TopicModel
from forumlens.operators.topics.online import (
    LearningSchedule,
    term_shifts,
    update_topics,
)
from forumlens.runtime import ensure_min_partitions
from forumlens.sources.formats import read_posts, require_separate_paths
from forumlens.sources.manifest import read_manifest

log = logging.getLogger(__name__)


def update_saved_topics(
    spark: SparkSession,
    model_path: str,
    posts_path: str,
    output: str,
    schedule: LearningSchedule = LearningSchedule(),
) -> DataFrame:
    """Update a model saved by the topic job or the feature job with new posts, and return the per-term shifts.

    A model of the same type is saved to ``output``, ready for scoring and further updates. The original model is never
    modified, so it stays usable if the job fails. Posts are tokenized the same way as in the original fit.
    """
    is_from_topic_job = "n_topics" in read_manifest(
        spark, model_path, MissingModelError
    )
    for inner_path, outer_path in (
        (posts_path, output),
        (model_path, output),
        (output, model_path),
    ):
        require_separate_paths(spark, inner_path, outer_path)

    if is_from_topic_job:
        # Stop words removed during fitting have no weights in the model, so no stop word list is needed here.
        posts = ensure_min_partitions(read_posts(spark, posts_path, "text"))
        tokens = word_tokens("text")
        original = TopicModel.load(spark, model_path)
        updated = update_topics(original, posts, tokens, schedule)
        updated.save(output)
    else:
        posts = ensure_clean_text(ensure_min_partitions(read_posts(spark, posts_path)))
        tokens = alpha_tokens("clean_text")
        models = FeatureModels.load(spark, model_path)
        original = models.topics
        updated = update_topics(models.topics, posts, tokens, schedule)
        replace(models, topics=updated).save(output)
    n_occurrences = updated.weights.totals.sum() - original.weights.totals.sum()
    log.info(
        "Updated %d topics from %.0f uses of their terms and saved them to %s",
        updated.n_topics,
        n_occurrences,
        output,
    )
    return term_shifts(original, updated, posts, tokens)
