"""Batch job that cleans post text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators.posts import clean_posts
from forumlens.runtime import ensure_min_partitions
from forumlens.sources.formats import read_posts, require_separate_paths, write_table
from forumlens.sources.word_tables import StopLists

log = logging.getLogger(__name__)


def clean(
    spark: SparkSession, posts_path: str, output_path: str, stop_lists: StopLists
) -> DataFrame:
    """Write all raw posts with a ``clean_text`` column containing the body without links or stop words."""
    require_separate_paths(spark, posts_path, output_path)
    posts = ensure_min_partitions(read_posts(spark, posts_path, "title", "text"))
    cleaned = write_table(clean_posts(posts, stop_lists.clean), output_path)
    log.info("Wrote the cleaned posts to %s", output_path)
    return cleaned
