"""Input DataFrames shared by several plans."""

from pyspark.sql import DataFrame

from forumlens.operators.posts import clean_posts, deduplicate_posts
from forumlens.operators.trends import prepare_report_posts
from forumlens.runtime import ensure_min_partitions
from forumlens.sources.tables import Tables


def raw_posts(tables: Tables) -> DataFrame:
    """Return the raw posts with enough partitions for expensive text processing."""
    return ensure_min_partitions(tables["raw_posts"])


def cleaned_posts(tables: Tables) -> DataFrame:
    """Return the raw posts with the cleaning job's transformations applied."""
    return clean_posts(raw_posts(tables), tables.stop_lists.clean)


def cleaned_stored_posts(tables: Tables) -> DataFrame:
    """Deduplicate and clean the stored posts, keeping the highest-engagement record for each post."""
    return clean_posts(
        deduplicate_posts(tables["stored_posts"]), tables.stop_lists.clean
    )


def dated_posts(tables: Tables) -> DataFrame:
    """Return the sentiment-scored posts that have a valid timestamp."""
    return prepare_report_posts(tables["rated_posts"])
