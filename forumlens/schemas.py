"""Input table schemas and column validation for caller-supplied DataFrames."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from forumlens.errors import MissingColumnError

# Polled feed: one row per post per poll.
SUBMISSIONS = (
    "id string, author string, title string, selftext string, score bigint, created_utc double, "
    "num_comments bigint, subreddit string, fetched_at timestamp"
)
# Output of a single collection run: one row per post.
RAW_POSTS = (
    "platform string, post_id string, author string, title string, text string, score bigint, "
    "created_utc timestamp, num_comments bigint"
)
# Post store: each poll appends the posts it fetched.
STORED_POSTS = (
    "_id string, platform string, post_id string, author string, title string, text string, score bigint, "
    "created_utc double, num_comments bigint"
)
# Export of a schemaless post store: one JSON document per line.
POST_DOCS = "line_id bigint, doc string"
# Posts with a sentiment score from a monitoring service and a manually assigned topic label.
RATED_POSTS = "post_id bigint, author_id string, text string, created_at string, sentiment double, topic_label int"
# Target table for feature upserts.
FEATURE_STORE = "post_id string, author string, score bigint, created_utc double, num_comments bigint, campaign string"

# Lookup tables that configure the text operators. Their size is independent of post volume.
LEXICON = "token string, valence double"
MODIFIERS = "token string, kind string, weight double"
EMOJI_NAMES = "emoji string, description string"
STOP_WORDS = "word string, list_name string"
WORD_VECTORS = "token string, vec array<float>"

# Data types of the CSV columns exchanged between jobs, matched by column name pattern.
_CSV_COLUMN_TYPES = {
    "string": r"_id|id|post_id|platform|subreddit|campaign|author|author_id|title|text|selftext|clean_text|doc"
    r"|created_at|date",
    "bigint": r"score|num_comments|text_length|word_count|punctuation_count|n_posts",
    "int": r"has_url|dominant_topic|topic_label|topic_id",
    "double": r"sentiment|sent_(neg|neu|pos|compound)|engagement_(raw|norm)|avg_word_len|uppercase_ratio"
    r"|topic_confidence|coherence|pagerank|(topic|tfidf_lsa|embedding)_\d+",
    "timestamp": r"created_utc|created_utc_parsed|fetched_at",
}


def get_declared_type(column: str) -> str | None:
    """Return the declared data type of a CSV column, or ``None`` if the name is unknown."""
    return next(
        (
            dtype
            for dtype, pattern in _CSV_COLUMN_TYPES.items()
            if re.fullmatch(pattern, column)
        ),
        None,
    )


def quoted(column: str) -> str:
    """Quote a column name with backticks so that Spark resolves it even if it contains dots or spaces."""
    return "`" + column.replace("`", "``") + "`"


def require_columns(df: DataFrame, *required: str) -> DataFrame:
    """Validate that ``df`` has all required columns and return it unchanged."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"The input lacks the column(s) {missing}; it has {df.columns}."
        )
    return df


def resolve_column_name(df: DataFrame, candidates: Sequence[str], role: str) -> str:
    """Return the first candidate column name for ``role`` that exists in ``df``."""
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingColumnError(
        f"The input has no {role} column; expected one of {list(candidates)}."
    )
