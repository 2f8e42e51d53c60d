"""Per-post metrics and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    log1p,
    nanvl,
    regexp_count,
    regexp_replace,
    replace,
    try_divide,
    when,
)

from forumlens.functions import patterns
from forumlens.functions.tokens import null_to_empty

# Weights of votes and comments in the engagement score.
SCORE_WEIGHT = 0.6
COMMENT_WEIGHT = 0.4

# Absolute sentiment must strictly exceed this threshold to count as positive or negative.
POLARITY_THRESHOLD = 0.2


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited tokens."""
    return _count(text, f"{patterns.NON_SPACE}+")


def text_stats(text: Column | str) -> dict[str, Column]:
    """Return length, word, URL, uppercase and punctuation metrics keyed by name. Lengths are in code points."""
    text = null_to_empty(text)
    length = F.length(text).cast("bigint")
    n_words = word_count(text)
    # Strip a-z and spaces first, so the three regex scans below cover only about a tenth of the text.
    remaining_chars = regexp_replace(text, "[a-z ]+", "")
    total_word_length = F.length(replace(text, lit(" "))) - _count(
        remaining_chars, patterns.SPACE
    )
    return {
        "text_length": length,
        "word_count": n_words,
        "avg_word_len": total_word_length / greatest(n_words, lit(1)),
        "has_url": text.rlike(patterns.URL).cast("int"),
        "uppercase_ratio": _count(remaining_chars, patterns.UPPER_CASE)
        / greatest(length, lit(1)),
        "punctuation_count": _count(remaining_chars, patterns.PUNCTUATION),
    }


def engagement_score(
    score: Column | str = "score", num_comments: Column | str = "num_comments"
) -> Column:
    """Return a weighted sum of log-scaled vote and comment counts. Null and negative counts are treated as 0."""
    log_votes, log_comments = (
        log1p(greatest(count, lit(0))) for count in (score, num_comments)
    )
    return SCORE_WEIGHT * log_votes + COMMENT_WEIGHT * log_comments


def polarity(sentiment: Column, threshold: float = POLARITY_THRESHOLD) -> Column:
    """Label sentiment beyond the threshold ``'positive'`` or ``'negative'``. Neutral, null and NaN map to null."""
    score = nan_to_null(sentiment)
    return when(score > threshold, "positive").when(score < -threshold, "negative")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since NaN propagates through averages and compares greater than every number."""
    return nanvl(value, lit(None))


def _count(text: Column | str, pattern: str) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern)).cast("bigint")
