"""Text tokenizers. Each preserves order and duplicates, and returns an empty array for null input."""

from __future__ import annotations

import json
import zlib
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    contains,
    crc32,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
    zip_with,
)

from forumlens.functions import patterns
from forumlens.functions.arrays import bind_once


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def _matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(pattern), group)


def is_in_word_set(word: Column, words: Collection[str]) -> Column:
    """Check whether ``word`` is in ``words`` using a hash lookup."""
    return word.isin(sorted(words))


def lookup_words(
    words: Column | str, lookup_table: Mapping[str, Any], value_type: str
) -> Column:
    """Map each word to its value in the constant ``lookup_table``, or to null if it is missing.

    Spark map lookups are linear scans, so the table is hash-bucketed into an array of small maps.
    """
    buckets: list[dict] = [{} for _ in range(len(lookup_table) // 4 + 1)]
    for word, value in lookup_table.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
    buckets_col = from_json(
        lit(json.dumps(buckets, separators=(",", ":"))),
        f"array<map<string, {value_type}>>",
    )
    return transform(
        words,
        lambda word: get(buckets_col, (crc32(word) % len(buckets)).cast("int"))[word],
    )


def without(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array."""
    return (
        F.filter(tokens, lambda token: ~is_in_word_set(token, stop_words))
        if stop_words
        else tokens
    )


def space_tokens(text: Column | str) -> Column:
    """Split on whitespace, preserving case and punctuation."""
    return _matches(text, f"{patterns.NON_SPACE}+")


def stripped_tokens(text: Column | str) -> Column:
    """Split on whitespace and strip surrounding punctuation if three or more characters remain, so ``:)`` is kept."""
    return _matches(text, patterns.STRIPPED_TOKEN, 1)


def alpha_tokens(text: Column | str) -> Column:
    """Extract lowercased runs of 2 to 15 non-digit word characters that do not start with ``_``."""
    return array_remove(_matches(lower(text), patterns.ALPHA_WORD, 1), "")


def word_tokens(text: Column | str, stop_words: Collection[str] = ()) -> Column:
    """Extract lowercased runs of two or more word characters, excluding stop words."""
    return without(_matches(lower(text), patterns.WORD_CHARACTER + "{2,}"), stop_words)


def word_cloud_tokens(text: Column | str) -> Column:
    """Extract lowercased words, keeping apostrophes but stripping a trailing ``'s``. Digit-only tokens are dropped."""
    return array_remove(_matches(lower(text), patterns.CLOUD_WORD, 1), "")


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""

    def join_adjacent(words: Column) -> Column:
        n_pairs = greatest(size(words) - 1, lit(0))
        return zip_with(
            F.slice(words, 1, n_pairs),
            F.slice(words, 2, n_pairs),
            lambda a, b: concat_ws(" ", a, b),
        )

    return bind_once(tokens, join_adjacent)


def with_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their bigrams."""
    return bind_once(tokens, lambda words: concat(words, bigrams(words)))


def words_and_bigrams(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return ``word_tokens`` followed by their bigrams. Stop words are removed first, so bigrams can span them."""
    return with_bigrams(word_tokens(text, stop_words))


def hashtags(text: Column | str) -> Column:
    """Extract the lowercased word after each ``#``."""
    return _matches(when(contains(text, lit("#")), lower(text)), patterns.HASHTAG, 1)


def mentions(text: Column | str) -> Column:
    """Extract the username after each ``@``, preserving case."""
    return _matches(text, patterns.MENTION, 1)
