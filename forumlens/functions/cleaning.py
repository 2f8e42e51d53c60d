"""Three levels of text cleaning. All return ``''`` for null input.

Bare URLs are removed before Markdown links, and the URL match consumes the closing parenthesis, so
``[guide](https://a.example) end`` becomes ``[guide]( end``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    contains,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from forumlens.functions import patterns
from forumlens.functions.tokens import (
    is_in_word_set,
    null_to_empty,
    space_tokens,
    without,
)


def remove_links(text: Column | str, url_pattern: str = patterns.URL) -> Column:
    """Remove bare URLs and Markdown links, leaving whitespace unchanged."""
    without_urls = regexp_replace(null_to_empty(text), url_pattern, "")
    without_links = regexp_replace(without_urls, patterns.MARKDOWN_LINK_OR_REST, "$1$2")
    return when(contains(text, lit("[")), without_links).otherwise(without_urls)


def clean_basic(text: Column | str) -> Column:
    """Remove ``http`` and Markdown links and normalize whitespace."""
    return trim(regexp_replace(remove_links(text), patterns.IRREGULAR_WHITESPACE, " "))


def clean_web(text: Column | str, stop_words: Collection[str] = ()) -> Column:
    """Apply basic cleaning and remove ``www.`` URLs and stop words. Case and punctuation are preserved."""
    return remove_stop_words(remove_links(text, patterns.URL_OR_WWW), stop_words)


def clean_strict(text: Column | str, stop_words: Collection[str]) -> Column:
    """Normalize text to lowercase ASCII letters and digits, removing links and stop words."""
    normalized = lower(
        regexp_replace(remove_links(text), patterns.NON_ALPHANUMERIC_ASCII, "")
    )
    return array_join(without(space_tokens(normalized), stop_words), " ")


def remove_stop_words(text: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words case-insensitively. Tokens are split on whitespace only, so ``the,`` is kept."""
    filtered_tokens = F.filter(
        space_tokens(text), lambda token: ~is_in_word_set(lower(token), stop_words)
    )
    return array_join(filtered_tokens, " ")
