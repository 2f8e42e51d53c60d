"""Per-post term counts, computed without a shuffle by sorting each token array so that duplicates are adjacent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, sort_array


def term_counts(posts: DataFrame, tokens: Column, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, ``term`` and the term frequency ``tf`` for each distinct token in each post."""
    run_ends_expr = "array_remove(transform(_sorted, (token, i) -> if(token = get(_sorted, i + 1), -1, i)), -1)"
    return (
        posts.select(*keep_cols, sort_array(tokens).alias("_sorted"))
        .selectExpr("*", f"{run_ends_expr} AS _ends")
        .selectExpr("*", "posexplode_outer(_ends) AS (_run, _end)")
        .filter("_run IS NOT NULL")
        .selectExpr(
            *keep_cols,
            "_sorted[_end] AS term",
            "bigint(_end - coalesce(get(_ends, _run - 1), -1)) AS tf",
        )
    )


def _pairs(posts: DataFrame, words: Column) -> DataFrame:
    """Return a ``pairs`` array of ``(word, next)`` structs per post. ``next`` is null for the last word."""
    shifted = posts.select(words.alias("word")).selectExpr(
        "word", "slice(word, 2, size(word)) AS next"
    )
    return shifted.selectExpr("arrays_zip(word, next) AS pairs")


def explode_words_and_bigrams(posts: DataFrame, words: Column) -> DataFrame:
    """Explode posts into one ``term`` row per word or bigram occurrence."""
    pairs = _pairs(posts, words).selectExpr("inline_outer(pairs)")
    return pairs.selectExpr("stack(2, word, concat(word, ' ', next)) AS term").filter(
        "term IS NOT NULL"
    )


def word_and_bigram_frequencies(posts: DataFrame, words: Column) -> DataFrame:
    """Count the occurrences (``corpus_freq``) and posts (``doc_freq``) for each word or bigram ``term``."""
    # A single sort of the pairs makes both duplicate words and duplicate bigrams adjacent.
    occurrences = (
        _pairs(posts, words)
        .selectExpr("sort_array(pairs) AS pairs")
        .selectExpr("pairs.word AS words", "pairs.next AS nexts")
        .selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr(
            "word",
            "word IS DISTINCT FROM get(words, place - 1) AS new_word",
            "concat(word, ' ', nexts[place]) AS bigram",
            "nexts[place] IS DISTINCT FROM get(nexts, place - 1) AS new_next",
        )
        .selectExpr(
            "stack(2, word, new_word, bigram, new_word OR new_next) AS (term, first_use)"
        )
        .filter("term IS NOT NULL")
    )
    return occurrences.groupBy("term").agg(
        count("*").alias("corpus_freq"), count_if("first_use").alias("doc_freq")
    )
