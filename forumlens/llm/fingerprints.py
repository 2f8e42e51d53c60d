"""FracMinHash text sketches, implemented with built-in DataFrame operations.

A sketch retains every shingle hash that falls in the lowest fixed fraction of the hash space (Irber
et al. 2022). It grows with the text and samples all texts consistently, so it can estimate the containment of a short
text in a very long one, and the sketch of a collection is the union of its texts' sketches.

A sketch is a struct whose ``hashes`` field holds the sorted retained hashes. If a text is too short to retain any,
``digest`` is set to a hash of all its words so that it matches only identical texts. Otherwise ``digest`` is null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import WORD, column, sanitize_text
from forumlens.schemas import require_columns

DEFAULT_SKETCH_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def sketch(
    text: str,
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Compute the sketch of each full text in a column.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is one shingle.
    Null and blank texts have no shingles and produce equal sketches.
    """
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise ConfigurationError(
            "fraction must lie in (0, 1], and a shingle needs at least one word."
        )
    max_hash = round(fraction * 2**64) - 2**63 - 1

    def sketch_words(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start + 1, shingle_words))
        )
        retained = F.filter(
            hashes, lambda value: (value <= max_hash) & (size(words) > 0)
        )
        return _as_sketch(sort_array(array_distinct(retained)), xxhash64(words))

    words = regexp_extract_all(lower(sanitize_text(text)), lit(WORD), 0)
    return _bind_once(transform(words, lambda word: xxhash64(word)), sketch_words)


def _as_sketch(hashes: Column, digest: Column) -> Column:
    return _bind_once(
        hashes,
        lambda retained: struct(
            retained.alias("hashes"), when(size(retained) == 0, digest).alias("digest")
        ),
    )


def with_sketches(
    documents: DataFrame,
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    *,
    text: str = "text",
) -> DataFrame:
    """Add or replace the ``sketch`` column, without a shuffle.

    Each row is sketched independently and in full, so duplicate rows are preserved and empty input stays empty.
    """
    return require_columns(documents, text).withColumn(
        "sketch", sketch(text, fraction, shingle_words)
    )


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    hashes = sort_array(array_union(left["hashes"], right["hashes"]))
    return _as_sketch(hashes, least(left["digest"], right["digest"]))


def merge_sketches_by_group(df: DataFrame, *group_columns: str) -> DataFrame:
    """Union each group's ``sketch`` values, returning one row per ``hash`` because the sketch grows with the group."""
    return df.select(
        *map(column, group_columns), explode("sketch.hashes").alias("hash")
    ).distinct()


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``, from 0 to 1."""
    return _overlap_ratio(query, reference, size(query["hashes"]))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles, from 0 to 1."""
    return _overlap_ratio(
        left, right, size(array_union(left["hashes"], right["hashes"]))
    )


def _overlap_ratio(left: Column, right: Column, total: Column) -> Column:
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(intersection_size, total),
        left["digest"].eqNullSafe(right["digest"]).cast("double"),
    )


def serialize_sketch(sketch_col: Column) -> Column:
    """Serialize a sketch as space-separated hex hashes, or as ``=`` followed by its digest if it has no hashes."""
    hashes = array_join(
        transform(sketch_col["hashes"], lambda value: F.hex(value)), " "
    )
    return lower(coalesce(concat(lit("="), F.hex(sketch_col["digest"])), hashes))
