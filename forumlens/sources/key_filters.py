"""Data-skipping filters for looking up a batch's keys in Parquet. They never exclude a matching row.

Range filters suit clustered keys, such as recent IDs, in files sorted by key. Bloom filters work for keys in
any order, but require the keys to be inlined in the query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, left, lit, sequence

from forumlens.runtime import cached

# Maximum number of keys in an IN list. With many more, most row groups would have Bloom filter false positives.
MAX_IN_LIST_KEYS = 2_000
# Maximum number of ranges in a lookup filter, and maximum length of the prefix used to group keys into ranges.
_MAX_RANGES = 32
_MAX_PREFIX_LENGTH = 12


def bloom_filter_options(key_col: str) -> dict[str, str]:
    """Return writer options for an adaptively sized Bloom filter on ``key_col``, capped at 1 MB per row group.

    A row group is read if any lookup key might be present, so the per-key false positive rate must be very low.
    """
    return {
        f"parquet.bloom.filter.enabled#{key_col}": "true",
        f"parquet.bloom.filter.fpp#{key_col}": "0.000001",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{key_col}": "10",
        "parquet.block.row.count.limit": "200000",
    }


def build_key_in_filter(batch_df: DataFrame, key_col: str) -> Column:
    """Build an IN filter on the batch's distinct keys, or an always-true filter if there are too many.

    Spark uses it for bucket pruning, and Parquet checks each row group's Bloom filter before reading any values.
    """
    keys = [
        row[0] for row in batch_df.select(key_col).distinct().take(MAX_IN_LIST_KEYS + 1)
    ]
    return col(key_col).isin(keys) if len(keys) <= MAX_IN_LIST_KEYS else lit(True)


def build_key_range_filter(batch_df: DataFrame, key_col: str) -> Column:
    """Build a range filter that covers all of the batch's keys, which must be strings.

    Keys are grouped by the longest prefix that yields at most ``_MAX_RANGES`` groups, so an old, late-arriving key
    gets its own narrow range instead of widening one range to span the whole store.
    """
    exploded_df = batch_df.select(
        key_col, explode(sequence(lit(0), lit(_MAX_PREFIX_LENGTH))).alias("_length")
    )
    prefix_groups = exploded_df.groupBy(
        "_length", left(key_col, "_length").alias("_prefix")
    )
    with cached(
        prefix_groups.agg(F.min(key_col).alias("low"), F.max(key_col).alias("high"))
    ) as ranges_df:
        valid_lengths_df = (
            ranges_df.groupBy("_length").count().filter(col("count") <= _MAX_RANGES)
        )
        selected_ranges_df = ranges_df.filter(
            col("_length") == valid_lengths_df.agg(F.max("_length")).scalar()
        )
        return _within(
            col(key_col), sorted(selected_ranges_df.select("low", "high").collect())
        )


def _within(key: Column, ranges: Sequence[tuple[str, str]]) -> Column:
    """Build a predicate matching keys in any of the sorted ranges, nested as a binary search to reduce comparisons."""
    if not ranges:
        return lit(False)
    in_bounds = key.between(ranges[0][0], ranges[-1][1])
    mid = len(ranges) // 2
    return (
        in_bounds & (_within(key, ranges[:mid]) | _within(key, ranges[mid:]))
        if mid
        else in_bounds
    )
