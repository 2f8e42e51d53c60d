"""Operators on tables with one row per post, or per stored version of a post."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, xxhash64

from forumlens.functions import measures
from forumlens.functions.cleaning import clean_basic, clean_web
from forumlens.functions.times import parse_timestamp, to_epoch_seconds
from forumlens.functions.tokens import null_to_empty
from forumlens.operators.ranking import best_per_key, first_rows, number_rows
from forumlens.schemas import resolve_column_name, quoted, require_columns

# Primary key of documents in the post store.
STORE_KEY = "_id"


def _column_or_null(posts: DataFrame, name: str, sql_type: str) -> Column:
    return (
        col(name).try_cast(sql_type)
        if name in posts.columns
        else lit(None).cast(sql_type)
    )


def _tiebreaker(posts: DataFrame) -> Column:
    """Return a tiebreaker for duplicate posts: the store key if present, otherwise a row hash."""
    return (
        col(STORE_KEY)
        if STORE_KEY in posts.columns
        else xxhash64(*map(quoted, posts.columns))
    )


def created_time(posts: DataFrame) -> Column:
    """Parse ``created_utc`` as a timestamp regardless of its type, or return null if the column is missing."""
    if "created_utc" not in posts.columns:
        return lit(None).cast("timestamp")
    return parse_timestamp(col("created_utc"), posts.schema["created_utc"].dataType)


def with_parsed_time(posts: DataFrame) -> DataFrame:
    """Convert ``created_utc`` to a timestamp."""
    return posts.withColumn("created_utc", created_time(posts))


def with_epoch_time(posts: DataFrame) -> DataFrame:
    """Convert a timestamp or date ``created_utc`` to epoch seconds, the format used by the post store."""
    if dict(posts.dtypes).get("created_utc") not in (
        "timestamp",
        "timestamp_ntz",
        "date",
    ):
        return posts
    return posts.withColumn("created_utc", to_epoch_seconds(created_time(posts)))


def replace_nan_with_null(posts: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since other tools write NaN for missing values."""
    float_cols = (name for name, dtype in posts.dtypes if dtype in ("float", "double"))
    return posts.withColumns(
        {name: measures.nan_to_null(quoted(name)) for name in float_cols}
    )


def clean_posts(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Fill missing titles and add ``clean_text``, the body without links and stop words."""
    require_columns(posts, "title", "text")
    return posts.withColumns(
        {"title": null_to_empty("title"), "clean_text": clean_web("text", stop_words)}
    )


def ensure_clean_text(posts: DataFrame) -> DataFrame:
    """Fill nulls in ``clean_text`` with ``''``, or derive the column from ``text`` with basic cleaning if absent."""
    source = resolve_column_name(posts, ("clean_text", "text"), "text")
    return posts.withColumn(
        "clean_text",
        null_to_empty(source) if source == "clean_text" else clean_basic(source),
    )


def with_engagement(
    posts: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Add ``engagement_raw`` and ``engagement_norm``, its min-max normalization to 0..1.

    The minimum and maximum are computed over ``reference_df``, which defaults to ``posts``.
    """
    reference_df = posts if reference_df is None else reference_df
    raw = measures.engagement_score(
        _column_or_null(posts, "score", "double"),
        _column_or_null(posts, "num_comments", "double"),
    )
    bounds = reference_df.agg(
        struct(F.min(raw).alias("low"), F.max(raw).alias("high"))
    ).scalar()
    low = col("_bounds.low")
    high = col("_bounds.high")
    return (
        posts.withColumns({"engagement_raw": raw, "_bounds": bounds})
        .withColumn(
            "engagement_norm", measures.ratio(col("engagement_raw") - low, high - low)
        )
        .drop("_bounds")
    )


def deduplicate_posts(posts: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Keep one row per post, preferring the most comments, then the highest score, and drop the store key.

    ``extra_aggs`` are additional named aggregates computed over all rows of each post.
    """
    metric_cols = (
        _column_or_null(posts, name, "bigint") for name in ("num_comments", "score")
    )
    priority = struct(*metric_cols, _tiebreaker(posts))
    return best_per_key(posts, ["post_id"], priority, **extra_aggs).drop(STORE_KEY)


def latest_posts(posts: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the ``limit`` newest rows (all if ``None`` or 0), numbered by ``position``. Null timestamps sort last."""
    created_at = created_time(posts)
    sort_key = struct(
        created_at.isNull(),
        -unix_micros(created_at),
        "post_id",
        _tiebreaker(posts).alias("copy"),
    )
    keyed = posts.withColumn("_recency", sort_key)
    ranked = (
        first_rows(keyed, limit, "_recency")
        if limit
        else number_rows(keyed, ["_recency"])
    )
    return ranked.select(col("position").cast("bigint"), *map(quoted, posts.columns))
