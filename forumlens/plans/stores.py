"""Query plans for maintaining and searching the post and feature stores. Input tables are copied, never modified."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from forumlens.jobs import screening, upkeep
from forumlens.operators import feed, merging, posts
from forumlens.operators.ranking import best_per_key
from forumlens.plans.inputs import cleaned_posts
from forumlens.runtime import materialize, new_scratch_path
from forumlens.sources.dated_posts import read_time_range, write_by_date
from forumlens.sources.indexed_store import IndexedStore
from forumlens.sources.keyword_index import KeywordIndex
from forumlens.sources.store import Store
from forumlens.sources.tables import Tables
from forumlens.streaming.ingest import sighting_store
from forumlens.streaming.runner import stored_matches

REFRESHES = (datetime(2025, 3, 24, tzinfo=UTC), datetime(2025, 3, 30, tzinfo=UTC))


def append_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the entire feed to the post store and return the store's contents."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "post_store"))
    columns = store.replace(
        tables["stored_posts"].drop(posts.STORE_KEY), bucket_by=None
    ).columns
    return posts.replace_nan_with_null(
        upkeep.append_submissions(store, tables["submissions"]).select(*columns)
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post store, keeping the most up-to-date version of each post."""
    store = Store(spark, new_scratch_path(spark, "post_store"))
    return posts.with_parsed_time(
        upkeep.compact_posts(Tables(spark, data_dir)["stored_posts"], store)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated post IDs with their row counts and distinct version counts."""
    stored_posts = Tables(spark, data_dir)["stored_posts"]
    return merging.duplicate_keys(
        stored_posts, versioned_by=["title", "text", "score", "num_comments"]
    )


def latest_posts(
    spark: SparkSession, data_dir: str, limit: int | None = 500
) -> DataFrame:
    """Return the latest ``limit`` rows of the post store, or all rows if ``limit`` is ``None`` or 0."""
    stored_posts = posts.with_parsed_time(Tables(spark, data_dir)["stored_posts"])
    return posts.latest_posts(stored_posts, limit).drop(posts.STORE_KEY)


def time_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 2, 10, 6, tzinfo=UTC),
    end: datetime = datetime(2025, 2, 24, 18, tzinfo=UTC),
) -> DataFrame:
    """Read the posts created in ``[start, end)`` from a date-partitioned copy of the post store."""
    path = new_scratch_path(spark, "posts_by_date")
    write_by_date(Tables(spark, data_dir)["stored_posts"], path)
    return read_time_range(spark, path, start, end)


def upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature store after upserting updated counts and an engagement column from the post store."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "feature_store"))
    store.replace(tables["feature_store"])
    return upkeep.upsert_features(
        store, upkeep.engagement_updates(tables["stored_posts"])
    )


def upsert_tallies(
    spark: SparkSession, data_dir: str, refresh_times: Sequence[datetime] = REFRESHES
) -> DataFrame:
    """Count the inserted, updated and unchanged posts for each ``refresh`` of the feature store from the feed.

    Each refresh upserts the latest snapshot of every post polled since the previous refresh, and a final refresh
    covers the rest of the feed. ``n_posts`` is the table's row count after each refresh. All metrics are collected
    during the writes.
    """
    tables, rows = Tables(spark, data_dir), []
    store = Store(spark, new_scratch_path(spark, "feature_store"))
    store.replace(tables["feature_store"])
    for refresh_id, batch in enumerate(
        feed.split_at_times(tables["submissions"], refresh_times), 1
    ):
        latest = feed.get_latest_snapshots(
            batch.select("id", "fetched_at", *upkeep.TRACKED_COLUMNS)
        )
        metrics = store.upsert_with_tally(
            latest.selectExpr("id AS post_id", *upkeep.TRACKED_COLUMNS)
        )
        rows.append((refresh_id, *metrics, store.count()))
    return spark.createDataFrame(
        rows,
        "refresh int, n_new bigint, n_changed bigint, n_same bigint, n_posts bigint",
    )


def _merge_export(tables: Tables) -> tuple[Store, str]:
    store = Store(tables.spark, new_scratch_path(tables.spark, "feature_store"))
    quarantine_path = new_scratch_path(tables.spark, "quarantine")
    store.replace(tables["feature_store"])
    screening.upsert_export(store, tables.path("post_docs"), quarantine_path)
    return store, quarantine_path


def upsert_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score and comment count from each post's last schema-valid export line into the feature store."""
    store, _ = _merge_export(Tables(spark, data_dir))
    return store.read()


def export_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines quarantined during the feature store upsert, with the reason for each."""
    _, quarantine_path = _merge_export(Tables(spark, data_dir))
    return spark.read.parquet(quarantine_path).select(
        "line_id", "post_id", screening.REASON_COLUMN
    )


def latest_poll_lookup(
    spark: SparkSession, data_dir: str, since: datetime = REFRESHES[-1]
) -> DataFrame:
    """For each post polled at or after ``since``, return the count and last fetch time of its snapshots before then.

    The IDs are spread across the entire store, so the lookup uses the store's Bloom filters.
    """
    earlier_polls, recent_polls = feed.split_at_times(
        Tables(spark, data_dir)["submissions"], [since]
    )
    store = sighting_store(spark, new_scratch_path(spark, "post_store"))
    store.append(feed.to_stored_posts(earlier_polls, "fetched_at"))
    lookup_keys = materialize(recent_polls.selectExpr("id AS post_id").distinct())
    agg_exprs = count("*").alias("n_stored"), F.max("fetched_at").alias("last_stored")
    snapshot_stats = (
        stored_matches(lookup_keys, store, ["post_id"])
        .groupBy("post_id")
        .agg(*agg_exprs)
    )
    return lookup_keys.join(snapshot_stats, "post_id", "left").fillna({"n_stored": 0})


def feature_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feature store rows an upsert from the post store would insert, update or leave unchanged."""
    tables = Tables(spark, data_dir)
    return upkeep.report_changes(
        tables["feature_store"],
        tables["stored_posts"],
        new_scratch_path(spark, "changes"),
    )


def reindex_after_upsert(
    spark: SparkSession,
    data_dir: str,
    initial_load_cutoff: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Return a feature table's keyword index after an initial load and an upsert, with each post's score and date.

    The initial load takes each post's earliest snapshot before ``initial_load_cutoff``. The upsert then applies
    the latest snapshots that have not been loaded yet.
    """
    tables = Tables(spark, data_dir)
    store = IndexedStore.create(
        spark, new_scratch_path(spark, "feature_store"), tables.stop_lists.clean
    )
    initial_polls = tables["submissions"].filter(
        col("fetched_at") < initial_load_cutoff
    )
    loaded_posts = upkeep.upsert_sightings(
        store, best_per_key(initial_polls, ["id"], -unix_micros("fetched_at"))
    )
    loaded_keys = loaded_posts.selectExpr("post_id AS id", "fetched_at")
    upkeep.upsert_sightings(
        store,
        feed.get_latest_snapshots(tables["submissions"]).join(
            loaded_keys, loaded_keys.columns, "left_anti"
        ),
    )
    post_metadata = store.by_date().select("post_id", "score", "date")
    return (
        store.postings()
        .join(post_metadata, "post_id")
        .select("term", "post_id", "tf", "score", "date")
    )


def _build_keyword_index(tables: Tables) -> KeywordIndex:
    path = new_scratch_path(tables.spark, "keyword_index")
    return KeywordIndex.build(cleaned_posts(tables), path, tables.stop_lists.clean)


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword index over the cleaned posts and return its postings."""
    return _build_keyword_index(Tables(spark, data_dir)).postings()


def keyword_search(
    spark: SparkSession, data_dir: str, query: str = "Budget for the ads campaign"
) -> DataFrame:
    """Search the keyword index for posts that contain any term in ``query``."""
    tables = Tables(spark, data_dir)
    post_metadata = tables["raw_posts"].select("post_id", "title", "created_utc")
    return _build_keyword_index(tables).search(query).join(post_metadata, "post_id")
