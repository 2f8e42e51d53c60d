"""Ingestion plans for the polled feed and schemaless exports."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.jobs import collect, documents
from forumlens.operators import feed
from forumlens.operators.posts import STORE_KEY
from forumlens.runtime import new_scratch_path, ensure_min_partitions
from forumlens.sources.document_store import read_field_values
from forumlens.sources.formats import write_feed_dump
from forumlens.sources.post_docs import profile_fields
from forumlens.sources.store import Store
from forumlens.sources.tables import Tables


def collect_hot_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job and return the 100 highest-scoring posts in each monitored forum."""
    feed_path = Tables(spark, data_dir).path("submissions")
    return collect.collect_hot_posts(
        spark, feed_path, new_scratch_path(spark, "raw_posts.csv")
    )


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill job on a JSON Lines dump of the feed and return the latest record for each post."""
    dump_path = new_scratch_path(spark, "feed.jsonl")
    write_feed_dump(
        ensure_min_partitions(Tables(spark, data_dir)["submissions"]), dump_path
    )
    return collect.backfill(
        spark, dump_path, new_scratch_path(spark, "raw_posts.parquet")
    )


def new_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 newest posts in the marketing forum."""
    return feed.new_listing(Tables(spark, data_dir)["submissions"])


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's rows, distinct posts and polls for each forum."""
    return feed.ingest_counts(Tables(spark, data_dir)["submissions"])


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in each post's score, comment count and text between consecutive polls."""
    return feed.engagement_growth(Tables(spark, data_dir)["submissions"])


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed, the raw posts and the post store without deduplicating."""
    tables = Tables(spark, data_dir)
    return feed.union_feeds(
        {
            "submissions": feed.to_stored_posts(tables["submissions"]),
            "raw_posts": tables["raw_posts"],
            "stored_posts": tables["stored_posts"].drop(STORE_KEY),
        }
    )


def scan_post_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records of the schemaless export into typed posts."""
    export_path = Tables(spark, data_dir).path("post_docs")
    return documents.import_documents(
        spark,
        export_path,
        new_scratch_path(spark, "posts"),
        new_scratch_path(spark, "quarantine"),
    )


def validate_post_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid records of the schemaless export with their rejection reasons."""
    export_path = Tables(spark, data_dir).path("post_docs")
    return documents.validate_export(
        spark, export_path, new_scratch_path(spark, "quarantine")
    )


def load_mixed_store(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Append the export's valid records to a store that preserves all fields, then read back every field value."""
    store = Store(spark, new_scratch_path(spark, "post_store"))
    export_path = Tables(spark, data_dir).path("post_docs")
    documents.append_export_to_store(
        spark, export_path, store, new_scratch_path(spark, "quarantine"), n_batches
    )
    return read_field_values(store)


def post_doc_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field names, types and frequencies in the schemaless export to detect schema drift."""
    return profile_fields(Tables(spark, data_dir)["post_docs"])
