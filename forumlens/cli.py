"""Run the forum analytics jobs."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forumlens import schemas
from forumlens.errors import ForumLensError
from forumlens.jobs import chain, collect, documents, reports, screening, upkeep
from forumlens.jobs.clean import clean
from forumlens.jobs.features import build_features
from forumlens.jobs.network import report_network
from forumlens.jobs.topic_updates import update_saved_topics
from forumlens.jobs.topics import report_topics
from forumlens.jobs.untyped import load_csv
from forumlens.operators import feed
from forumlens.operators.embeddings import Encoder, ModelEncoder, WordVectorEncoder
from forumlens.operators.features import FeatureSettings
from forumlens.operators.graph.louvain import N_TRIES
from forumlens.operators.posts import ensure_clean_text
from forumlens.operators.topics.analysis import N_TOPICS
from forumlens.operators.topics.model import N_KEYWORDS
from forumlens.operators.topics.online import LearningSchedule
from forumlens.plans import all_plans
from forumlens.runtime import clear_scratch
from forumlens.sources.dated_posts import read_time_range, write_by_date
from forumlens.sources.document_store import MAX_COLUMNS
from forumlens.sources.formats import (
    read_feed,
    read_landing_stream,
    read_posts,
    require_input,
    require_separate_paths,
    write_table,
)
from forumlens.sources.indexed_store import IndexedStore, open_store
from forumlens.sources.keyword_index import KeywordIndex
from forumlens.sources.store import Store
from forumlens.sources.tables import Tables
from forumlens.sources.word_tables import StopLists
from forumlens.streaming import features, ingest, mentions, topics, trends
from forumlens.streaming.runner import HOURLY, Schedule

Handler = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]

_COMMAND_REGISTRY: dict[str, tuple[Handler, tuple[Option, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forumlens").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"forumlens {args.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
    try:
        return run(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command. User-correctable errors are printed without a stack trace."""
    handler, _ = _COMMAND_REGISTRY[args.command]
    try:
        handler(spark, args)
    except ForumLensError as error:
        print(f"forumlens {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forumlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def _register_command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMAND_REGISTRY[name] = handler, options
        return handler

    return register


def _make_option(flag: str, description: str, **kwargs) -> Option:
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return flag, {"help": description + default_suffix, **kwargs}


_FEED_OPTION = _make_option("feed", "polled submissions, as JSON lines or Parquet")
_POSTS_OPTION = _make_option(
    "posts", "posts, as headed CSV, JSON lines, Parquet or a store"
)
_OUTPUT_TABLE_OPTION = _make_option(
    "output", "the table to replace: CSV if the path ends in .csv, otherwise Parquet"
)
_OUTPUT_CSV_OPTION = _make_option("output", "the CSV folder to replace")
_OUTPUT_DIR_OPTION = _make_option("output", "the folder that receives the results")
_STORE_OPTION = _make_option("store", "the store's folder")
_EXPORT_OPTION = _make_option(
    "export", "JSON-lines files, or a table of line_id and doc"
)
_QUARANTINE_OPTION = _make_option(
    "quarantine", "the table that receives the unusable lines"
)
_STOP_WORDS_OPTION = _make_option(
    "--word-tables",
    "the folder with stop_words.parquet (default: Spark's English stop words)",
)
_WORD_TABLES_OPTION = _make_option(
    "--word-tables",
    "the folder with the lexicon and the other word tables",
    required=True,
)
_TIME_FORMAT_OPTION = _make_option(
    "--time-format",
    "a further Spark datetime pattern to accept",
    action="append",
    default=[],
)
_LANDING_OPTION = _make_option("landing", "the folder in which new files arrive")
_FORMAT_OPTION = _make_option(
    "--format",
    "the format of the arriving files",
    choices=["json", "parquet"],
    default="json",
)
_ONLINE_LEARNING_OPTIONS = (
    _make_option(
        "--batches",
        "mini-batches to deal the posts into",
        type=int,
        default=LearningSchedule.n_batches,
    ),
    _make_option(
        "--decay",
        "from 0.5, favouring new posts, to 1, weighing all alike",
        type=float,
        default=LearningSchedule.decay,
    ),
)
_STREAM_OPTIONS = (
    _LANDING_OPTION,
    _STORE_OPTION,
    _make_option(
        "--checkpoint",
        "the folder in which the stream keeps its progress",
        required=True,
    ),
    _FORMAT_OPTION,
    _make_option("--every", "the time between runs", default=HOURLY),
    _make_option("--once", "take in what has arrived, then stop", action="store_true"),
)
_HOUR = timedelta(hours=1)
_DEFAULT_FEATURE_SETTINGS = FeatureSettings()
_MODEL_SIZE_OPTIONS = (
    _make_option(
        "--topics",
        "topic columns",
        type=int,
        default=_DEFAULT_FEATURE_SETTINGS.n_topics,
    ),
    _make_option(
        "--min-posts",
        "fewest posts that a topic word is in",
        type=int,
        default=_DEFAULT_FEATURE_SETTINGS.pruning.min_posts,
    ),
    _make_option(
        "--max-share",
        "largest share of posts that it is in",
        type=float,
        default=_DEFAULT_FEATURE_SETTINGS.pruning.max_share,
    ),
    _make_option(
        "--tfidf-terms",
        "terms in the TF-IDF vocabulary",
        type=int,
        default=_DEFAULT_FEATURE_SETTINGS.tfidf_terms,
    ),
    _make_option(
        "--lsa-components",
        "latent-semantic columns; 0 for none",
        type=int,
        default=_DEFAULT_FEATURE_SETTINGS.lsa_components,
    ),
)
_FULL_RULES_OPTION = _make_option(
    "--full-rules",
    "score sentiment with phrases and all exceptions",
    action="store_true",
)
_STREAM_TABLES = {
    "ingest": ingest.post_store,
    "features": features.live_features,
    "topics": features.topic_labels,
    "learn-topics": topics.topic_history,
    "mentions": mentions.edge_table,
    "sentiment": trends.hourly_table,
    "hashtags": trends.window_table,
}


def _load_stop_lists(spark: SparkSession, args: Namespace) -> StopLists:
    return (
        Tables(spark, args.word_tables).stop_lists
        if args.word_tables
        else StopLists.english()
    )


def _read_landing_stream(
    spark: SparkSession, args: Namespace, schema: str = schemas.SUBMISSIONS
) -> DataFrame:
    return read_landing_stream(spark, args.landing, schema, args.format)


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, None if args.once else args.every)


def _build_feature_settings(args: Namespace) -> FeatureSettings:
    pruning = replace(
        _DEFAULT_FEATURE_SETTINGS.pruning,
        min_posts=args.min_posts,
        max_share=args.max_share,
    )
    return FeatureSettings(args.topics, pruning, args.tfidf_terms, args.lsa_components)


def _build_encoder(tables: Tables, args: Namespace) -> Encoder | None:
    if args.sentence_model:
        return ModelEncoder.from_onnx(tables.spark, args.sentence_model)
    return WordVectorEncoder(tables["word_vectors"]) if args.embed else None


@_register_command(
    "collect",
    _FEED_OPTION,
    _OUTPUT_CSV_OPTION,
    _make_option(
        "--subreddits", "the forums to watch", nargs="+", default=feed.WATCHED_FORUMS
    ),
    _make_option(
        "--limit", "posts per forum", type=int, default=feed.HOT_POSTS_PER_FORUM
    ),
)
def _collect(spark: SparkSession, args: Namespace) -> None:
    """Write the highest-scoring posts of the watched forums."""
    collect.collect_hot_posts(
        spark, args.feed, args.output, args.subreddits, args.limit
    )


@_register_command("backfill", _FEED_OPTION, _OUTPUT_TABLE_OPTION)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Write the latest record for every post in the feed."""
    collect.backfill(spark, args.feed, args.output)


@_register_command(
    "import-docs",
    _EXPORT_OPTION,
    _QUARANTINE_OPTION,
    _make_option(
        "--output",
        "the table that receives the posts; without it the export is only validated",
    ),
)
def _import_docs(spark: SparkSession, args: Namespace) -> None:
    """Validate a schemaless export and convert it to typed posts."""
    if args.output:
        documents.import_documents(spark, args.export, args.output, args.quarantine)
    else:
        documents.validate_export(spark, args.export, args.quarantine)


@_register_command(
    "store-docs",
    _EXPORT_OPTION,
    _STORE_OPTION,
    _QUARANTINE_OPTION,
    _make_option("--batches", "appends to make", type=int, default=1),
    _make_option(
        "--columns",
        "fields that get a column of their own; the rest share a map",
        type=int,
        default=MAX_COLUMNS,
    ),
)
def _store_docs(spark: SparkSession, args: Namespace) -> None:
    """Append a schemaless export to a store, preserving all document fields."""
    documents.append_export_to_store(
        spark,
        args.export,
        Store(spark, args.store),
        args.quarantine,
        args.batches,
        args.columns,
    )


@_register_command(
    "load-csv",
    _make_option("csv", "headed CSV with any columns"),
    _OUTPUT_TABLE_OPTION,
    _make_option("--report", "also write the report on the columns to this table"),
)
def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV into a table, inferring the schema from all values, and print a profile of each column."""
    for protected_path in (args.csv, args.output) if args.report else ():
        require_separate_paths(spark, protected_path, args.report)
    report = load_csv(spark, args.csv, args.output)
    for column_profile in (
        write_table(report, args.report) if args.report else report
    ).collect():
        print(*column_profile, sep="\t")


@_register_command("clean", _POSTS_OPTION, _OUTPUT_TABLE_OPTION, _STOP_WORDS_OPTION)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Add a column with each post's body stripped of links and stop words."""
    clean(spark, args.posts, args.output, _load_stop_lists(spark, args))


@_register_command(
    "features",
    _POSTS_OPTION,
    _OUTPUT_TABLE_OPTION,
    _WORD_TABLES_OPTION,
    _make_option("--limit", "use only this many of the newest rows", type=int),
    *_MODEL_SIZE_OPTIONS,
    _FULL_RULES_OPTION,
    _make_option(
        "--embed", "add embeddings from word_vectors.parquet", action="store_true"
    ),
    _make_option(
        "--sentence-model",
        "add embeddings from the model.onnx and tokenizer.json in this folder",
    ),
    _make_option(
        "--embedding-dimensions", "reduce the embeddings to this width", type=int
    ),
    _make_option(
        "--load-models",
        "apply the models saved in this folder instead of fitting new ones",
    ),
    _make_option("--save-models", "save the models in this folder"),
    _make_option("--feature-store", "also upsert the features into this store"),
    _make_option("--keyword-index", "also index the text in this folder"),
)
def _build_features(spark: SparkSession, args: Namespace) -> None:
    """Write sentiment, topic, LSA, engagement and text features for every post."""
    tables = Tables(spark, args.word_tables)
    build_features(
        spark,
        args.posts,
        args.output,
        tables.stop_lists,
        tables.lexicon,
        _build_feature_settings(args),
        limit=args.limit,
        full_rules=args.full_rules,
        encoder=_build_encoder(tables, args),
        embedding_dimensions=args.embedding_dimensions,
        load_models=args.load_models,
        save_models=args.save_models,
        feature_store=args.feature_store,
        keyword_index=args.keyword_index,
    )


@_register_command(
    "topics",
    _POSTS_OPTION,
    _OUTPUT_DIR_OPTION,
    _STOP_WORDS_OPTION,
    _make_option("--topics", "topics to learn", type=int, default=N_TOPICS),
    _make_option("--keywords", "keywords per topic", type=int, default=N_KEYWORDS),
)
def _train_topics(spark: SparkSession, args: Namespace) -> None:
    """Train a topic model, assign each post a topic and summarise the topics."""
    report_topics(
        spark,
        args.posts,
        args.output,
        _load_stop_lists(spark, args),
        args.topics,
        args.keywords,
    )


@_register_command(
    "update-topics",
    _make_option(
        "model",
        "the model folder of the topics command, or the folder of features --save-models",
    ),
    _POSTS_OPTION,
    _make_option("output", "the folder that receives the updated model"),
    _make_option(
        "--shifts",
        "also write each term's probabilities before and after to this table",
    ),
    *_ONLINE_LEARNING_OPTIONS,
)
def _analyse_network(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a saved topic model using only new posts."""
    for protected_path in (args.model, args.posts, args.output) if args.shifts else ():
        require_separate_paths(spark, protected_path, args.shifts)
    shifts = update_saved_topics(
        spark,
        args.model,
        args.posts,
        args.output,
        LearningSchedule(args.batches, args.decay),
    )
    if args.shifts:
        write_table(shifts, args.shifts)


@_register_command(
    "network",
    _POSTS_OPTION,
    _OUTPUT_DIR_OPTION,
    _make_option("--layout", "also place the users for a picture", action="store_true"),
    _make_option(
        "--tries",
        "searches for communities; one is enough on a large graph",
        type=int,
        default=N_TRIES,
    ),
)
def _network(spark: SparkSession, args: Namespace) -> None:
    """Rank users and detect communities in the mention graph."""
    report_network(spark, args.posts, args.output, args.layout, args.tries)


@_register_command("timeline", _POSTS_OPTION, _OUTPUT_CSV_OPTION, _TIME_FORMAT_OPTION)
def _build_timeline(spark: SparkSession, args: Namespace) -> None:
    """Write daily sentiment, post volume and the seven-day trend."""
    reports.report_timeline(spark, args.posts, args.output, args.time_format)


@_register_command(
    "dashboard",
    _POSTS_OPTION,
    _OUTPUT_DIR_OPTION,
    _STOP_WORDS_OPTION,
    _TIME_FORMAT_OPTION,
    _make_option(
        "--topic-column",
        "the column with each post's topic number",
        default="dominant_topic",
    ),
)
def _build_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the source table for each dashboard chart and print a summary."""
    stop_lists = _load_stop_lists(spark, args)
    summary = reports.report_dashboard(
        spark, args.posts, args.output, stop_lists, args.topic_column, args.time_format
    )
    summary.show(truncate=False)


@_register_command(
    "run-all",
    _POSTS_OPTION,
    _OUTPUT_DIR_OPTION,
    _WORD_TABLES_OPTION,
    *_MODEL_SIZE_OPTIONS,
    _FULL_RULES_OPTION,
)
def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run clean, features, topics, network, timeline and dashboard, skipping completed stages."""
    tables = Tables(spark, args.word_tables)
    chain.run_chain(
        spark,
        args.posts,
        args.output,
        tables.stop_lists,
        tables.lexicon,
        _build_feature_settings(args),
        args.full_rules,
    )


@_register_command(
    "run-live",
    _LANDING_OPTION,
    _OUTPUT_DIR_OPTION,
    _WORD_TABLES_OPTION,
    _FORMAT_OPTION,
    *_MODEL_SIZE_OPTIONS,
)
def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files, then refresh the feature store and all reports."""
    tables = Tables(spark, args.word_tables)
    chain.run_live(
        _read_landing_stream(spark, args),
        args.output,
        tables.stop_lists,
        tables.lexicon,
        _build_feature_settings(args),
    )


@_register_command(
    "analyse",
    _make_option(
        "plan", "one of %(choices)s", choices=sorted(all_plans()), metavar="plan"
    ),
    _make_option("data", "the folder that holds the tables as <name>.parquet"),
    _OUTPUT_TABLE_OPTION,
)
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined analysis on a data directory and write the result."""
    for table_path in Tables(spark, args.data).paths():
        require_separate_paths(spark, table_path, args.output)
    write_table(all_plans()[args.plan](spark, args.data), args.output)


@_register_command("load", _POSTS_OPTION, _STORE_OPTION)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Append an existing table of posts or features to a store unchanged."""
    open_store(spark, args.store).append(read_posts(spark, args.posts, "post_id"))


@_register_command(
    "upsert",
    _POSTS_OPTION,
    _STORE_OPTION,
    _make_option(
        "--quarantine", "write the rows that do not fit here, and store the others"
    ),
)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a table into the feature store by post_id, casting its columns or rejecting the whole batch."""
    store = open_store(spark, args.store)
    posts = read_posts(spark, args.posts, "post_id")
    if args.quarantine:
        require_separate_paths(spark, args.posts, args.quarantine)
        screening.upsert_or_quarantine(store, posts, args.quarantine)
    else:
        upkeep.upsert_features(store, posts)


@_register_command(
    "upsert-docs",
    _EXPORT_OPTION,
    _STORE_OPTION,
    _QUARANTINE_OPTION,
    _make_option(
        "--fields", "the fields to merge", nargs="+", default=screening.COUNT_FIELDS
    ),
)
def _upsert_docs(spark: SparkSession, args: Namespace) -> None:
    """Upsert fields from a schemaless export into the feature store and quarantine invalid records."""
    screening.upsert_export(
        open_store(spark, args.store), args.export, args.quarantine, args.fields
    )


@_register_command("fold", _STORE_OPTION)
def _compact_feature_store(spark: SparkSession, args: Namespace) -> None:
    """Compact the feature store's recent upserts into the affected buckets to speed up reads."""
    require_input(spark, args.store)
    open_store(spark, args.store).fold()


@_register_command("append", _FEED_OPTION, _STORE_OPTION)
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append polled submissions to the post store."""
    upkeep.append_submissions(Store(spark, args.store), read_feed(spark, args.feed))


@_register_command("compact", _STORE_OPTION)
def _compact_post_store(spark: SparkSession, args: Namespace) -> None:
    """Compact the post store to one row per post."""
    store = Store(spark, args.store)
    upkeep.compact_posts(store.read(), store)


@_register_command(
    "refresh-counts",
    _POSTS_OPTION,
    _STORE_OPTION,
    _make_option("--dry-run", "change nothing, but write what would change here"),
)
def _refresh_counts(spark: SparkSession, args: Namespace) -> None:
    """Upsert each stored post's latest counts and engagement into the feature store."""
    posts = read_posts(spark, args.posts, "post_id", *upkeep.TRACKED_COLUMNS)
    store = open_store(spark, args.store)
    if args.dry_run:
        for input_path in (args.posts, args.store):
            require_separate_paths(spark, input_path, args.dry_run)
        upkeep.report_changes(store.read(), posts, args.dry_run)
    else:
        upkeep.upsert_features(store, upkeep.engagement_updates(posts))


@_register_command(
    "index-words",
    _POSTS_OPTION,
    _make_option("index", "the index folder to replace"),
    _STOP_WORDS_OPTION,
)
def _index_words(spark: SparkSession, args: Namespace) -> None:
    """Build the keyword index."""
    require_separate_paths(spark, args.posts, args.index)
    posts = ensure_clean_text(read_posts(spark, args.posts, "post_id"))
    KeywordIndex.build(posts, args.index, _load_stop_lists(spark, args).clean)


@_register_command("index-store", _STORE_OPTION, _STOP_WORDS_OPTION)
def _index_store(spark: SparkSession, args: Namespace) -> None:
    """Add keyword and date indexes to the feature store. Later upserts keep them in sync."""
    IndexedStore.create(spark, args.store, _load_stop_lists(spark, args).clean)


@_register_command(
    "search",
    _make_option("index", "the folder from index-words or index-store"),
    _make_option("text", "the words to look for"),
    _OUTPUT_TABLE_OPTION,
)
def _search(spark: SparkSession, args: Namespace) -> None:
    """Write the posts that contain any of the search terms."""
    require_separate_paths(spark, args.index, args.output)
    store = open_store(spark, args.index)
    index = (
        store if isinstance(store, IndexedStore) else KeywordIndex(spark, args.index)
    )
    write_table(index.search(args.text), args.output)


@_register_command(
    "index-dates", _POSTS_OPTION, _make_option("index", "the folder to replace")
)
def _index_dates(spark: SparkSession, args: Namespace) -> None:
    """Write the posts partitioned by date."""
    require_separate_paths(spark, args.posts, args.index)
    write_by_date(read_posts(spark, args.posts, "created_utc"), args.index)


@_register_command(
    "between",
    _make_option("index", "the folder from index-dates or index-store"),
    _make_option(
        "start", "the first instant, in ISO form", type=datetime.fromisoformat
    ),
    _make_option(
        "end", "the first instant that is left out", type=datetime.fromisoformat
    ),
    _OUTPUT_TABLE_OPTION,
)
def _query_time_range(spark: SparkSession, args: Namespace) -> None:
    """Write the posts within a time range."""
    require_separate_paths(spark, args.index, args.output)
    store = open_store(spark, args.index)
    read_range = (
        store.between
        if isinstance(store, IndexedStore)
        else partial(read_time_range, spark, args.index)
    )
    write_table(read_range(args.start, args.end), args.output)


@_register_command("stream-ingest", *_STREAM_OPTIONS, _STOP_WORDS_OPTION)
def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean incoming submissions and append them to the post store."""
    stop_words = _load_stop_lists(spark, args).clean
    ingest.ingest(
        _read_landing_stream(spark, args), args.store, stop_words, _build_schedule(args)
    ).awaitTermination()


@_register_command("stream-ingest-once", *_STREAM_OPTIONS, _STOP_WORDS_OPTION)
def _stream_ingest_dedup(spark: SparkSession, args: Namespace) -> None:
    """Clean incoming submissions and append only posts that are not already in the store."""
    stop_words = _load_stop_lists(spark, args).clean
    ingest.ingest_once(
        _read_landing_stream(spark, args), args.store, stop_words, _build_schedule(args)
    ).awaitTermination()


@_register_command(
    "stream-ingest-within",
    *_STREAM_OPTIONS,
    _STOP_WORDS_OPTION,
    _make_option(
        "--hours",
        "how long a stored post's repeats are dropped",
        type=float,
        default=ingest.WAIT / _HOUR,
    ),
)
def _stream_ingest_dedup_within_window(spark: SparkSession, args: Namespace) -> None:
    """Clean and append incoming submissions, deduplicating posts within a time window."""
    stop_words = _load_stop_lists(spark, args).clean
    dedup_window = args.hours * _HOUR
    ingest.ingest_within(
        _read_landing_stream(spark, args),
        args.store,
        stop_words,
        _build_schedule(args),
        dedup_window,
    ).awaitTermination()


@_register_command("stream-features", *_STREAM_OPTIONS, _WORD_TABLES_OPTION)
def _stream_features(spark: SparkSession, args: Namespace) -> None:
    """Upsert sentiment, length and engagement features for incoming posts."""
    lexicon = Tables(spark, args.word_tables).lexicon
    features.upsert_features(
        _read_landing_stream(spark, args), args.store, lexicon, _build_schedule(args)
    ).awaitTermination()


@_register_command(
    "stream-topics",
    *_STREAM_OPTIONS,
    _make_option("--model", "the model folder of the topics command", required=True),
)
def _stream_topics(spark: SparkSession, args: Namespace) -> None:
    """Label incoming submissions with their dominant topic."""
    features.assign_topics(
        _read_landing_stream(spark, args), args.store, args.model, _build_schedule(args)
    ).awaitTermination()


@_register_command(
    "stream-learn-topics",
    *_STREAM_OPTIONS,
    _make_option("--model", "the model folder to start from", required=True),
    *_ONLINE_LEARNING_OPTIONS,
)
def _stream_learn_topics(spark: SparkSession, args: Namespace) -> None:
    """Train a topic model online from incoming posts and record topic drift."""
    learning_schedule = LearningSchedule(args.batches, args.decay)
    topics.train_topics_online(
        _read_landing_stream(spark, args),
        args.store,
        args.model,
        _build_schedule(args),
        learning_schedule,
    ).awaitTermination()
    print(topics.latest_model_path(spark, args.store) or args.model)


@_register_command("stream-mentions", *_STREAM_OPTIONS)
def _stream_mentions(spark: SparkSession, args: Namespace) -> None:
    """Update the mention graph from incoming submissions."""
    mentions.track_mention_graph(
        _read_landing_stream(spark, args), args.store, _build_schedule(args)
    ).awaitTermination()


@_register_command("stream-sentiment", *_STREAM_OPTIONS)
def _stream_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Update hourly volume and sentiment aggregates from incoming rated posts."""
    posts = _read_landing_stream(spark, args, schemas.RATED_POSTS)
    trends.track_hourly_sentiment(
        posts, args.store, _build_schedule(args)
    ).awaitTermination()


@_register_command("stream-hashtags", *_STREAM_OPTIONS)
def _stream_hashtags(spark: SparkSession, args: Namespace) -> None:
    """Count hashtags in incoming rated posts over a 24-hour sliding window."""
    posts = _read_landing_stream(spark, args, schemas.RATED_POSTS)
    trends.track_hashtag_windows(
        posts, args.store, _build_schedule(args)
    ).awaitTermination()


@_register_command(
    "export",
    _make_option("stream", "the stream that keeps the store", choices=_STREAM_TABLES),
    _STORE_OPTION,
    _OUTPUT_TABLE_OPTION,
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the current snapshot of a stream's store as a plain table."""
    require_separate_paths(spark, args.store, args.output)
    require_input(spark, args.store)
    write_table(_STREAM_TABLES[args.stream](spark, args.store).read(), args.output)
