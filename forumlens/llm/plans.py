"""Plans that apply each corpus operator, with production settings, to a full table in a data directory.

The directory holds ``<name>.parquet`` for ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). Plans that write files use the
current run's scratch directory and report checksums of the data they read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from forumlens.llm import warc
from forumlens.llm.bpe import BytePairTokenizer
from forumlens.llm.classifier import Examples
from forumlens.llm.collocations import mine_collocations
from forumlens.llm.columns import sanitize_text, word_count
from forumlens.llm.curriculum import MixPlan, mix_sources, build_ramp_schedules
from forumlens.llm.embedding_dedup import embedding_duplicates
from forumlens.llm.languages import LanguageFilters
from forumlens.llm.quality import QualityModel
from forumlens.llm.sharding import shuffle_into_shards
from forumlens.llm.simhash import simhash_components
from forumlens.llm.token_files import read_token_files, write_token_files
from forumlens.llm.toxicity import ToxicityModel
from forumlens.llm.vocabularies import tokenizer_file
from forumlens.runtime import new_scratch_path, ensure_min_partitions
from forumlens.sources.formats import require_input

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
N_SHARDS = 8
MIN_COSINE = 0.98
MAX_HAMMING_DISTANCE = 2
SIMHASH_SHINGLE_WORDS = 3
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = [5, 2, 1]
MAX_EPOCHS = 3
MIN_PHRASE_COUNT = 100
PHRASE_WORDS = 5
SUBSUMPTION_THRESHOLD_PERCENT = 100
PHRASES_PER_LANGUAGE = 2_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    require_input(spark, path)
    return spark.read.parquet(path)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3).eqNullSafe(1)


def _is_quality_holdout() -> Column:
    return _assign_fold(5).eqNullSafe(0)


def _sample_examples(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> Examples:
    labels_df = read_table(spark, data_dir, "labels").filter(~is_holdout)
    return Examples.draw(read_table(spark, data_dir, "documents"), labels_df, label_col)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a third of the documents."""
    return ToxicityModel.fit(
        _sample_examples(spark, data_dir, "toxic", _is_toxicity_holdout())
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in ``data_dir``, holding out a fifth of the documents."""
    return QualityModel.fit(
        _sample_examples(spark, data_dir, "quality", _is_quality_holdout())
    )


def build_source_mix(documents: DataFrame, size: Column | None = None) -> MixPlan:
    """Build a corpus-sized mix whose source weights start equal and average 5, 2, 1, 5, ... in source name order."""
    return mix_sources(
        documents,
        build_ramp_schedules(documents, SOURCE_WEIGHTS),
        1.0,
        MAX_EPOCHS,
        size=size,
    )


def load_word_tokenizer(spark: SparkSession) -> BytePairTokenizer:
    return BytePairTokenizer.load(spark, tokenizer_file(TOKENIZER))


def _select_predictions(
    scored_df: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label (1 is toxic) and holdout flag."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )
    return _select_predictions(scored_df, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label (1 is acceptable) and holdout flag."""
    scored_df = train_quality_model(spark, data_dir).score(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )
    return _select_predictions(scored_df, _is_quality_holdout(), QUALITY_THRESHOLD)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count within its label, its near-duplicate component, and whether it is kept."""
    components_df = embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate component."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    components_df = simhash_components(
        documents, MAX_HAMMING_DISTANCE, SIMHASH_SHINGLE_WORDS
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards of equal row counts.

    ``size`` is the text's byte length plus a separator. Shards are balanced by row count (``rows``) rather than
    assigned by key, so ``grown_shard``, the document's shard if one more were added, is always null.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, N_SHARDS).select(
        "doc_id",
        (octet_length(sanitize_text("text")).cast("long") + 1).alias("size"),
        crc32(sanitize_text("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and return each page's catalogue entry."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_chunks(read_table(spark, data_dir, "pages")), path
    )
    return warc.build_catalogue(warc.read_archives(spark, path)).select(
        col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").cast("long").alias("refers_to"),
        "intact",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_file(TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first step in the mix, with its source's size and target."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("words")
    )
    report_df = build_source_mix(sizes_df, col("words")).report()
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "first_step"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    return (
        load_word_tokenizer(spark)
        .round_trip(ensure_min_partitions(read_table(spark, data_dir, "documents")))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and holdout flag, using filters fit on two thirds of the documents."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    is_holdout = _assign_fold(3).eqNullSafe(1)
    predictions_df = LanguageFilters.fit(documents.filter(~is_holdout)).identify(
        documents.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "margin"
    )


def leading_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top collocations, with count ``a``, part counts ``l`` and ``r``, and total words ``n``."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    collocations_df = mine_collocations(
        documents,
        MIN_PHRASE_COUNT,
        PHRASE_WORDS,
        SUBSUMPTION_THRESHOLD_PERCENT,
        PHRASES_PER_LANGUAGE,
    )
    return collocations_df.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")
