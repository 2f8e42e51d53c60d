"""Pipeline that turns raw documents into a tokenized corpus in training order.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. ``docs`` is the previous stage's output, and
``sf_dir`` is the data directory, whose ``documents`` and ``labels`` tables are used to train the two classifiers.
Every stage except the last returns exactly its input columns, regardless of their names.

All stages treat null text as empty, process text of any length without truncation, and return an empty DataFrame
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from forumlens.llm import plans
from forumlens.llm.curriculum import with_stored_order
from forumlens.llm.simhash import drop_near_duplicates
from forumlens.runtime import release_materialized, scratch_scope, ensure_min_partitions


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage. Texts without words are kept, and duplicate rows get the same result."""
    return plans.train_toxicity_model(spark, sf_dir).keep_harmless(
        ensure_min_partitions(docs), plans.TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Texts without words all score the same, and duplicate rows get the same result."""
    return plans.train_quality_model(spark, sf_dir).keep_harmless(
        ensure_min_partitions(docs), plans.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster. Texts without words cluster together, as do duplicate rows."""
    return drop_near_duplicates(
        docs, plans.MAX_HAMMING_DISTANCE, plans.SIMHASH_SHINGLE_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each repeated as many times as the source mix samples it.

    Null is treated as its own source, and duplicate rows as separate documents. Ties are broken by source and id hash.
    """
    return plans.build_source_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the token ``ids``, their count ``n_tokens``, and the decoded text's hash ``decoded_sha256``.

    ``training_step`` numbers the rows in stored or input order.
    Duplicate rows get the same encoding.
    """
    encoded = plans.load_word_tokenizer(spark).round_trip(
        with_stored_order(docs, "training_step")
    )
    return encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "decoded_sha256": sha2("decoded", 256)}
    ).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage.

    Once a stage's output is written, its scratch tables and the previous stage's output are deleted.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
