"""Jobs that ingest an export of a schemaless post store. Invalid lines are quarantined without failing the job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, pmod

from forumlens.runtime import cached, new_scratch_path, write_with_metrics
from forumlens.sources import post_docs
from forumlens.sources.document_store import MAX_COLUMNS, append_documents
from forumlens.sources.formats import require_separate_paths, write_table
from forumlens.sources.post_docs import (
    accepted_posts,
    validate_lines,
    read_lines,
    rejected_lines,
)
from forumlens.sources.store import Store

log = logging.getLogger(__name__)


def validate_export(
    spark: SparkSession, export_path: str, quarantine_path: str
) -> DataFrame:
    """Write each invalid line to ``quarantine_path`` with its rejection reason."""
    require_separate_paths(spark, export_path, quarantine_path)
    return _write_quarantine(
        validate_lines(read_lines(spark, export_path)), quarantine_path
    )


def import_documents(
    spark: SparkSession, export_path: str, output: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines to ``output`` as typed posts, and invalid lines to ``quarantine_path``."""
    require_separate_paths(spark, export_path, output, quarantine_path)
    with cached(validate_lines(read_lines(spark, export_path))) as validated:
        _write_quarantine(validated, quarantine_path)
        return write_table(accepted_posts(validated), output)


def append_export_to_store(
    spark: SparkSession,
    export_path: str,
    store: Store,
    quarantine_path: str,
    n_batches: int = 1,
    max_columns: int = MAX_COLUMNS,
) -> None:
    """Append valid lines to ``store`` with all their fields, and write invalid lines to ``quarantine_path``.

    Lines are parsed once and hash-partitioned into ``n_batches`` batches, each visible as soon as it is written.
    The first ``max_columns`` fields seen by the store get their own columns, and the rest go into a map column.
    """
    require_separate_paths(spark, export_path, store.path, quarantine_path)
    lines = read_lines(spark, export_path)
    staging_path = new_scratch_path(spark, "documents")
    validated = post_docs.validate_documents(lines).withColumn(
        "batch", pmod(F.hash("line_id"), lit(n_batches))
    )
    validated.write.partitionBy("batch").parquet(staging_path)
    validated = spark.read.schema(validated.schema).parquet(staging_path)
    _write_quarantine(validated, quarantine_path)
    for batch in range(n_batches):
        append_documents(
            store,
            post_docs.accepted_documents(validated.filter(col("batch") == batch)),
            max_columns,
        )


def _write_quarantine(validated: DataFrame, path: str) -> DataFrame:
    metric_exprs = {"accepted": count_if(isnull("reason")), "rejected": count("reason")}
    rejected, metrics = write_with_metrics(
        lambda df: write_table(rejected_lines(df), path), validated, **metric_exprs
    )
    log.info(
        "Accepted %d lines and quarantined %d in %s",
        metrics.accepted,
        metrics.rejected,
        path,
    )
    return rejected
