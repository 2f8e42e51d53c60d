"""Read and write web archives (WARC) as a table of payload chunks.

Each row holds one chunk of a record's payload, keyed by ``record_id`` and ``chunk_no``, along with the record's
header fields. The reader adds ``running_digest``, the SHA-1 of the payload through the end of that chunk, so the
``is_last`` row has the digest of the full payload. Both reader and writer stream, keeping only a few chunks in memory
regardless of record size. Only ``pages_to_chunks`` holds a full payload, since each page arrives as a single value.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    sequence,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import column
from forumlens.llm.folders import resolve_new_path
from forumlens.llm.kernels.batches import slice_by_text_bytes
from forumlens.llm.kernels.files import make_attempt_filename, create, open_for_reading
from forumlens.llm.kernels.records import (
    CHUNK_SCHEMA,
    batch_chunks,
    read_records,
    write_record,
)
from forumlens.llm.pinned import BucketedRows
from forumlens.operators.skew import join_lookup
from forumlens.runtime import materialize
from forumlens.schemas import require_columns
from forumlens.sources.files import Location
from forumlens.sources.manifest import has_manifest, read_manifest, saving

CHUNK_BYTES = 64 << 10
# Gzip files are not splittable, so this bounds the input size of a read task.
ARCHIVE_BYTES = 256 << 20

_INDEX = "file string, n_records long, n_bytes long"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def pages_to_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    captured: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> DataFrame:
    """Convert pages to a chunk table for ``write_archives``, with one WARC record per page.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest key becomes a response
    record, and the rest become revisit records that reference it and store no payload. Smaller payloads are always
    responses. Pages are scanned and hashed once. Duplicates are detected by digest, so payloads are never shuffled.

    Null payloads are treated as empty. Null keys rank lowest, and a null key or URL is omitted from the header.
    Control characters in URLs are percent-encoded. Among duplicate rows, one becomes the response and the rest
    become revisits. Empty input produces empty output. Other columns are not read.
    """
    if chunk_bytes < 1:
        raise ConfigurationError("chunk_bytes must be positive.")
    body = coalesce(column(payload).cast("binary"), lit(b""))
    pages = require_columns(pages, key, url, payload).select(
        struct(column(key).alias("id"), column(url).cast("string").alias("url")).alias(
            "page"
        ),
        body.alias("payload"),
        F.sha1(body).alias("sha1"),
        length(body).cast("long").alias("full_bytes"),
    )
    bucketed = BucketedRows(pages)
    eligible = bucketed.rows.drop("payload").where(
        col("full_bytes") >= min_revisit_bytes
    )
    originals = eligible.groupBy("sha1").agg(
        F.max(struct("page", "row_id")).alias("original"), count("*").alias("n")
    )
    duplicates = join_lookup(eligible, materialize(originals.where("n > 1")), "sha1")
    revisits = duplicates.where("row_id != original.row_id").withColumn(
        "payload", lit(b"")
    )

    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_id = _record_id(date, "page", "row_id")
    original_id = _record_id(date, "original.page", "original.row_id")
    responses = _build_records(
        bucketed.without(revisits), record_id, lit(None).cast("string"), date
    )
    records = responses.union(_build_records(revisits, record_id, original_id, date))
    last_chunk = greatest(ceil(col("payload_bytes") / chunk_bytes) - 1, lit(0))
    data = substring(
        "payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), lit(chunk_bytes)
    )
    chunks = records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk)))
    return chunks.withColumns(
        {"is_last": col("chunk_no") == last_chunk, "data": data}
    ).drop("payload")


def _record_id(date: str, *id_cols: str) -> Column:
    """Build a deterministic name-based UUID that is stable across task retries."""
    name = concat_ws(
        "\n", lit(date), "sha1", *(to_json(array(id_col)) for id_col in id_cols)
    )
    return regexp_replace(
        F.sha1(name),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32. Every ten hex digits map to eight Base32 digits."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _build_records(
    pages: DataFrame, record_id: Column, refers_to: Column, date: str
) -> DataFrame:
    is_revisit = refers_to.isNotNull()
    return pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        record_id.alias("record_id"),
        lit(date).alias("date"),
        "page.url",
        col("page.id").cast("string").alias("page_id"),
        lit("application/http; msgtype=response").alias("content_type"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        refers_to.alias("refers_to"),
        concat(lit("sha1:"), _hex_to_base32(col("sha1"))).alias("payload_digest"),
        format_string(_HTTP_HEAD, "full_bytes").cast("binary").alias("http_head"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Colocate and order each record's chunks after storage or a shuffle. The sort spills to disk if needed."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame,
    path: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 4,
) -> None:
    """Write a chunk table to a new directory as ``.warc.gz`` files with one gzip member per record.

    Each record's chunks must be contiguous and in order, as returned by ``pages_to_chunks``, ``read_archives`` and
    ``sort_chunks_by_record``. Otherwise the write fails instead of storing a corrupt record.
    """
    spark = chunks.sparkSession
    output_dir = resolve_new_path(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for span in slice_by_text_bytes(batch["data"])
            for row in batch[span].to_pylist()
        )
        first_chunk = next(rows, None)
        while first_chunk:
            filename = make_attempt_filename(
                TaskContext.get().partitionId(), ".warc.gz"
            )
            n_records = 0
            with create(f"{output_dir}/archives", filename) as sink:
                while first_chunk and sink.tell() < archive_bytes:
                    write_record(sink, first_chunk, rows, compression_level)
                    first_chunk, n_records = next(rows, None), n_records + 1
                entry = {
                    "file": filename,
                    "n_records": n_records,
                    "n_bytes": sink.tell(),
                }
            yield pa.RecordBatch.from_pylist([entry])

    with saving(spark, output_dir, format="warc"):
        index = chunks.select(*CHUNK_SCHEMA.names[:-1]).mapInArrow(
            write_partition, _INDEX
        )
        index.write.parquet(f"{output_dir}/index")


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a chunk table from ``write_archives`` output, or from any plain or gzipped WARC files at ``path``.

    Each record's HTTP headers are separated from its payload, which is not decoded. A truncated or invalid WARC
    file fails the read.
    """
    if chunk_bytes < 1:
        raise ConfigurationError("chunk_bytes must be positive.")
    if has_manifest(spark, path):
        read_manifest(spark, path)
        index = spark.read.schema(_INDEX).parquet(f"{path}/index")
        files = index.select(
            concat(lit(f"{Location(spark, path).uri()}/archives/"), "file").alias(
                "path"
            )
        )
    else:
        files = spark.read.format("binaryFile").load(path).select("path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            with open_for_reading(uri) as file:
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if file.read_at(2, 0) == b"\x1f\x8b"
                    else file
                )
                file.seek(0)
                yield from batch_chunks(
                    read_records(io.BufferedReader(stream, 1 << 20), chunk_bytes)
                )

    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def build_catalogue(chunks: DataFrame) -> DataFrame:
    """Return one row per record in the output of ``read_archives``, resolving each revisit to its original record.

    ``payload_bytes`` and ``payload_digest`` are computed from the resolved payload, ``original_page_id`` identifies
    the original's page, and ``intact`` indicates whether the digest matches the one declared in the header. All
    four are null for a revisit whose original is missing.
    """
    records = materialize(chunks.where("is_last").drop("data", "http_head"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_info = struct("payload_bytes", "running_digest", "page_id")
    referenced_ids = (
        records.where(is_revisit).select(col("refers_to").alias("record_id")).distinct()
    )
    originals = (
        records.where(~is_revisit)
        .join(referenced_ids, "record_id")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.max(payload_info).alias("held"))
    )
    revisits = join_lookup(
        records.where(is_revisit), materialize(originals), "refers_to", "left"
    )
    return revisits.unionByName(
        records.where(~is_revisit).withColumn("held", payload_info)
    ).select(
        "record_id",
        "record_type",
        "page_id",
        "url",
        "date",
        "held.payload_bytes",
        col("held.running_digest").alias("payload_digest"),
        when(is_revisit, col("held.page_id")).alias("original_page_id"),
        (concat(lit("sha1:"), "held.running_digest") == col("payload_digest")).alias(
            "intact"
        ),
    )
