"""Test WARC reading and writing. All pages, URLs and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest

from forumlens.llm import warc
from forumlens.llm.kernels.records import read_records, write_record
from forumlens.runtime import materialize
from tests.llm import corpus
from tests.support import assert_same_rows, plan_nodes

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, min_revisit_bytes
):
    bodies = [
        *corpus.EDGE_CASE_TEXTS,
        "one",
        "\r\n\r\nWARC/1.1\r\n",
        "x" * 1_000,
        "é" * 50_001,
        *["<p>hot</p>"] * 15,
    ]
    pages = [
        (i, f"http://example.test/{i}" if i % 4 else None, body)
        for i, body in enumerate(bodies)
    ]
    pages += [
        pages[-1],
        pages[-1],
        (None, None, "<p>hot</p>"),
        (None, "a\r\nWARC-Type: forged", "without a key"),
    ]
    expected, original_ids = [], {}
    for page_id, url, body in sorted(
        pages, key=lambda page: -1 if page[0] is None else page[0], reverse=True
    ):
        payload = (body or "").encode()
        is_revisit = payload in original_ids and len(payload) >= min_revisit_bytes
        original_id = original_ids.setdefault(payload, page_id)
        record_type = "revisit" if is_revisit else "response"
        url = url and url.replace("\r\n", "%0D%0A")
        expected.append(
            (
                record_type,
                page_id,
                url,
                len(payload),
                digest(payload),
                original_id if is_revisit else None,
                True,
            )
        )

    df = corpus.with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    path = str(tmp_path / "100% archives")
    warc.write_archives(
        warc.pages_to_chunks(df, min_revisit_bytes, chunk_bytes=1_000),
        path,
        archive_bytes=3_000,
    )
    catalogue = materialize(
        warc.build_catalogue(warc.read_archives(spark, path, chunk_bytes=777))
    )
    columns = (
        "record_type",
        "bigint(page_id)",
        "url",
        "payload_bytes",
        "payload_digest",
        "bigint(original_page_id)",
    )
    assert_same_rows(catalogue.selectExpr(*columns, "intact"), expected)
    assert catalogue.select("record_id").distinct().count() == len(pages)


def test_non_broadcast_path_reads_pages_once_without_shuffling_payloads(
    spark, as_if_large
):
    pages = materialize(
        spark.range(0, 60, 1, 2).selectExpr(
            "id AS page_id", "'' AS url", "string(least(id, 39)) html"
        )
    )
    with as_if_large():
        chunks = warc.pages_to_chunks(pages)
        shuffled_columns = " ".join(
            node.output().toString() for node in plan_nodes(chunks, "Exchange")
        )
        assert "row_id#" in shuffled_columns and "payload#" not in shuffled_columns
        assert not set(chunks.inputFiles()) & set(pages.inputFiles())
        expected = [
            (str(n), b"" if 39 <= n < 59 else b"%d" % min(n, 39)) for n in range(60)
        ]
        assert_same_rows(chunks.select("page_id", "data"), expected)


def test_record_conforms_to_warc_standard(spark, tmp_path):
    pages = spark.createDataFrame([(7, "http://example.test/", "hé")], PAGES_SCHEMA)
    warc.write_archives(
        warc.pages_to_chunks(pages, captured=datetime(2025, 1, 2, tzinfo=UTC)),
        str(tmp_path / "out"),
    )
    (file,) = tmp_path.glob("out/archives/*.warc.gz")
    warc_header, http_header, payload, rest = gzip.decompress(file.read_bytes()).split(
        b"\r\n\r\n"
    )
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, payload, rest) == (
        "WARC/1.1",
        "hé".encode(),
        b"",
    ) and http_header.startswith(b"HTTP/1.1 200 OK")
    assert len(fields.pop("WARC-Record-ID")) == len("<urn:uuid:>") + 36
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2025-01-02T00:00:00Z",
        "WARC-Target-URI": "http://example.test/",
        "X-Page-ID": "7",
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Length": str(len(http_header) + 4 + 3),
    }


def test_third_party_archives_can_be_chunked_materialized_and_rewritten(
    spark, tmp_path
):
    payload = bytes(range(250))
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put/plain.warc").write_bytes(
        make_warc_record(
            b"HTTP/1.0 200 OK\n\n" + payload, "WARC-Record-ID: <a>", content_type
        )
    )
    (tmp_path / "in put/packed.warc.gz").write_bytes(
        gzip.compress(make_warc_record(b"", "warc-record-id: <b>"))
    )
    chunks = materialize(
        warc.read_archives(
            spark, str(tmp_path / "in put"), chunk_bytes=100
        ).repartition(3)
    )
    parts = [payload[:100], payload[100:200], payload[200:]]
    expected = [
        ("<a>", i, i == 2, part, digest(b"".join(parts[: i + 1])))
        for i, part in enumerate(parts)
    ]
    actual = chunks.select("record_id", "chunk_no", "is_last", "data", "running_digest")
    assert_same_rows(actual, [*expected, ("<b>", 0, True, b"", digest(b""))])

    warc.write_archives(warc.sort_chunks_by_record(chunks), str(tmp_path / "copy"))
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path / "copy"), chunk_bytes=100), chunks
    )


def test_large_record_is_copied_with_bounded_memory():
    payload = b"0123456789abcdef" * 3_000_000
    source = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(make_warc_record(payload), 1))
    )
    sink = io.BytesIO()
    tracemalloc.start()
    chunks = read_records(source, warc.CHUNK_BYTES)
    write_record(sink, next(chunks), chunks, level=1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(payload) / 20
    assert gzip.decompress(sink.getvalue()).endswith(
        b"\r\n\r\n" + payload + b"\r\n\r\n"
    )


@pytest.mark.parametrize(
    ("archive", "complaint"),
    [
        (make_warc_record(b"x" * 50)[:-20], "ends within"),
        (b"<html>", "start of a"),
        (b"WARC/1.1\r\nWARC-Ty", "Content-Length"),
    ],
)
def test_read_rejects_corrupt_archive(archive, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(read_records(io.BytesIO(archive), 10))


@pytest.mark.parametrize("order", [(0, 2), (0, 1), (1, 0, 2), (0, 1, 1, 2)])
def test_write_rejects_missing_or_out_of_order_chunks(order):
    chunks = list(read_records(io.BytesIO(make_warc_record(b"x" * 25)), 10))
    chunk_iter = iter([chunks[i] for i in order])
    with pytest.raises(ValueError, match="incomplete or out of order"):
        write_record(io.BytesIO(), next(chunk_iter), chunk_iter, level=1)
