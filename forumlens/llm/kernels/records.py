"""Streaming reader and writer for WARC records (ISO 28500), using chunks to avoid buffering entire records."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

# Maps chunk table columns to WARC header names.
WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "X-Page-ID",
    "content_type": "Content-Type",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
CHUNK_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in WARC_HEADER_FIELDS),
        ("http_head", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("chunk_no", pa.int64()),
        ("is_last", pa.bool_()),
        ("data", pa.binary()),
        ("running_digest", pa.string()),
    ]
)

_MAX_HEAD_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTROL_CHAR_ESCAPES = {code: quote(chr(code)) for code in [*range(32), 127]}


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(
    sink: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict], level: int
) -> None:
    """Write one record as a gzip member, from ``first_chunk`` through its last chunk in ``remaining_chunks``."""
    http_head = first_chunk["http_head"] or b""
    fields = {
        name: first_chunk[column]
        for column, name in WARC_HEADER_FIELDS.items()
        if first_chunk[column] is not None
    }
    fields["Content-Length"] = str(len(http_head) + first_chunk["payload_bytes"])
    header = "".join(
        f"{name}: {value.translate(_CONTROL_CHAR_ESCAPES)}\r\n"
        for name, value in fields.items()
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    bytes_written = 0
    sink.write(compressor.compress(f"WARC/1.1\r\n{header}\r\n".encode() + http_head))
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        sink.write(compressor.compress(chunk["data"]))
        bytes_written += len(chunk["data"])
        if chunk["is_last"] and bytes_written == first_chunk["payload_bytes"]:
            sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
    raise ValueError(
        f"The chunks of record {first_chunk['record_id']} are incomplete or out of order."
    )


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in an uncompressed stream. An empty payload yields one empty chunk."""
    while line := stream.readline(_MAX_HEAD_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, but found {line[:40]!r}."
            )
        fields = _parse_fields(_read_head(stream, _MAX_HEAD_BYTES))
        if not fields.get("content-length", "").isdigit():
            raise ValueError("A WARC record has no valid Content-Length.")
        record = {
            column: fields.get(name.lower())
            for column, name in WARC_HEADER_FIELDS.items()
        }
        content_length = int(fields["content-length"])
        is_http = (record["content_type"] or "").startswith("application/http")
        record["http_head"] = (
            _read_head(stream, min(content_length, _MAX_HEAD_BYTES)) if is_http else b""
        )
        remaining = record["payload_bytes"] = content_length - len(record["http_head"])
        hasher = hashlib.sha1()
        for chunk_no in count():
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise ValueError(
                    f"The archive ends within record {record['record_id']}."
                )
            hasher.update(data)
            remaining -= len(data)
            digest = _base32(hasher.digest())
            yield {
                **record,
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "data": data,
                "running_digest": digest,
            }
            if not remaining:
                break


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, consuming at most ``max_bytes`` bytes."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}


def batch_chunks(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Group chunks into Arrow record batches of a few megabytes each."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk["data"]) + len(chunk["http_head"]) + 1_024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
