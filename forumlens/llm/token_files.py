"""Read and write token ids as compressed, seekable binary files for training data loaders.

The ids of all documents form a single stream ordered by key. Each ``.planes`` file stores a contiguous range of
whole documents in blocks with a fixed number of ids; only the last block may be shorter. Each block is transposed
into bit or byte planes, least significant first, and each plane is stored as one checksummed Zstandard frame. The
high-order planes of token ids have much lower entropy than the low-order ones, so they compress better separately.

    tokens/*.planes   concatenated frames
    index/            Parquet, one row per file: its position in the stream, document keys and lengths, and
                      the chunk index with each block's offset, id count and frame sizes
    _manifest.json    layout metadata, written last
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import column, sanitize_text
from forumlens.llm.folders import resolve_new_path
from forumlens.llm.kernels.batches import (
    sizes_to_offsets,
    slice_by_size,
    slice_by_text_bytes,
)
from forumlens.llm.kernels.files import make_attempt_filename, create, open_for_reading
from forumlens.llm.kernels.planes import BlockWriter, read_ids
from forumlens.llm.kernels.tokenizing import build_library_encoder
from forumlens.llm.vocabularies import share_definition
from forumlens.operators.ranking import number_rows
from forumlens.runtime import broadcast_if_small, materialize
from forumlens.schemas import require_columns
from forumlens.sources.files import Location
from forumlens.sources.manifest import read_manifest, saving

BLOCK_IDS = 1 << 16
# Roll over to a new file after this many ids, which bounds the size of each index row.
FILE_IDS = 1 << 24
_READ_IDS = 1 << 21


def _index_schema(key_type: str) -> StructType:
    return StructType.fromDDL(
        f"part int, file_no int, file string, n_ids long, keys array<{key_type}>, lengths array<long>, "
        "chunks array<struct<offset long, n_ids int, plane_bytes array<int>>>"
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    plane_bits: int = 8,
    block_ids: int = BLOCK_IDS,
    file_ids: int = FILE_IDS,
    compression_level: int = 3,
) -> None:
    """Encode full texts with the tokenizer at ``tokenizer_path``, append ``eos_id``, and write to a new directory.

    Texts are range-partitioned by key once, and each task tokenizes and writes its partition as a stream.

    A null text is treated as empty, so its document contains only the EOS id. Null keys sort first. Rows with
    duplicate keys are all written, ordered by text hash. Empty input produces a directory that reads back empty.
    Other columns are not read.
    """
    if (
        plane_bits not in (1, 8)
        or min(block_ids, file_ids) < 1
        or not 0 <= eos_id < 2**32
    ):
        raise ConfigurationError(
            "Planes have 1 or 8 bits, sizes are positive, and ids fit 32 unsigned bits."
        )
    spark = require_columns(documents, key, text).sparkSession
    output_dir = resolve_new_path(spark, path)
    tokenizer_bc = share_definition(spark, tokenizer_path)
    key_type = documents.schema[key].dataType.simpleString()
    index_schema = to_arrow_schema(_index_schema(key_type))

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, list[int], np.ndarray]]:
        encode = build_library_encoder(tokenizer_bc.value)
        for rows in (
            batch[span]
            for batch in batches
            for span in slice_by_text_bytes(batch["text"])
        ):
            token_lists = encode(rows["text"])
            lengths = pc.list_value_length(token_lists).to_numpy()
            ids = np.insert(
                token_lists.flatten().to_numpy().astype(np.uint32),
                lengths.cumsum(),
                eos_id,
            )
            yield rows["key"].to_pylist(), (lengths + 1).tolist(), ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        file_no = 0
        encoded_batches = encode_batches(batches)
        encoded_batch = next(encoded_batches, None)
        while encoded_batch:
            entry = {
                "part": part,
                "file_no": file_no,
                "file": make_attempt_filename(part, ".planes"),
                "keys": [],
                "lengths": [],
            }
            with create(f"{output_dir}/tokens", entry["file"]) as sink:
                writer = BlockWriter(sink, block_ids, plane_bits, compression_level)
                while encoded_batch and writer.n_ids < file_ids:
                    keys, lengths, ids = encoded_batch
                    entry["keys"] += keys
                    entry["lengths"] += lengths
                    writer.append(ids)
                    encoded_batch = next(encoded_batches, None)
                writer.finish()
            yield pa.RecordBatch.from_pylist(
                [{**entry, "n_ids": writer.n_ids, "chunks": writer.chunks}],
                index_schema,
            )
            file_no += 1

    rows = documents.select(column(key).alias("key"), sanitize_text(text).alias("text"))
    sort_keys = ["key", xxhash64("text")]
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with saving(
        spark,
        output_dir,
        plane_bits=plane_bits,
        block_ids=block_ids,
        end_id=eos_id,
        key=key,
        key_type=key_type,
    ):
        sorted_rows.mapInArrow(write_partition, _index_schema(key_type)).write.parquet(
            f"{output_dir}/index"
        )


def read_token_files(
    spark: SparkSession, path: str, first: int = 0, stop: int | None = None
) -> DataFrame:
    """Read one row per document with its key, ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values and includes the EOS id. If ``first`` and ``stop`` are
    given, only documents that start in ``[first, stop)`` are returned, and only their blocks are read. A corrupt
    block fails the read.
    """
    manifest = read_manifest(spark, path)
    base_uri = Location(spark, path).uri()
    stop = 2**62 if stop is None else stop
    index = spark.read.schema(_index_schema(manifest["key_type"])).parquet(
        f"{path}/index"
    )
    sizes = index.select("part", "file_no", "file", "n_ids")
    file_ranges = number_rows(
        sizes, ["part", "file_no"], name="end", weight="n_ids"
    ).selectExpr("file", "end - n_ids AS start", "end")
    matching_files = materialize(
        file_ranges.where((col("end") > first) & (col("start") < stop))
    )

    def read_file(entry: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = entry["keys"][0].values
        lengths = entry["lengths"][0].values.to_numpy()
        chunks = entry["chunks"][0].as_py()
        file_start = entry["start"][0].as_py()
        offsets = sizes_to_offsets(lengths)
        low, high = np.searchsorted(file_start + offsets[:-1], [first, stop])
        keys = keys[low:high]
        lengths = lengths[low:high]
        offsets = offsets[low : high + 1]
        with open_for_reading(f"{base_uri}/tokens/{entry['file'][0]}") as file:
            for span in slice_by_size(lengths, _READ_IDS):
                bounds = offsets[span.start : span.stop + 1]
                ids = read_ids(
                    file, chunks, manifest["plane_bits"], bounds[0], bounds[-1]
                ).astype("<u4")
                buffers = [
                    None,
                    pa.py_buffer((4 * (bounds - bounds[0])).astype(np.int32)),
                    pa.py_buffer(ids),
                ]
                packed = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
                columns = [keys[span], file_start + bounds[:-1], lengths[span], packed]
                yield pa.record_batch(
                    columns, names=["key", "start", "n_tokens", "ids"]
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from read_file(batch[i : i + 1])

    files = index.join(broadcast_if_small(matching_files), "file").repartition(
        max(matching_files.count(), 1)
    )
    documents = files.mapInArrow(
        read_partition,
        f"key {manifest['key_type']}, start long, n_tokens long, ids binary",
    )
    return documents.withColumnRenamed("key", manifest["key"])
