"""Byte-pair encoding and decoding of whole texts, with the same results as the tokenizers library.

BPE merges run on contiguous rank arrays (see ``kernels.merges``). No shuffle is needed: the vocabulary is broadcast,
and each task encodes the distinct words of a few megabytes of text at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import column, pack_columns, unpack_columns, sanitize_text
from forumlens.llm.kernels.batches import slice_by_size, iter_text_batches
from forumlens.llm.kernels.merges import byte_alphabet
from forumlens.llm.kernels.tokenizing import build_rank_array_codec
from forumlens.llm.kernels.word_memo import get_tokenizer_steps
from forumlens.llm.vocabularies import share_definition
from forumlens.schemas import require_columns

_DECODED_IDS = 1 << 20


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Texts are never
    truncated or padded and no special tokens are added, though a special token that appears literally in a text is
    encoded as its id. Other columns pass through unless their names collide with an output column.
    """

    _shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BytePairTokenizer:
        """Load a JSON definition in the tokenizers library's format, rejecting any that needs more than plain BPE."""
        tokenizer_bc = share_definition(spark, path)
        if reason := _find_unsupported_feature(
            json.loads(tokenizer_bc.value["definition"])
        ):
            raise ConfigurationError(
                f"The tokenizer at {path} is not supported: {reason}."
            )
        return cls(tokenizer_bc)

    def encode(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an ``ids`` column of token ids. Null text is treated as empty and produces no ids."""
        tokenizer_bc = self._shared

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                build_rank_array_codec(tokenizer_bc.value)[0],
                iter_text_batches(batches),
            )

        return require_columns(documents, text_col).withColumn(
            "ids", encode(sanitize_text(text_col))
        )

    def decode(self, encoded: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a ``decoded`` column, keeping special tokens.

        Null arrays are treated as empty, and null or unknown ids are skipped. A tokenizer with a byte-level decoder
        reconstructs the text. One without a decoder returns the raw vocabulary tokens joined by spaces.
        """
        tokenizer_bc = self._shared

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            _, codec = build_rank_array_codec(tokenizer_bc.value)
            for id_lists in batches:
                for span in slice_by_size(
                    pc.list_value_length(id_lists).to_numpy(), _DECODED_IDS
                ):
                    yield codec.decode(id_lists[span])

        id_lists = coalesce(column(ids_col), array()).cast("array<long>")
        return require_columns(encoded, ids_col).withColumn("decoded", decode(id_lists))

    def round_trip(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Apply ``encode`` and then ``decode`` in a single Python UDF."""
        tokenizer_bc = self._shared

        @arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode, codec = build_rank_array_codec(tokenizer_bc.value)
            for ids in map(encode, iter_text_batches(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

        packed = pack_columns(
            require_columns(documents, text_col),
            result=round_trip(sanitize_text(text_col)),
        )
        return unpack_columns(packed.select("row", "result.*"), "ids", "decoded")


def _find_unsupported_feature(definition: dict) -> str | None:
    """Describe the first tokenizer feature that the rank-array encoder does not support, or return ``None``."""
    model = definition["model"]
    if model.get("type") != "BPE":
        return "its model is not BPE"
    if options := [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]:
        return f"it sets {options[0]}"
    symbols = {
        symbol + suffix
        for symbol in byte_alphabet()
        for suffix in ("", model.get("end_of_word_suffix") or "")
    }
    pre_tokenizers = [
        step["type"] for step in get_tokenizer_steps(definition, "pre_tokenizer")
    ]
    if pre_tokenizers[-1:] != ["ByteLevel"] or not symbols <= model["vocab"].keys():
        return "it does not work on all 256 bytes"
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        return "its decoder is not byte-level"
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[flag] for token in definition["added_tokens"] for flag in flags):
        return "an added token is not matched literally"
    return None
