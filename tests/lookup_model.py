"""A synthetic sentence model for tests: a token embedding lookup in the standard ONNX layout."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from forumlens.sources.files import Location

_UNKNOWN_TOKEN = "[UNK]"
# ONNX element types.
_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, since the `onnx` package is not installed."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_tensor_info(name: str, element_type: int, *dimensions: str) -> bytes:
    shape = _encode_message(
        *((1, _encode_message((2, dimension))) for dimension in dimensions)
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, element_type), (2, shape))))),
    )


def _build_lookup_model(vectors: np.ndarray) -> bytes:
    table = _encode_message(
        *((1, n) for n in vectors.shape),
        (2, _FLOAT),
        (8, "table"),
        (9, vectors.astype("<f4").tobytes()),
    )
    gather = _encode_message(
        (1, "table"), (1, "input_ids"), (2, "last_hidden_state"), (4, "Gather")
    )
    graph = _encode_message(
        (1, gather),
        (2, "word_vectors"),
        (5, table),
        (11, _encode_tensor_info("input_ids", _INT64, "batch", "tokens")),
        (11, _encode_tensor_info("attention_mask", _INT64, "batch", "tokens")),
        (
            12,
            _encode_tensor_info(
                "last_hidden_state", _FLOAT, "batch", "tokens", "width"
            ),
        ),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def export_sentence_model(word_vectors: DataFrame, output_dir: str) -> None:
    """Export a (token, vec) DataFrame as a sentence model directory. Unknown tokens map to a zero vector."""
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    rows = sorted(word_vectors.collect())
    vocab = {_UNKNOWN_TOKEN: 0} | {
        row.token: token_id for token_id, row in enumerate(rows, 1)
    }
    tokenizer = Tokenizer(models.WordLevel(vocab, _UNKNOWN_TOKEN))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()

    target = Location(word_vectors.sparkSession, output_dir)
    (target / "model.onnx").write_bytes(
        _build_lookup_model(np.pad([row.vec for row in rows], ((1, 0), (0, 0))))
    )
    (target / "tokenizer.json").write_bytes(tokenizer.to_str().encode())
