"""Tokenizers that are built once per worker process and cached across tasks."""

from __future__ import annotations

import json
import os
from array import array
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from forumlens.llm.kernels.merges import Codec
from forumlens.llm.kernels.word_memo import (
    Encode,
    WordTokenCache,
    encodes_words_independently,
)

# Words never contain whitespace, so a newline is a safe separator token.
_SEPARATOR = "\n"
_WORDS_PER_CALL = 100


def build_library_encoder(broadcast_value: dict) -> Encode:
    """Build a ``tokenizers`` text encoder from the broadcast ``definition`` and cache it in ``broadcast_value``."""
    if "library" not in broadcast_value:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(broadcast_value["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if encodes_words_independently(json.loads(broadcast_value["definition"])):
            tokenizer.add_special_tokens([_SEPARATOR])
            broadcast_value["library"] = WordTokenCache(
                partial(_encode_words, tokenizer)
            )
        else:
            broadcast_value["library"] = partial(_encode_texts, tokenizer)
    return broadcast_value["library"]


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        (_ids(tokenizer, text) for text in texts.to_pylist()), pa.list_(pa.int32())
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in batches to amortize per-call overhead, then split the ids on the separator token."""
    encoded = array("i")
    for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
        encoded.extend(_ids(tokenizer, _SEPARATOR.join(batch) + _SEPARATOR))
    ids = np.frombuffer(encoded, np.int32)
    separator_indices = np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR))
    offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.delete(ids, separator_indices)
    )


def build_rank_array_codec(broadcast_value: dict) -> tuple[Encode, Codec]:
    """Build the rank-array encoder and its underlying codec, and cache both in ``broadcast_value``."""
    if "codec" not in broadcast_value:
        definition = json.loads(broadcast_value["definition"])
        pipeline_config = {
            **definition,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        codec = Codec(definition, Tokenizer.from_str(json.dumps(pipeline_config)))
        broadcast_value["codec"] = (
            WordTokenCache(codec.encode)
            if encodes_words_independently(definition)
            else codec.encode
        ), codec
    return broadcast_value["codec"]
