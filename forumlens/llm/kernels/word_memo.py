"""Per-word token id cache for tokenizers that encode whitespace-separated words independently."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumlens.llm.kernels.batches import split_words

Encode = Callable[[pa.Array], pa.ListArray]

_MEMO_BYTES = 48 << 20
# Normalizers that process each word independently, and leading pre-tokenizers that drop whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def get_tokenizer_steps(definition: dict, kind: str) -> list[dict]:
    """Return a tokenizer's ``normalizer`` or ``pre_tokenizer`` as a list of steps."""
    step = definition[kind]
    return [] if step is None else step.get(kind.replace("_", "") + "s", [step])


def encodes_words_independently(definition: dict) -> bool:
    """Return whether the definition guarantees that a text's token ids are the concatenated ids of its words."""
    pre_tokenizers = get_tokenizer_steps(definition, "pre_tokenizer")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_tokenizer_steps(definition, "normalizer")
        )
        and any(step in _WORDWISE_SPLITTERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            re.search(r"\s", token["content"]) for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


class WordTokenCache:
    """Cache of token ids by word. When it is full, the most recently added half is evicted."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        distinct_words, occurrences, offsets = split_words(texts.cast(pa.string()))
        ids_per_word = self._ids_of(distinct_words).take(occurrences)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(offsets), ids_per_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)
