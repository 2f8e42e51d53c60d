"""Feature hashing of words and character n-grams, the only text features the classifiers use."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumlens.llm.kernels.batches import (
    sizes_to_offsets,
    positions_within_lists,
    split_words,
)

# An odd multiplier with well-distributed bits: 2**32 divided by the golden ratio.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 32-bit values to distribute them uniformly over their range. Zero maps to zero."""
    values = values * _GOLDEN_RATIO_32
    return (values ^ (values >> 15)) * _GOLDEN_RATIO_32


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (mix_bits(hashes) >> (32 - bits)).view(np.int32)


@dataclass(frozen=True)
class HashedTexts:
    """A batch of texts with dictionary-encoded words, so each distinct word is hashed only once.

    The words of text ``t`` are ``occurrences[offsets[t]:offsets[t + 1]]``. Distinct word ``w`` has the hash
    ``words[w]``, and its n-grams have the hashes ``grams[gram_offsets[w]:gram_offsets[w + 1]]``.
    """

    occurrences: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, gram_sizes: tuple[int, ...], fold: bool
    ) -> HashedTexts:
        """Tokenize and hash texts. If ``fold`` is set, lowercase words and strip leading and trailing punctuation."""
        vocab, occurrences, offsets = split_words(texts.cast(pa.string()))
        if fold:
            vocab = pc.replace_substring_regex(pc.utf8_lower(vocab), r"^\pP+|\pP+$", "")
            encoded = vocab.dictionary_encode()
            vocab = encoded.dictionary
            occurrences = encoded.indices.to_numpy()[occurrences]
        # Words never contain spaces, so spaces are safe boundary markers.
        padded = pc.binary_join_element_wise(" ", vocab, " ", "")
        lengths = pc.utf8_length(padded).to_numpy()
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        positions = positions_within_lists(lengths).astype(np.uint32)
        starts = sizes_to_offsets(lengths)[:-1]
        word_hashes = np.add.reduceat(
            mix_bits(mix_bits(code_points) + positions), starts, dtype=np.uint32
        )

        rolling_hashes = np.zeros_like(code_points)
        gram_hashes = []
        for size in range(1, max(gram_sizes) + 1):
            rolling_hashes = mix_bits(np.roll(rolling_hashes, 1)) + code_points
            if size in gram_sizes:
                gram_hashes.append(rolling_hashes)
        is_complete = positions[:, None] + 1 >= np.array(gram_sizes, np.uint32)
        n_grams = sum(np.maximum(lengths - size + 1, 0) for size in gram_sizes)
        return cls(
            occurrences,
            offsets,
            word_hashes,
            np.stack(gram_hashes, axis=1)[is_complete],
            sizes_to_offsets(n_grams),
        )

    def pairs(self) -> np.ndarray:
        """Return the bigram hash of each word occurrence and the preceding word in the same text.

        The hash is a difference, so any immediately repeated word hashes to 0. This makes word repetition a single
        learnable feature rather than a separate feature for every word.
        """
        hashes = self.words[self.occurrences]
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[self.offsets[:-1][np.diff(self.offsets) > 0]] = _GOLDEN_RATIO_32
        return hashes - prev_hashes
