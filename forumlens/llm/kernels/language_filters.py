"""Per-language Bloom filters stored in one bit-sliced table, so a single lookup queries all languages.

The table has one row per slot and one bit per language. Bit ``l`` across all rows forms the Bloom filter for language
``l``, and the bitwise AND of an n-gram's rows gives the mask of languages that contain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumlens.llm.kernels.batches import in_parts, list_sums, sizes_to_offsets
from forumlens.llm.kernels.subwords import HashedTexts, hash_to_bucket, mix_bits

GRAM_SIZES = (1, 2, 3, 4, 5)
N_HASHES = 3

# N-grams never span these bytes, so long texts can safely be split on them.
_WORD_DELIMITERS = b" \t\n\x0b\x0c\r"
# Number of language bits fetched per lookup (one machine word).
_MASK_BITS = 64


def count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of text, yield the distinct character n-gram hashes of its lowercased words and their counts."""
    for chunk in in_parts(texts, _WORD_DELIMITERS):
        hashed = HashedTexts.of(chunk, GRAM_SIZES, fold=True)
        word_counts = np.bincount(hashed.occurrences, minlength=len(hashed.words))
        yield summed(hashed.grams, np.repeat(word_counts, np.diff(hashed.gram_offsets)))


def summed(ngrams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.dictionary.to_numpy(), np.bincount(
        encoded.indices.to_numpy(), counts
    ).astype(np.int64)


def hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    """Return the slot indices of the n-grams, as one array per hash function."""
    return [
        hash_to_bucket(mix_bits(ngrams + np.uint32(salt << 20)) ^ ngrams, slot_bits)
        for salt in range(1, N_HASHES + 1)
    ]


def _extract_bit_plane(masks: np.ndarray, lang_idx: int) -> np.ndarray:
    """Pack one language's bit from each mask into 64-bit words, with at least one bit of padding."""
    packed = np.packbits(
        masks[:, lang_idx // 8] & (1 << lang_idx % 8), bitorder="little"
    )
    return np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")


def _popcounts(plane: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set bits between each pair of consecutive bit offsets."""
    word_idx = offsets >> 6
    low_masks = (np.uint64(1) << (offsets & 63).astype(np.uint64)) - np.uint64(1)
    return np.diff(
        sizes_to_offsets(np.bitwise_count(plane))[word_idx]
        + np.bitwise_count(plane[word_idx] & low_masks)
    )


def false_positive_rates(table: np.ndarray, n_languages: int) -> np.ndarray:
    """Estimate the false positive rate of each language's Bloom filter from its fill ratio."""
    set_bits = np.array(
        [
            np.bitwise_count(_extract_bit_plane(table, lang_idx)).sum()
            for lang_idx in range(n_languages)
        ]
    )
    return (set_bits / len(table)) ** N_HASHES


def estimate_ngram_coverage(
    texts: pa.Array, table: np.ndarray, fp_rates: np.ndarray
) -> np.ndarray:
    """Estimate the fraction of each text's n-grams that each language contains, correcting for false positives.

    For a true coverage ``c``, the expected hit rate is ``c + (1 - c) * fp_rate``, which is solved for ``c``.
    """
    counts = sum(
        _count_ngram_hits(chunk, table, len(fp_rates))
        for chunk in in_parts(texts, _WORD_DELIMITERS)
    )
    hit_rates = counts[:, 1:] / np.maximum(counts[:, :1], 1)
    return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def _count_ngram_hits(
    texts: pa.Array, table: np.ndarray, n_languages: int
) -> np.ndarray:
    """Return one row per text: its total n-gram count, followed by its Bloom filter hit count for each language."""
    hashed = HashedTexts.of(texts, GRAM_SIZES, fold=True)
    probes = hash_to_slots(hashed.grams, len(table).bit_length() - 1)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return list_sums(word_values.take(hashed.occurrences), hashed.offsets)

    columns = [sum_per_text(np.diff(hashed.gram_offsets))]
    for start in range(0, n_languages, _MASK_BITS):
        block = np.ascontiguousarray(table[:, start // 8 : (start + _MASK_BITS) // 8])
        masks = reduce(np.bitwise_and, (block.take(slots, axis=0) for slots in probes))
        planes = (
            _extract_bit_plane(masks, lang_idx)
            for lang_idx in range(min(_MASK_BITS, n_languages - start))
        )
        columns += (
            sum_per_text(_popcounts(plane, hashed.gram_offsets)) for plane in planes
        )
    return np.column_stack(columns)


def identify(
    texts: pa.Array, table: np.ndarray, fp_rates: np.ndarray, languages: pa.Array
) -> pa.StructArray:
    """Return each text's top language, its coverage score and its margin over the runner-up.

    Texts with no letters get a null language and a score and margin of 0.
    """
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    scores = estimate_ngram_coverage(texts, table, fp_rates) * has_letter[:, None]
    second, best = np.sort(np.pad(scores, ((0, 0), (1, 0))), axis=1)[:, -2:].T
    predicted = languages.take(pa.array(scores.argmax(axis=1), mask=~has_letter))
    return pa.StructArray.from_arrays(
        [predicted, pa.array(best), pa.array(best - second)],
        ["lang", "score", "margin"],
    )
