"""Helpers for slicing Arrow batches by size and handling variable-length lists as flat NumPy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum bytes of text per slice. A text that exceeds this gets its own slice.
SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``budget``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), budget)


def iter_text_batches(
    batches: Iterable[pa.Array], budget: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    return (
        texts[span] for texts in batches for span in slice_by_text_bytes(texts, budget)
    )


def in_parts(
    texts: pa.Array, boundaries: bytes, budget: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a single text into chunks at the first delimiter in ``boundaries`` after every ``budget`` bytes.

    An array that does not hold exactly one text is yielded unchanged.
    """
    if len(texts) != 1:
        yield texts
        return
    text = memoryview(texts[0].as_buffer())
    delimiter_re = re.compile(b"[%b]" % re.escape(boundaries))
    start = 0
    while match := delimiter_re.search(text, start + budget):
        yield pa.array([bytes(text[start : match.start()])], texts.type)
        start = match.start()
    yield pa.array([bytes(text[start:])], texts.type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_lists(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element within its own list."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the distinct words, their dictionary indices and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    # Arrow returns a single empty word for a blank text.
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )
