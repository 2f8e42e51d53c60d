"""Count phrases in a trie, spill it as sorted runs and merge the runs.

Each word starts a window made up of its group, the word itself and the following words, padded with id 0 past the end
of its segment. A phrase's count is the number of windows that start with it (Berberich and Bedathur 2013), so one trie
entry per word covers phrases of all lengths. The group node, at depth 0, holds the group's total word count.

A run lists trie nodes in preorder, with words sorted bytewise, as three columns: ``words``, ``depths`` and
``counts``. Runs store words rather than ids, so tasks do not need a shared vocabulary.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from forumlens.llm.kernels.batches import (
    in_parts,
    sizes_to_offsets,
    slice_by_text_bytes,
)
from forumlens.llm.kernels.hat_trie import GOLDEN_RATIO_64, Trie

RUNS = "partition long, words binary, depths binary, counts binary"
PHRASES = "group string, phrase string, count long"

# Delimiters that end a segment (which phrases never cross), and delimiters that only end a word.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORD_ENDS = b" \t"
_NEXT_WORD = re.compile(
    b"[%b]+[^%b]+" % (re.escape(_WORD_ENDS), re.escape(_WORD_ENDS + _PIECE_ENDS))
)
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NORMAL_FORM = bytes.maketrans(
    _PIECE_ENDS + _WORD_ENDS + _CAPITALS,
    b"\n" * len(_PIECE_ENDS) + b" " * len(_WORD_ENDS) + _CAPITALS.lower(),
)
# Flag added to a node's depth when its subtree is split across partitions.
_DIVIDED = 128
_WINDOWS_AT_ONCE = 1 << 17
_SUBTREE_ROWS = 1 << 17
# Prevents overflow, since counts are 32-bit until they are merged.
_MAX_WORDS_PER_SPILL = 1 << 31


class PrefixPartitioner(NamedTuple):
    """Partitions each subtree by its shortest prefix whose hash is not in ``heavy``, the sorted heavy-hitter hashes."""

    n_partitions: int
    heavy: np.ndarray


class Vocabulary:
    """Task-local mapping of words and group names to ids, assigned from 1 in order of first appearance."""

    def __init__(self):
        self.words = pa.array([b""])
        self.hashes = np.zeros(1, np.uint64)

    def ids(self, words: pa.Array) -> np.ndarray:
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        n_known = len(self.words)
        new_words = encoded.dictionary[n_known:].to_numpy(zero_copy_only=False)
        self.words = encoded.dictionary
        self.hashes = np.concatenate(
            [
                self.hashes,
                np.fromiter(map(zlib.crc32, new_words), np.uint64, len(new_words)),
            ]
        )
        return encoded.indices.to_numpy()[n_known:]

    def windows(
        self, documents: pa.RecordBatch, max_words: int, n_overlap: int
    ) -> Iterator[np.ndarray]:
        """Yield the window starting at each word of a ``group``/``text`` batch, in chunks of bounded size.

        The last ``n_overlap`` words only complete earlier windows and do not start their own.
        """
        texts = documents["text"].to_pylist()
        data = np.frombuffer(
            b"\n".join([b"", *texts, b""]).translate(_NORMAL_FORM), np.uint8
        )
        is_segment_end = data == ord("\n")
        in_word = ~is_segment_end & (data != ord(" "))
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        if not len(starts):
            return
        ids = self.ids(_as_binary(data[in_word], sizes_to_offsets(ends - starts)))
        text_starts = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        groups = np.repeat(self.ids(documents["group"]), np.diff(text_starts))
        segment_starts = np.searchsorted(starts, np.flatnonzero(is_segment_end))
        words_left = np.repeat(segment_starts[1:], np.diff(segment_starts)) - np.arange(
            len(ids)
        )
        id_windows = sliding_window_view(np.pad(ids, (0, max_words - 1)), max_words)
        n_windows = len(ids) - n_overlap
        for start in range(0, n_windows, _WINDOWS_AT_ONCE):
            span = slice(start, min(start + _WINDOWS_AT_ONCE, n_windows))
            yield np.column_stack(
                [
                    groups[span],
                    id_windows[span] * (np.arange(max_words) < words_left[span, None]),
                ]
            )


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = (
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def _byte_ranks(words: pa.Array) -> np.ndarray:
    ranks = np.empty(len(words), np.int64)
    ranks[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    return ranks


def _extend_prefix_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    mixed = (prefix_hashes + word_hashes + np.uint64(1)) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> 32)


def count_prefixes(
    batches: Iterable[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each window prefix hash. The counts are used to select ``PrefixPartitioner.heavy``."""
    for documents, n_overlap in _slice_batches(batches, max_words):
        vocabulary = Vocabulary()
        for windows in vocabulary.windows(documents, max_words, n_overlap):
            hashes = np.zeros(len(windows), np.uint64)
            hashes_by_depth = []
            for ids in windows.T:
                hashes = _extend_prefix_hashes(hashes, vocabulary.hashes[ids])
                hashes_by_depth.append(hashes[ids > 0])
            prefixes, counts = np.unique(
                np.concatenate(hashes_by_depth), return_counts=True
            )
            yield pa.record_batch({"prefix": prefixes.view(np.int64), "count": counts})


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_words: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield size-bounded slices, each with the number of trailing words that overlap the next slice."""
    for documents in (
        batch[span] for batch in batches for span in slice_by_text_bytes(batch["text"])
    ):
        if len(documents) > 1:
            yield documents, 0
        else:
            for chunk, n_overlap in _split_with_overlap(
                documents["text"], max_words - 1
            ):
                yield pa.record_batch(
                    {"group": documents["group"], "text": [chunk]}
                ), n_overlap


def _split_with_overlap(
    single_text: pa.Array, max_overlap: int
) -> Iterator[tuple[bytes, int]]:
    """Split a text on word boundaries, extending chunks that end mid-segment by up to ``max_overlap`` words."""
    text = memoryview(single_text[0].as_buffer())
    start = 0
    for chunk in in_parts(single_text, _PIECE_ENDS + _WORD_ENDS):
        end = overlap_end = start + chunk[0].as_buffer().size
        n_overlap = 0
        while n_overlap < max_overlap and (
            match := _NEXT_WORD.match(text, overlap_end)
        ):
            overlap_end = match.end()
            n_overlap = n_overlap + 1
        yield bytes(text[start:overlap_end]), n_overlap
        start = end


def count_and_spill_runs(
    batches: Iterable[pa.RecordBatch],
    max_words: int,
    partitioner: PrefixPartitioner,
    trie_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Count all windows in the batches, spilling the trie as ``RUNS`` whenever it reaches ``trie_rows`` entries."""
    trie, vocabulary, n_words = Trie(1 + max_words), Vocabulary(), 0

    def spill() -> Iterator[pa.RecordBatch]:
        ranks = _byte_ranks(vocabulary.words)
        return (
            _runs(*entries, vocabulary, ranks, partitioner)
            for entries in trie.spill(_SUBTREE_ROWS)
        )

    for documents, n_overlap in _slice_batches(batches, max_words):
        if (
            trie.size >= trie_rows
            or n_words >= _MAX_WORDS_PER_SPILL
            or len(vocabulary.words) >= trie_rows
        ):
            yield from spill()
            vocabulary, n_words = Vocabulary(), 0
        for windows in vocabulary.windows(documents, max_words, n_overlap):
            # Check mid-slice too, since a single slice can far exceed a small limit.
            if trie.size >= 2 * trie_rows:
                yield from spill()
            trie.add(windows, np.ones(len(windows), np.uint32))
            n_words += len(windows)
    yield from spill()


def _runs(
    rows: np.ndarray,
    counts: np.ndarray,
    vocabulary: Vocabulary,
    ranks: np.ndarray,
    partitioner: PrefixPartitioner,
) -> pa.RecordBatch:
    """Encode a batch of trie entries as one sorted run per partition."""
    partitions, n_heavy = _assign_partitions(rows, vocabulary, partitioner)
    order = _lexsort_rows([partitions, *(ranks[ids] for ids in rows.T)])
    rows, partitions, n_heavy = (
        rows.take(order, axis=0),
        partitions[order],
        n_heavy[order],
    )
    cumulative_counts = sizes_to_offsets(counts[order])

    is_run_start = np.append(True, partitions[1:] != partitions[:-1])
    totals = np.zeros(rows.shape, np.uint32)
    is_node_start = is_run_start.copy()
    for depth, ids in enumerate(rows.T):
        is_node_start[1:] |= ids[1:] != ids[:-1]
        node_starts = np.flatnonzero(is_node_start)
        totals[node_starts, depth] = np.diff(
            cumulative_counts[node_starts], append=cumulative_counts[-1]
        )
    nodes = np.flatnonzero((totals > 0) & (rows > 0))
    node_rows, depths = np.divmod(nodes, rows.shape[1])
    offsets = np.append(
        np.flatnonzero(is_run_start[node_rows] & (depths == 0)), len(nodes)
    )
    words = pa.ListArray.from_arrays(
        offsets.astype(np.int32), vocabulary.words.take(rows.take(nodes))
    )
    return pa.record_batch(
        {
            "partition": partitions[is_run_start],
            "words": pc.binary_join(words, b" "),
            "depths": _as_binary(
                (depths + _DIVIDED * (depths < n_heavy[node_rows])).astype(np.uint8),
                offsets,
            ),
            "counts": _as_binary(totals.take(nodes), offsets),
        }
    )


def _assign_partitions(
    rows: np.ndarray, vocabulary: Vocabulary, partitioner: PrefixPartitioner
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's partition id and its number of heavy-hitter prefixes."""
    hashes = np.zeros(len(rows), np.uint64)
    n_heavy = np.zeros(len(rows), np.int8)
    pending = np.arange(len(rows))
    for ids in rows.T:
        pending = pending[ids[pending] > 0]
        hashes[pending] = prefixes = _extend_prefix_hashes(
            hashes[pending], vocabulary.hashes[ids[pending]]
        )
        if not len(partitioner.heavy):
            break
        pending = pending[
            partitioner.heavy.take(
                np.searchsorted(partitioner.heavy, prefixes), mode="clip"
            )
            == prefixes
        ]
        n_heavy[pending] += 1
    return (hashes % np.uint64(partitioner.n_partitions)).view(np.int64), n_heavy


def _lexsort_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows lexicographically, bit-packing columns into as few sort keys as possible."""
    keys, free_bits = [], 0
    for values in columns:
        bits = max(int(values.max()).bit_length(), 1)
        if bits > free_bits:
            keys.append(values)
            free_bits = 63 - bits
        else:
            keys[-1] = keys[-1] << bits | values
            free_bits -= bits
    return np.lexsort(keys[::-1])


def merge_runs(runs: pa.Table, min_count: int) -> pa.Table:
    """Merge one partition's runs into ``PHRASES`` rows, keeping phrases that occur at least ``min_count`` times.

    Phrases split across partitions are always kept, with this partition's partial count.

    Runs are merged one trie level at a time. Within a level each run is already sorted by parent and word, so the
    stable sort only has to interleave them. Infrequent nodes are pruned, as no descendant can have a higher count.
    """
    words = pc.split_pattern(runs["words"].combine_chunks(), b" ").flatten()
    flagged_depths = _from_binary(runs["depths"], np.uint8)
    counts = _from_binary(runs["counts"], np.uint32)
    depths, tables = flagged_depths % _DIVIDED, []
    merged_ids = np.zeros(1, np.int64)
    groups = None
    phrases = None
    for depth in range(int(depths.max()) + 1):
        nodes = np.flatnonzero(depths == depth)
        parents = (
            merged_ids[np.cumsum(depths == depth - 1)[nodes] - 1]
            if depth
            else np.zeros_like(nodes)
        )
        active = np.flatnonzero(parents >= 0)
        merged_ids = np.full(len(nodes), -1)
        if not len(active):
            break
        encoded = words.take(nodes[active]).dictionary_encode()
        keys = (
            parents[active] * len(encoded.dictionary)
            + _byte_ranks(encoded.dictionary)[encoded.indices.to_numpy()]
        )
        order = np.argsort(keys, kind="stable")
        active = active[order]
        is_new_key = np.diff(keys[order], prepend=-1) != 0
        first_idx = active[is_new_key]
        totals = np.add.reduceat(
            counts[nodes[active]], np.flatnonzero(is_new_key), dtype=np.int64
        )
        keep_mask = (totals >= min_count) | (
            flagged_depths[nodes[first_idx]] >= _DIVIDED
        )
        merged_ids[active] = np.where(keep_mask, np.cumsum(keep_mask) - 1, -1)[
            np.cumsum(is_new_key) - 1
        ]

        last_words = words.take(nodes[first_idx[keep_mask]]).cast(pa.string())
        parent_ids = parents[first_idx[keep_mask]]
        if depth == 0:
            groups = last_words
            phrases = pa.repeat("", len(last_words))
        else:
            groups = groups.take(parent_ids)
            phrases = pc.binary_join_element_wise(
                phrases.take(parent_ids), last_words, " " * (depth > 1)
            )
        tables.append(
            pa.table({"group": groups, "phrase": phrases, "count": totals[keep_mask]})
        )
    return pa.concat_tables(tables)
