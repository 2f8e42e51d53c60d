"""Vectorised byte-pair encoding (BPE) merges on contiguous rank arrays.

Each word is stored as a token sequence with a parallel array holding the merge rank of each adjacent pair. A merge
step finds the lowest rank, merges that pair and updates the ranks on either side of the new token. All words with the
same number of tokens are processed together, as the rows of one matrix.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forumlens.llm.kernels.batches import sizes_to_offsets

# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
SHORT_WORD_BYTES = 64
_NO_MERGE = np.iinfo(np.int32).max


def byte_alphabet() -> list[str]:
    """Return the character for each byte in a byte-level vocabulary. Unprintable bytes map to U+0100 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(placeholders)) for byte in range(256)
    ]


class MergeTable:
    """Maps each mergeable pair of token ids to its rank, and each rank to the merged token id."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array([*map(self._rank_of.get, pairs), _NO_MERGE], np.int32)
        self._made = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each word in ``symbols``. Each word keeps its original span, right-padded with -1."""
        merged = np.full_like(symbols, -1)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        for word_idx in np.flatnonzero(sizes > SHORT_WORD_BYTES):
            ids = self._merge_long(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            merged[starts[word_idx] : starts[word_idx] + len(ids)] = ids

        max_width = int(sizes.max(initial=1, where=sizes <= SHORT_WORD_BYTES))
        row_starts = starts[:0]
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            # Batch words of this length with those merged down to it. Each row's last rank is an end-of-word sentinel.
            new_starts = starts[sizes == width]
            new_tokens = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full_like(new_tokens, _NO_MERGE)
            new_ranks[:, :-1] = self._look_up(new_tokens[:, :-1], new_tokens[:, 1:])
            row_starts, tokens, ranks = map(
                np.concatenate,
                ([row_starts, new_starts], [tokens, new_tokens], [ranks, new_ranks]),
            )

            best_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(ranks)), best_pos] != _NO_MERGE
            merged[row_starts[~can_merge, None] + np.arange(width)] = tokens[~can_merge]
            row_starts = row_starts[can_merge]
            tokens, ranks = self._delete_boundaries(
                tokens[can_merge], ranks[can_merge], best_pos[can_merge]
            )
        return merged

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens at ``pos`` and ``pos + 1`` in each row and update the two adjacent ranks."""
        rows = np.arange(len(tokens))
        width = tokens.shape[1] - 1
        tokens[rows, pos + 1] = self._made[ranks[rows, pos]]
        keep_mask = np.arange(width + 1) != pos[:, None]
        tokens = tokens[keep_mask].reshape(len(rows), width)
        ranks = ranks[keep_mask].reshape(len(rows), width)
        for boundary in (pos - 1, pos):
            in_bounds = (boundary >= 0) & (boundary < width - 1)
            row, left = rows[in_bounds], boundary[in_bounds]
            ranks[row, left] = self._look_up(tokens[row, left], tokens[row, left + 1])
        return tokens, ranks

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge a long word with a heap, in the same order as the scan. Deleted tokens become -1 and never match."""
        size = len(tokens)
        tokens.append(-1)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def get_heap_key(pos: int) -> int | None:
            rank = (
                self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if pos >= 0
                else None
            )
            return None if rank is None else rank * size + pos

        heap = sorted(key for key in map(get_heap_key, range(size)) if key is not None)
        while heap:
            rank, pos = divmod(min_key := heapq.heappop(heap), size)
            if get_heap_key(pos) == min_key:
                deleted_pos = next_pos[pos]
                tokens[pos], tokens[deleted_pos] = int(self._made[rank]), -1
                next_pos[pos], prev_pos[next_pos[deleted_pos]] = (
                    next_pos[deleted_pos],
                    pos,
                )
                for new_key in (get_heap_key(prev_pos[pos]), get_heap_key(pos)):
                    if new_key is not None:
                        heapq.heappush(heap, new_key)
        return [token for token in tokens if token >= 0]


class Codec:
    """Encoder and decoder for a byte-level BPE tokenizer definition.

    Only normalisation and pre-tokenization are delegated to the tokenizers library, because its Unicode tables
    define what counts as a letter and Python's use a different Unicode version.
    """

    def __init__(self, definition: dict, tokenizer: Tokenizer):
        model = definition["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._table = MergeTable(vocabulary, merges)

        # Treat each added token as a single-symbol word, using a placeholder character beyond the byte alphabet.
        added = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self._stand_ins = {
            content: chr(0x200 + index) for index, content in enumerate(added)
        }
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
        )
        self._inner, self._final = (
            np.array([0] * 0x200 + list(added.values()), np.int32) for _ in range(2)
        )
        for symbol in byte_alphabet():
            self._inner[ord(symbol)], self._final[ord(symbol)] = (
                vocabulary[symbol],
                vocabulary[symbol + suffix],
            )

        self._as_bytes = definition["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added).items()
        }
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_alphabet())}
        # The last entry is a null sentinel for all out-of-vocabulary ids.
        token_bytes = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            in_alphabet = self._as_bytes and symbol_to_byte.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(symbol_to_byte.get, token)) if in_alphabet else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    def _words(self, text: str) -> list[str]:
        words = []
        for index, segment in enumerate(self._added.split(text)):
            if index % 2:
                words.append(self._stand_ins[segment])
            elif segment:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = [], [0]
        for text in texts.to_pylist():
            words += self._words(text)
            text_offsets.append(len(words))
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        merged = self._table.merge(symbols, offsets)
        valid = merged >= 0
        return pa.ListArray.from_arrays(
            sizes_to_offsets(valid)[offsets[text_offsets]].astype(np.int32),
            merged[valid],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        if not self._as_bytes:
            return pc.binary_join(lists, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(lists, b"").to_pylist()
            ],
            pa.string(),
        )
