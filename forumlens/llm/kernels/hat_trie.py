"""A vectorised HAT-trie (Askitis and Sinha 2007) for counting rows of word ids.

The leaves are hash containers small enough to fit in the CPU cache. Each holds the rows that share a prefix and whose
next id falls in a given range. A full container bursts: its range is split, and an id that accounts for many of its
rows is promoted to its own trie node. This keeps the trie shallow, as it only deepens under frequent prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, which is odd and has well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
BURST_ROWS = 1 << 14

CountedRows = tuple[np.ndarray, np.ndarray]


class Container:
    """An open-addressing hash table of rows and their counts. A count of 0 marks an empty slot."""

    def __init__(self, width: int):
        self.size = 0
        self._rows = np.empty((0, width), np.int32)
        self._counts = np.empty(0, np.uint32)

    def entries(self) -> CountedRows:
        occupied = np.flatnonzero(self._counts)
        return self._rows.take(occupied, axis=0), self._counts[occupied]

    def add(self, rows: np.ndarray, counts: np.ndarray) -> None:
        if (min_capacity := 3 * (self.size + len(rows)) // 2) >= len(self._counts):
            rows, counts = map(np.concatenate, zip(self.entries(), (rows, counts)))
            self._counts = np.zeros(1 << min_capacity.bit_length(), np.uint32)
            self._rows = np.empty((len(self._counts), rows.shape[1]), np.int32)
        hashes = np.zeros(len(rows), np.uint64)
        for ids in rows.view(np.uint32).T:
            hashes = (hashes ^ (hashes >> 29) ^ ids) * GOLDEN_RATIO_64
        slot_mask, stride = len(self._counts) - 1, 0
        # View each row as a fixed-width byte string so it can be copied and compared in one operation.
        stored, rows = (
            array.view(f"S{4 * rows.shape[1]}")[:, 0] for array in (self._rows, rows)
        )
        slots = (hashes >> 40).view(np.int64) & slot_mask
        while len(rows):
            # When rows collide on an empty slot, any write may win. The others detect the mismatch and keep probing.
            is_empty = self._counts[slots] == 0
            stored[slots[is_empty]] = rows[is_empty]
            is_match = stored[slots] == rows
            np.add.at(self._counts, slots[is_match], counts[is_match])
            pending = np.flatnonzero(~is_match)
            stride = stride + 1
            rows, counts, slots = (
                rows[pending],
                counts[pending],
                (slots[pending] + stride) & slot_mask,
            )
        self.size = int(np.count_nonzero(self._counts))


class Trie:
    """A node that partitions rows by their id at ``depth``. The id range of child ``i`` starts at ``_firsts[i]``."""

    def __init__(self, width: int, depth: int = 0, burst_rows: int = BURST_ROWS):
        self._width = width
        self._depth = depth
        self._burst_rows = burst_rows
        self._firsts = [0]
        self._children = [Container(width)]

    @property
    def size(self) -> int:
        """The number of distinct rows."""
        return sum(child.size for child in self._children)

    @property
    def height(self) -> int:
        return 1 + max(
            (child.height for child in self._children if isinstance(child, Trie)),
            default=0,
        )

    def add(self, rows: np.ndarray, counts: np.ndarray) -> None:
        """Increment the count of each row. Counts must be positive and ids must be non-negative."""
        child_indices = (
            np.searchsorted(self._firsts, rows[:, self._depth], side="right") - 1
        ).astype(np.uint16)
        order = np.argsort(child_indices, kind="stable")
        offsets = np.searchsorted(
            child_indices[order], np.arange(len(self._children) + 1)
        )
        rows = rows.take(order, axis=0)
        counts = counts[order]
        # Iterate in reverse because a burst shifts the indices of later children.
        for index in np.flatnonzero(np.diff(offsets))[::-1]:
            child = self._children[index]
            span = slice(offsets[index], offsets[index + 1])
            child.add(rows[span], counts[span])
            if isinstance(child, Container) and child.size > self._burst_rows:
                self._burst(index)

    def _burst(self, index: int) -> None:
        """Split a container at its median id, promoting that id to a node if it has at least a quarter of the rows."""
        rows, counts = self._children[index].entries()
        ids = rows[:, self._depth]
        median = int(np.partition(ids, len(ids) // 2)[len(ids) // 2])
        splits = {
            self._firsts[index]: Container(self._width),
            median: Container(self._width),
        }
        if (
            4 * np.count_nonzero(ids == median) >= len(ids)
            and self._depth + 1 < self._width
        ):
            splits[median] = Trie(self._width, self._depth + 1, self._burst_rows)
            if self._firsts[index + 1 : index + 2] != [median + 1]:
                splits[median + 1] = Container(self._width)
        self._firsts[index : index + 1], self._children[index : index + 1] = (
            splits.keys(),
            splits.values(),
        )
        self.add(rows, counts)

    def entries(self) -> CountedRows:
        return _concat_entries(self._children)

    def spill(self, max_rows: int) -> Iterator[CountedRows]:
        """Drain the trie, yielding its entries in batches of whole subtrees with up to roughly ``max_rows`` rows."""
        children, self._firsts, self._children = (
            self._children,
            [0],
            [Container(self._width)],
        )
        batch = []
        while children:
            child = children.pop()
            if isinstance(child, Trie) and child.size > max_rows:
                yield from child.spill(max_rows)
            elif child.size:
                if (
                    batch
                    and child.size + sum(subtree.size for subtree in batch) > max_rows
                ):
                    yield _concat_entries(batch)
                    batch = []
                batch.append(child)
        if batch:
            yield _concat_entries(batch)


def _concat_entries(subtrees: list[Trie | Container]) -> CountedRows:
    return tuple(map(np.concatenate, zip(*(subtree.entries() for subtree in subtrees))))
