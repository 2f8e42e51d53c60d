"""SimHash fingerprints and vantage-point trees for searching them by Hamming distance.

Each tree node has a vantage point and a threshold ``t``. If two fingerprints are within ``r`` bits of each other,
then by the triangle inequality their distances to the vantage point differ by at most ``r``. Either both distances
exceed ``t`` (the outer branch) or both are at most ``t + r`` (the inner branch), so no cross-branch comparisons are
needed. The branches overlap, and a fingerprint's overlap mask has a bit set for each level at which it took the inner
branch from the overlap. A pair that shares such a bit is left to the outer branch, so it is emitted exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

from forumlens.llm.kernels.batches import list_sums, sizes_to_offsets

# Either a shard id (leaf) or a tuple of (vantage point, threshold, inner subtree, outer subtree).
Tree = int | tuple[int, int, "Tree", "Tree"]

_LEAF_ROWS = 256
_VANTAGE_CANDIDATES = 6
# If both branches hold more than this fraction of the rows, splitting increases the number of comparisons.
_MAX_BRANCH_FRACTION = 0.7


def simhashes(texts: list[bytes], shingle_size: int, seed: int) -> np.ndarray:
    """Compute the SimHash of each UTF-8 text by a bitwise majority vote over its word shingle hashes."""
    hashes_per_text = [
        _shingle_hashes(text.lower().split(), shingle_size, seed) for text in texts
    ]
    counts = np.array([len(hashes) for hashes in hashes_per_text])
    hashes = np.concatenate(hashes_per_text)
    offsets = sizes_to_offsets(counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in map(np.uint64, range(64)):
        votes = list_sums((hashes >> bit) & np.uint64(1), offsets)
        fingerprints |= (2 * votes > counts).astype(np.uint64) << bit
    return fingerprints


def _shingle_hashes(words: list[bytes], shingle_size: int, seed: int) -> np.ndarray:
    shingles = zip(*(words[shift:] for shift in range(min(shingle_size, len(words)))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64
    )


def _choose_split(fingerprints: np.ndarray, radius: int) -> tuple[int, int] | None:
    """Return the sampled vantage point and threshold that minimise the larger branch, or None if it is too large."""
    candidates = fingerprints[
        np.linspace(0, len(fingerprints) - 1, _VANTAGE_CANDIDATES).astype(int)
    ]
    counts = np.array(
        [
            np.bincount(np.bitwise_count(fingerprints ^ vp), minlength=65 + radius)
            for vp in candidates
        ]
    )
    counts = counts.cumsum(axis=1)
    costs = np.maximum(counts[:, radius:], len(fingerprints) - counts[:, :65])
    best, threshold = np.unravel_index(costs.argmin(), costs.shape)
    return (
        (int(candidates[best]), int(threshold))
        if costs.min() <= _MAX_BRANCH_FRACTION * len(fingerprints)
        else None
    )


def _split_branches(
    fingerprints: np.ndarray,
    overlaps: np.ndarray,
    split: tuple[int, int],
    radius: int,
    level: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the membership mask and the members' overlap masks for the inner and outer branches."""
    vantage_point, threshold = split
    distances = np.bitwise_count(fingerprints ^ np.uint64(vantage_point))
    inner = distances <= threshold + radius
    outer = distances > threshold
    return [
        (inner, overlaps[inner] | outer[inner].astype(np.int64) << level),
        (outer, overlaps[outer]),
    ]


def build_vp_tree(
    sample: np.ndarray, leaf_size: int, radius: int, node_id: int = 1
) -> Tree:
    """Build the top of the tree, splitting until each shard has at most ``leaf_size`` samples or cannot be split."""
    split = _choose_split(sample, radius) if len(sample) > leaf_size else None
    if split is None:
        return node_id
    (inner, _), (outer, _) = _split_branches(
        sample, np.zeros(len(sample), np.int64), split, radius, 0
    )
    return (
        *split,
        build_vp_tree(sample[inner], leaf_size, radius, 2 * node_id),
        build_vp_tree(sample[outer], leaf_size, radius, 2 * node_id + 1),
    )


def route_to_shards(
    tree: Tree,
    fingerprints: np.ndarray,
    overlaps: np.ndarray,
    radius: int,
    level: int = 0,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Route fingerprints through the tree and yield (shard id, fingerprints, overlap masks) for each shard reached."""
    if isinstance(tree, int):
        yield tree, fingerprints, overlaps
        return
    for child, (mask, child_overlaps) in zip(
        tree[2:], _split_branches(fingerprints, overlaps, tree[:2], radius, level)
    ):
        if len(child_overlaps):
            yield from route_to_shards(
                child, fingerprints[mask], child_overlaps, radius, level + 1
            )


def find_near_pairs(
    fingerprints: np.ndarray,
    overlaps: np.ndarray,
    sides: np.ndarray,
    radius: int,
    level: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Continue splitting from ``level`` and yield the pairs within Hamming distance ``radius`` in each leaf."""
    split = (
        _choose_split(fingerprints, radius)
        if len(fingerprints) > _LEAF_ROWS and level < 63
        else None
    )
    if split is not None:
        for mask, child_overlaps in _split_branches(
            fingerprints, overlaps, split, radius, level
        ):
            yield from find_near_pairs(
                fingerprints[mask], child_overlaps, sides[mask], radius, level + 1
            )
        return
    for row_start in range(0, len(fingerprints), _LEAF_ROWS):
        for col_start in range(row_start, len(fingerprints), 64 * _LEAF_ROWS):
            rows = fingerprints[row_start : row_start + _LEAF_ROWS]
            cols = fingerprints[col_start : col_start + 64 * _LEAF_ROWS]
            matches = np.flatnonzero(np.bitwise_count(rows[:, None] ^ cols) <= radius)
            left = row_start + matches // len(cols)
            right = col_start + matches % len(cols)
            should_emit = (
                (left < right)
                & (overlaps[left] & overlaps[right] == 0)
                & (sides[left] & sides[right] == 0)
            )
            if should_emit.any():
                yield fingerprints[left[should_emit]], fingerprints[right[should_emit]]
