"""Task-local connected components, used to reduce a task's edges to at most one per node."""

from __future__ import annotations

import numpy as np


class UnionFind:
    """Union-find over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each node to the smallest node in its connected component, excluding self-loops."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.link(indices[: len(left)], indices[len(left) :])
    parents = nodes[union_find.roots]
    return nodes[parents != nodes], parents[parents != nodes]
