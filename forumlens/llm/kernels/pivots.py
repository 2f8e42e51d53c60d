"""Voronoi partitioning of the unit sphere, and exact pairwise comparison of the vectors within a tile."""

from __future__ import annotations

import statistics
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forumlens.llm.kernels.batches import sizes_to_offsets
from forumlens.llm.kernels.forest import UnionFind

# Schema of a vector's assignment to one cell.
CELL_ASSIGNMENT_SCHEMA = (
    "pivot long, guest boolean, core boolean, home long, visits array<int>"
)
_NO_HOME_CELL = -1
# Maximum number of sampled vectors used to estimate the replication factor.
PROBE_ROWS = 512
# Cell sizes are skewed, so assume a vector's cell is larger than the mean by this factor.
_SKEW_FACTOR = 1.5
# Slack on every bound, so rounding errors can add comparisons but never skip one.
_TOLERANCE = 1e-6
# Number of rows compared against the rest of a tile in one batch.
_STRIP_ROWS = 256


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pad_or_truncate(points: list[np.ndarray], width: int) -> np.ndarray:
    return np.array([np.pad(point, (0, width))[:width] for point in points])


def choose_pivots(
    sample: list[np.ndarray], n_pivots: int, radius: float
) -> list[np.ndarray]:
    """Select up to ``n_pivots`` well-separated cluster centroids from sampled unit vectors, largest cluster first."""
    if not sample:
        return []
    points = _pad_or_truncate(sample, statistics.mode(map(len, sample))).astype(
        np.float32
    )
    adjacency = (points @ points.T >= 1 - radius**2 / 2) | np.eye(
        len(points), dtype=bool
    )
    pivots = np.empty((0, points.shape[1]))
    for member_mask in adjacency[np.argsort(-adjacency.sum(axis=1), kind="stable")]:
        centroid = points[member_mask].mean(axis=0)
        if (np.linalg.norm(pivots - centroid, axis=1) > 2 * radius).all():
            pivots = np.vstack([pivots, centroid])
        if len(pivots) == n_pivots:
            break
    return list(pivots)


class Pivots:
    """Points that define Voronoi cells. Results are exact for any points; representative ones balance the cells."""

    def __init__(self, points: list[np.ndarray], width: int, radius: float):
        self._points = _pad_or_truncate(points, width)
        self._radius = radius
        self._squares = (self._points**2).sum(axis=1)
        sq_dists = (
            self._squares[:, None] + self._squares - 2 * self._points @ self._points.T
        )
        self._gaps = np.sqrt(np.maximum(sq_dists, 0))
        self._stands_apart = (sq_dists <= (2 * radius) ** 2 + _TOLERANCE).sum(
            axis=1
        ) == 1

    def place(
        self, vectors: np.ndarray, n_cells: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
        """Assign unit vectors to cells, returning a row index and ``CELL_ASSIGNMENT_SCHEMA`` fields per assignment.

        A row is a host in its home cell, that of the nearest of its first ``n_cells`` pivots. Neighbours in different
        cells lie on opposite sides of the hyperplane bisecting the two pivots, so by the triangle inequality their
        distances to it sum to at most the radius. At least one is therefore within half the radius, and such rows are
        replicated to the other cell as guests. If both are replicated, the pair is compared twice; the guest's
        ``home`` and the host's ``visits`` (the lower-numbered cells it is replicated to) identify the duplicate.

        Rows within half the radius of an isolated pivot form its core. By the same inequality, they are all linked to
        each other and to no other core. They are therefore never hosts, and are guests in every cell within the
        full radius.
        """
        cells = np.arange(min(n_cells.max(), len(self._points)))
        sq_dists = 1 + self._squares[cells] - 2 * vectors @ self._points[cells].T
        sq_dists[cells >= n_cells[:, None]] = np.inf
        home = sq_dists.argmin(axis=1)[:, None]
        home_sq_dist = sq_dists.min(axis=1, keepdims=True)
        is_core = self._stands_apart[home] & (
            home_sq_dist <= (self._radius / 2) ** 2 - _TOLERANCE
        )
        margin = np.where(is_core, self._radius, self._radius / 2)
        rows, cell_ids = np.nonzero(
            sq_dists - home_sq_dist <= 2 * margin * self._gaps[home, cells] + _TOLERANCE
        )

        home, is_core = home[rows, 0], is_core[rows, 0]
        is_host = ~is_core & (cell_ids == home)
        is_lower_cell = ~is_core & (cell_ids < home)
        n_visits = (
            is_host * np.bincount(rows[is_lower_cell], minlength=len(vectors))[rows]
        )
        return rows, {
            "pivot": cell_ids,
            "guest": ~is_host,
            "core": is_core & (cell_ids == home),
            "home": np.where(is_core, _NO_HOME_CELL, home),
            "visits": pa.ListArray.from_arrays(
                sizes_to_offsets(n_visits).astype(np.int32),
                cell_ids[is_lower_cell].astype(np.int32),
            ),
        }


class PivotPartitioning(NamedTuple):
    """Pivots, with the mean number of host and guest assignments per vector for each pivot count in ``counts``."""

    points: list[np.ndarray]
    counts: np.ndarray
    hosts: np.ndarray
    guests: np.ndarray

    @classmethod
    def measured(
        cls, sample: list[np.ndarray], n_pivots: int, radius: float
    ) -> PivotPartitioning:
        """Choose pivots from sampled unit vectors, estimating replication on held-out ones to avoid optimistic bias."""
        n_probes = min(PROBE_ROWS, len(sample) // 3)
        points = choose_pivots(sample[n_probes:], n_pivots, radius)
        width = len(points[0])
        pivots = Pivots(points, width, radius)
        probes = _pad_or_truncate(sample[:n_probes] or sample, width)
        counts = np.unique(
            np.minimum(2 ** np.arange(len(points).bit_length() + 1), len(points))
        )
        guest_masks = [
            pivots.place(probes, np.full(len(probes), count))[1]["guest"]
            for count in counts
        ]
        hosts, guests = np.array(
            [np.bincount(mask, minlength=2) for mask in guest_masks]
        ).T / len(probes)
        return cls(points, counts, hosts, guests)

    def cell_counts(
        self, sizes: np.ndarray, cell_rows: int, block_rows: int
    ) -> np.ndarray:
        """Return the lowest-cost pivot count for each group size, capped at ``ceil(size / cell_rows)``.

        The cost is the number of rows shuffled to tile the cells, plus one for each row-to-block comparison.
        A single pivot is equivalent to plain tiling, so more are used only when they cost less. In high dimensions
        most vectors are near many cell boundaries, which favours fewer pivots.
        """
        n_cells = np.maximum(self.counts / _SKEW_FACTOR, 1)
        hosts, guests = (
            sizes[:, None] * per_vector / n_cells
            for per_vector in (self.hosts, self.guests)
        )
        costs = n_cells * (
            count_shuffled_rows(hosts, guests, block_rows)
            + hosts * (hosts / 2 + guests) / block_rows
        )
        costs[self.counts > np.ceil(sizes / cell_rows)[:, None]] = np.inf
        return self.counts[costs.argmin(axis=1)]


def count_shuffled_rows(
    n_hosts: np.ndarray, n_guests: np.ndarray, block_rows: int
) -> np.ndarray:
    """Count the rows shuffled into tiles for cells with the given host and guest counts."""
    host_blocks = np.ceil(n_hosts / block_rows)
    guest_blocks = np.ceil(n_guests / block_rows)
    multi_tile_rows = n_hosts * (host_blocks + guest_blocks) + n_guests * host_blocks
    return np.where(
        n_hosts + n_guests > block_rows, multi_tile_rows, n_hosts + n_guests
    )


def _build_visit_mask(visits: pa.ListArray, home_cells: np.ndarray) -> np.ndarray:
    """Build a (row, cell) mask from ``visits``. The last column represents ``_NO_HOME_CELL`` and is always false."""
    cells = visits.flatten().to_numpy()
    visit_mask = np.zeros((len(visits), cells.max(initial=home_cells.max()) + 2), bool)
    visit_mask[visits.value_parent_indices().to_numpy(), cells] = True
    return visit_mask


def link_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's count of matching rows and the smallest node of its connected component in the tile.

    A pair of vectors replicated to each other's cells is linked only in the lower-numbered cell.
    """
    # Sort so that tiles sharing a cluster usually pick the same root, rather than many roots that all link to one node.
    tile = tile.sort_by("node")
    vectors = normalize_rows(tile["vector"].combine_chunks())
    nodes = tile["node"].to_numpy()
    copies, side, is_guest, home_cells = (
        tile[name].to_numpy() for name in ("copies", "side", "guest", "home")
    )
    visit_mask = _build_visit_mask(tile["visits"].combine_chunks(), home_cells)
    host_rows = np.flatnonzero(~is_guest & (side < 2))
    other_rows = np.flatnonzero(is_guest | (side == 2))
    n_links = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for start in range(0, len(host_rows), _STRIP_ROWS):
        batch_rows = host_rows[start : start + _STRIP_ROWS]
        candidate_rows = (
            other_rows if side[0] else np.concatenate([host_rows[start:], other_rows])
        )
        is_match = vectors[batch_rows] @ vectors[candidate_rows].T >= min_cosine
        left, right = np.nonzero(is_match if side[0] else np.triu(is_match, 1))
        keep_mask = ~visit_mask[batch_rows[left], home_cells[candidate_rows[right]]]
        left = batch_rows[left[keep_mask]]
        right = candidate_rows[right[keep_mask]]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.link(left, right)
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "n_links": n_links[has_links],
            "reaches": nodes[union_find.roots[has_links]],
        }
    )
