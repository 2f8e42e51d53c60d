"""Test pivot partitioning and per-cell linking against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from forumlens.llm.kernels.pivots import (
    PivotPartitioning,
    Pivots,
    link_tile,
    count_shuffled_rows,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def count_links_via_cells(vectors, points, min_cosine):
    pivots = Pivots(list(points), vectors.shape[1], math.sqrt(2 - 2 * min_cosine))
    rows, roles = pivots.place(vectors, np.full(len(vectors), len(points)))
    members = pa.table(
        roles
        | {
            "node": rows,
            "vector": list(vectors[rows]),
            "copies": np.ones_like(rows),
            "side": np.zeros_like(rows),
        }
    )
    n_links = np.zeros(len(vectors), np.int64)
    for pivot in np.unique(roles["pivot"]):
        cell_links = link_tile(members.filter(roles["pivot"] == pivot), min_cosine)
        n_links[cell_links["node"].to_numpy()] += cell_links["n_links"].to_numpy()
        core_rows = rows[roles["core"] & (roles["pivot"] == pivot)]
        n_links[core_rows] += len(core_rows) - 1
    return n_links


@pytest.mark.parametrize("n_pivots", [1, 5, 60])
@pytest.mark.parametrize(
    ("width", "min_cosine"), [(2, 0.98), (3, 0.98), (4, 0.9), (8, 0.5), (3, -0.5)]
)
def test_every_link_is_found_exactly_once(width, min_cosine, n_pivots):
    vectors = normalize_vectors(
        np.random.default_rng(n_pivots).normal(size=(600, width))
    )
    expected = (vectors @ vectors.T >= min_cosine).sum(axis=1) - 1
    assert (
        count_links_via_cells(vectors, vectors[:n_pivots], min_cosine).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "points", [[(1, 1), (1, -1)], [(1, -1), (1, 1)], [(1, 1), (1, 1), (1, -1)]]
)
@pytest.mark.parametrize(
    "heights",
    [(0, 0), (0.05, -0.05), (0.09999, -0.09999), (0.19, -0.005), (0.005, -0.19)],
)
def test_neighbours_across_cell_boundary_are_linked_once(points, heights):
    vectors = np.array([(math.sqrt(1 - height**2), height) for height in heights])
    assert count_links_via_cells(
        vectors, normalize_vectors(np.array(points)), 0.98
    ).tolist() == [1, 1]


def test_uniform_vectors_are_replicated_to_small_fraction_of_cells():
    points, vectors = np.split(
        normalize_vectors(np.random.default_rng(0).normal(size=(3_000, 64))), [2_000]
    )
    rows, _ = Pivots(list(points), 64, 0.2).place(
        vectors, np.full(len(vectors), len(points))
    )
    assert len(rows) / len(vectors) < 0.02 * len(points)


@pytest.mark.parametrize(("width", "most"), [(64, 0.2), (384, 1), (768, 1)])
def test_pivot_partitioning_shuffles_no_more_rows_than_plain_tiling(width, most):
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(12_000, width)))
    n_vectors = 2_048 * 1_024
    partitioning = PivotPartitioning.measured(list(vectors[:3_000]), 2_048, radius=0.2)
    (n_cells,) = partitioning.cell_counts(
        np.array([n_vectors]), cell_rows=1_024, block_rows=4_096
    )
    _, roles = Pivots(partitioning.points, width, 0.2).place(
        vectors[3_000:], np.full(9_000, n_cells)
    )
    member_counts = (
        np.bincount(roles["pivot"], roles["guest"] == is_guest) * n_vectors / 9_000
        for is_guest in (False, True)
    )
    replication_factor = (
        count_shuffled_rows(*member_counts, block_rows=4_096).sum() / n_vectors
    )
    assert replication_factor <= most * n_vectors / 4_096
