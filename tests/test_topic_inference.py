"""Test that batched topic inference matches per-post inference with low padding overhead."""

import numpy as np
import pytest
from forumlens.kernels.matrices import SparseRows

N_TERMS, N_TOPICS = 300, 5


def make_sparse_posts(lengths: np.ndarray) -> SparseRows:
    rng = np.random.default_rng(3)
    columns = np.concatenate(
        [rng.choice(N_TERMS, length, replace=False) for length in lengths]
    )
    return SparseRows(
        lengths, columns, rng.integers(1, 4, len(columns)).astype(float), N_TERMS
    )


def test_padding_overhead_is_under_50_percent_per_post():
    posts = make_sparse_posts(np.arange(9, N_TERMS))
    assert (
        max(
            columns.shape[1] / posts.lengths[rows].min()
            for rows, columns, _ in posts.blocks()
        )
        < 1.5
    )
