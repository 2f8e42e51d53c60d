"""Sparse and dense matrices with one row per post in a batch, and the two matrix products that the models need."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are multiplied in blocks of about this many entries, to bound memory use and improve CPU cache locality.
_BLOCK_ENTRIES = 32_768
_MIN_BLOCK_WIDTH = 16


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(
        len(lists), width
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


class SparseRows:
    """A CSR-style sparse matrix: each row has ``lengths[row]`` contiguous entries in ``columns`` and ``values``."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ):
        self.lengths = lengths
        self.columns = columns
        self.values = values
        self.width = width

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield zero-padded ``(rows, columns, values)`` blocks of non-empty rows, bucketed by length.

        A row's padding depends only on its own length, so its results do not depend on the batch it is in.
        """
        offsets = np.cumsum(self.lengths) - self.lengths
        powers = 2 ** np.ceil(
            np.log2(np.maximum(self.lengths, _MIN_BLOCK_WIDTH))
        ).astype(np.int64)
        # Padding costs as much to multiply as real entries, so add a bucket halfway between powers of two.
        widths = np.where(self.lengths <= powers * 3 // 4, powers * 3 // 4, powers)
        for width in np.unique(widths):
            bucket_rows = np.flatnonzero((widths == width) & (self.lengths > 0))
            rows_per_block = max(1, _BLOCK_ENTRIES // width)
            for start in range(0, len(bucket_rows), rows_per_block):
                rows = bucket_rows[start : start + rows_per_block]
                mask = np.arange(width) < self.lengths[rows, None]
                entry_indices = offsets[rows, None] + np.arange(width) * mask
                yield rows, self.columns[entry_indices], self.values[
                    entry_indices
                ] * mask

    def times(self, matrix: np.ndarray) -> np.ndarray:
        product = np.zeros((len(self.lengths), matrix.shape[1]))
        for rows, columns, values in self.blocks():
            product[rows] = (values[:, None, :] @ matrix[columns])[:, 0]
        return product

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        entry_products = (
            self.values * np.repeat(column, self.lengths) for column in matrix.T
        )
        return np.column_stack(
            [
                np.bincount(self.columns, weights, self.width)
                for weights in entry_products
            ]
        )


class DenseRows:
    """A dense matrix with the same product methods as ``SparseRows``."""

    def __init__(self, values: np.ndarray):
        self.values = values

    def times(self, matrix: np.ndarray) -> np.ndarray:
        # Multiply row by row, so that identical rows give bitwise-identical results.
        return (self.values[:, None, :] @ matrix)[:, 0]

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        return self.values.T @ matrix


def count_terms(token_lists: pa.Array, terms: pa.Array) -> pa.StructArray:
    """Convert each token list to a sparse vector of sorted ``indices`` into ``terms``, with counts as ``values``."""
    term_indices = _lookup_term_indices(pc.list_flatten(token_lists), terms)
    rows = np.repeat(
        np.arange(len(token_lists)),
        np.asarray(pc.list_value_length(token_lists).fill_null(0)),
    )
    flat_indices, counts = np.unique(
        (rows * len(terms) + term_indices)[term_indices >= 0], return_counts=True
    )
    rows, term_indices = np.divmod(flat_indices, len(terms))
    offsets = np.searchsorted(rows, np.arange(len(token_lists) + 1)).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (term_indices, counts)
    ]
    return pa.StructArray.from_arrays(lists, ["indices", "values"])


def _lookup_term_indices(tokens: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return each token's index in the distinct ``terms``, or -1 if it is out of vocabulary.

    The hash table is built from the batch rather than the vocabulary.
    """
    encoded = pc.dictionary_encode(tokens, null_encoding="encode")
    codes = np.asarray(pc.index_in(terms, encoded.dictionary).fill_null(-1))
    used_indices = np.flatnonzero(codes >= 0)
    code_to_term_index = np.full(len(encoded.dictionary), -1, dtype=np.int64)
    code_to_term_index[codes[used_indices]] = used_indices
    return code_to_term_index[np.asarray(encoded.indices)]


def drop_unused_terms(
    count_vectors: pa.StructArray, n_terms: int
) -> tuple[SparseRows, np.ndarray]:
    """Return the count matrix restricted to the terms that occur, and their indices in the full vocabulary."""
    counts = as_rows(count_vectors, n_terms)
    is_used = np.bincount(counts.columns, minlength=n_terms) > 0
    columns = (np.cumsum(is_used) - 1)[counts.columns]
    term_indices = np.flatnonzero(is_used)
    return (
        SparseRows(
            counts.lengths, columns, counts.values.astype(float), len(term_indices)
        ),
        term_indices,
    )


def as_rows(vectors: pa.Array, width: int) -> SparseRows | DenseRows:
    """Convert a column of ``(indices, values)`` structs to ``SparseRows``, or one of plain arrays to ``DenseRows``."""
    if not pa.types.is_struct(vectors.type):
        return DenseRows(to_matrix(vectors, width))
    indices = vectors.field("indices")
    values = vectors.field("values")
    lengths = np.asarray(pc.list_value_length(indices))
    return SparseRows(
        lengths,
        np.asarray(indices.flatten(), dtype=np.int64),
        np.asarray(values.flatten()),
        width,
    )
