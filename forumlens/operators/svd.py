"""Truncated, uncentred singular value decomposition (SVD) of a vector column.

Both solvers use the same distributed pass, which multiplies the Gram matrix ``X^T X`` by a block of vectors: each task
computes a partial product for its partition and Spark sums the results. Only model-sized matrices are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from forumlens.errors import ConfigurationError, MissingModelError, NotConvergedError
from forumlens.functions.arrays import vector_sum
from forumlens.kernels.matrices import as_rows, to_lists, to_matrix
from forumlens.sources.formats import safe_overwrite_writer
from forumlens.sources.manifest import read_manifest, write_manifest

_N_OVERSAMPLES = 14
_MAX_PASSES = 15
# The block of vectors is broadcast, so its size is capped at 128 MB.
_MAX_BLOCK_CELLS = 1 << 24
# Eigenvalues below this fraction of the largest are treated as numerical noise.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Projection:
    """A fitted SVD: orthonormal ``components``, one per column, ordered by descending ``singular_values``.

    Each component's largest-magnitude entry is positive. Components beyond the rank of the data are all zeros.
    """

    spark: SparkSession
    components: np.ndarray
    singular_values: np.ndarray

    @classmethod
    def by_iteration(
        cls,
        posts: DataFrame,
        vector_col: str,
        width: int,
        n_components: int,
        tolerance: float = 0.02,
        seed: int = 42,
    ) -> Projection:
        """Decompose high-dimensional vectors (arrays or ``(indices, values)`` structs) by block Krylov iteration.

        The algorithm (Musco and Musco 2015) scans ``posts`` several times, so it should be materialized. Iteration
        stops once no singular value increases by more than the relative ``tolerance`` in a pass.
        """
        vectors_df = posts.select(col(vector_col).alias("vector"))
        return cls._within(
            posts.sparkSession,
            *_build_krylov_basis(vectors_df, width, n_components, tolerance, seed),
            n_components,
        )

    @classmethod
    def by_gram_matrix(
        cls, posts: DataFrame, vector_col: str, width: int, n_components: int
    ) -> Projection:
        """Compute the exact SVD from the full Gram matrix in one pass, for up to a few thousand dimensions."""
        _require_broadcastable(width, width)
        basis = np.eye(width)
        gram_product = multiply_gram_matrix(
            posts.select(col(vector_col).alias("vector")), basis
        )
        return cls._within(posts.sparkSession, basis, gram_product, n_components)

    @classmethod
    def _within(
        cls,
        spark: SparkSession,
        basis: np.ndarray,
        gram_product: np.ndarray,
        n_components: int,
    ) -> Projection:
        singular_values, coeffs = _top_components(basis, gram_product, n_components)
        components = basis @ coeffs
        signs = np.sign(
            components[np.abs(components).argmax(axis=0), np.arange(n_components)]
        )
        return cls(spark, components * signs, singular_values)

    @property
    def n_components(self) -> int:
        return len(self.singular_values)

    def project(self, vector_col: str) -> Column:
        """Project a vector column onto the components."""
        components_bc = self.spark.sparkContext.broadcast(self.components)

        def dot_products(vectors: pa.Array) -> pa.Array:
            return to_lists(
                as_rows(vectors, len(components_bc.value)).times(components_bc.value)
            )

        return arrow_udf(dot_products, "array<double>")(vector_col)

    def save(self, path: str) -> None:
        """Write one row per ``component``, with its ``singular_value`` and its ``loadings``."""
        columns = {
            "component": np.arange(self.n_components, dtype=np.int32),
            "singular_value": self.singular_values,
            "loadings": to_lists(self.components.T),
        }
        safe_overwrite_writer(
            self.spark.createDataFrame(pa.table(columns)), path
        ).parquet(path)
        write_manifest(self.spark, path, width=len(self.components))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Projection:
        width = read_manifest(spark, path, MissingModelError)["width"]
        table = spark.read.parquet(path).toArrow().sort_by("component")
        components = np.ascontiguousarray(to_matrix(table["loadings"], width).T)
        return cls(spark, components, table["singular_value"].to_numpy())


def multiply_gram_matrix(vectors_df: DataFrame, block: np.ndarray) -> np.ndarray:
    """Multiply ``X^T X`` by ``block`` in one pass, reading the rows of ``X`` from the ``vector`` column."""
    width, block_size = block.shape
    block_bc = vectors_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(block)
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, block_size))
        for batch in batches:
            rows = as_rows(batch["vector"], width)
            total += rows.transposed_times(rows.times(block_bc.value))
        nonzero_indices = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"place": nonzero_indices, "part": to_lists(total[nonzero_indices])}
        )

    partial_products = vectors_df.mapInArrow(
        multiply_partition, "place bigint, part array<double>"
    )
    summed = (
        partial_products.groupBy("place")
        .agg(vector_sum("part", block_size).alias("total"))
        .toArrow()
    )
    block_bc.destroy()
    product = np.zeros((width, block_size))
    product[summed["place"].to_numpy()] = to_matrix(summed["total"], block_size)
    return product


def _require_broadcastable(width: int, block_size: int) -> None:
    if width * block_size > _MAX_BLOCK_CELLS:
        raise ConfigurationError(
            f"{block_size:,} directions of {width:,} entries are too many to broadcast."
        )


def _build_krylov_basis(
    vectors_df: DataFrame, width: int, n_components: int, tolerance: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an orthonormal basis that approximately spans the top components, and ``X^T X`` times that basis."""
    block_size = min(width, n_components + _N_OVERSAMPLES)
    _require_broadcastable(width, block_size)
    block = _orthonormalize(
        np.random.default_rng(seed).standard_normal((width, block_size))
    )
    basis = np.empty((width, 0))
    gram_product = np.empty((width, 0))
    singular_values = np.zeros(2 * block_size)
    for _ in range(_MAX_PASSES):
        basis = np.hstack([basis, block])
        gram_product = np.hstack(
            [gram_product, multiply_gram_matrix(vectors_df, block)]
        )
        previous_values, (singular_values, coeffs) = singular_values, _top_components(
            basis, gram_product, 2 * block_size
        )
        if np.all(
            (singular_values - previous_values <= tolerance * singular_values)[
                :n_components
            ]
        ):
            return basis, gram_product
        # Keep only the top two blocks of Ritz vectors so that the basis does not grow with each pass.
        basis = basis @ coeffs[:, singular_values > 0]
        gram_product = gram_product @ coeffs[:, singular_values > 0]
        # The next block is X^T X times the top Ritz vectors, orthogonalized against the current basis.
        block = (gram_product / singular_values[singular_values > 0] ** 2)[
            :, :block_size
        ]
        # Orthogonalize twice to remove the rounding error left by the first projection.
        for _ in range(2):
            block = _orthonormalize(block - basis @ (basis.T @ block))
        if block.size == 0:
            return basis, gram_product
    raise NotConvergedError(
        f"The singular values have not settled after {_MAX_PASSES} passes."
    )


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the column space, dropping numerically negligible directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(vectors.T @ vectors)
    is_significant = eigenvalues > _NOISE_TOLERANCE * eigenvalues.max(initial=1)
    return vectors @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )


def _top_components(
    basis: np.ndarray, gram_product: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subspace's top singular values and their vectors' coefficients in ``basis``, padded with zeros."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
    top_indices = np.flatnonzero(eigenvalues > _NOISE_TOLERANCE * eigenvalues.max())[
        ::-1
    ][:n_components]
    padding = (0, n_components - len(top_indices))
    return np.pad(np.sqrt(eigenvalues[top_indices]), padding), np.pad(
        eigenvectors[:, top_indices], ((0, 0), padding)
    )
