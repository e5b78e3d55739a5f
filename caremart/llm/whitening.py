"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

The vectors are packed once into materialized row blocks. In each pass of the eigenvalue iteration,
every task centres its blocks X and accumulates X^T(XQ), and Spark sums the tasks' thin matrices.
Input rows are never shuffled, and losing an executor only recomputes its share of one pass. All
element-wise arithmetic uses NumPy, because Spark interprets array functions one element at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.subspace import compute_leading_eigenpairs
from caremart.llm.workers import Batches, Columns, split_batches, map_batches
from caremart.shipping import ship_package
from caremart.storage import materialize

# Spark sizes batches by row count, so each block has to stay small.
BLOCK_VALUES = 2048

# An element-wise preprocessing function on arrays of doubles.
Scale = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class FixedPoint:
    """Fixed-point quantizer: multiply by ``steps``, round down and add ``origin``."""

    steps: int
    origin: int = 0

    def __call__(self, entries: np.ndarray) -> np.ndarray:
        return np.floor(entries * self.steps) + self.origin


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening transform.

    Attributes:
        count: Number of vectors used for fitting.
        sums: Per-dimension sums, exact up to 2**53 for integer values.
        total_variance: Trace of the population covariance (normalized by ``count``).
        variances: Eigenvalue of each component, in descending order.
        components: Unit eigenvectors as columns; the largest-magnitude entry of each is positive.
        residuals: Error of each eigenpair in the eigenvalue equation, for verifying convergence.
        scale: Element-wise preprocessing function; the statistics above are in scaled units.
    """

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    residuals: np.ndarray
    scale: Scale = np.asarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix that has already been scaled."""
        centred = vectors - self.sums / max(self.count, 1)
        return centred @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> np.ma.MaskedArray:
        """Return count**2 times each integer-valued row's squared distance from the mean.

        Results are exact, or masked if the result or an intermediate value overflows int64.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            multiples = self.count * vectors
            approximate = np.square(multiples - self.sums).sum(axis=1)
            offsets = self.count * vectors.astype(np.int64) - self.sums.astype(np.int64)
        # Integers overflow silently: the sign detects small overflows, the float estimate large ones.
        exact = np.square(offsets).sum(axis=1)
        max_magnitude = np.abs(multiples).max(
            axis=1, initial=np.abs(self.sums).max(initial=0)
        )
        fits_int64 = (
            (exact >= 0) & (approximate < 1.5 * 2.0**63) & (max_magnitude < 2.0**63)
        )
        return np.ma.array(exact, mask=~fits_int64)


class PackedVectors:
    """The valid vectors of a column, materialized as blocks for repeated passes.

    A vector is valid if all its entries are finite and it has the most common length among such
    vectors, with ties going to the greater length. Null and empty vectors are excluded.
    """

    def __init__(self, rows: DataFrame, vector_col: str, scale: Scale = np.asarray):
        vectors = rows.select(_cast_to_floating_point(rows, vector_col).alias("vector"))
        block_schema = "width int, count int, type string, entries binary"
        blocks = materialize(
            map_batches(vectors, partial(_pack_vectors, scale), block_schema)
        )
        width_counts = blocks.groupBy("width").agg(F.sum("count").alias("count"))
        most_common = width_counts.orderBy(F.desc("count"), F.desc("width")).first()
        self.dimension, self.count = most_common or (0, 0)
        self._blocks = blocks.where(F.col("width") == self.dimension).select(
            "entries", "type"
        )
        self.sums = self._add_up(lambda block: block.sum(axis=0), self.dimension)

    def variances(self) -> np.ndarray:
        """Compute the diagonal of the covariance matrix in one pass."""
        return self._centred_mean(
            lambda block: np.square(block).sum(axis=0), self.dimension
        )

    def covariance_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by a thin matrix in one pass."""
        product = self._centred_mean(
            lambda block: block.T @ (block @ matrix), matrix.size
        )
        return product.reshape(matrix.shape)

    def _centred_mean(
        self, block_fn: Callable[[np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        mean = self.sums / self.count
        return self._add_up(lambda block: block_fn(block - mean), size) / self.count

    def _add_up(
        self, block_fn: Callable[[np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum ``block_fn`` over all blocks, collecting only the ``size`` totals to the driver."""
        dimension = self.dimension

        def sum_partition(batches: Batches) -> Iterator[Columns]:
            total = np.zeros(size)
            for chunk in split_batches(batches, "entries"):
                blocks = map(np.frombuffer, *chunk.to_pydict().values())
                entries = np.concatenate(list(blocks), dtype=np.float64)
                total += block_fn(entries.reshape(-1, dimension)).ravel()
            yield {"cell": np.arange(size), "value": total}

        partial_sums = map_batches(
            self._blocks, sum_partition, "cell long, value double"
        )
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
        return totals.sort_by("cell")["value"].to_numpy()


def fit_whitening(
    rows: DataFrame,
    components: int = 8,
    vector_col: str = "embedding",
    spare: int = 32,
    tolerance: float = 1e-12,
    scale: Scale = np.asarray,
) -> Whitening:
    """Fit up to ``components`` principal components on all valid vectors (see ``PackedVectors``).

    The iteration oversamples by ``spare`` directions and converges when every residual is within
    ``tolerance`` relative to the largest eigenvalue. Directions with less variance than that cannot
    be scaled and are dropped, so empty or constant input yields no components. Duplicate rows are
    each counted. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    ``scale`` is applied to every entry, both when fitting and when transforming.
    """
    if components < 1 or spare < 1:
        raise ValueError(
            "whitening needs at least one component and one spare direction"
        )
    packed = PackedVectors(rows, vector_col, scale)
    total_variance = float(packed.variances().sum()) if packed.count else 0.0
    # Rounding error in the mean can give even identical vectors a nonzero variance.
    noise_floor = np.square(tolerance * packed.sums / max(packed.count, 1)).sum()
    if total_variance <= noise_floor:
        empty = np.empty(0)
        empty_components = np.empty((packed.dimension, 0))
        return Whitening(
            packed.count,
            packed.sums,
            total_variance,
            empty,
            empty_components,
            empty,
            scale,
        )
    eigenvalues, eigenvectors, residuals = compute_leading_eigenpairs(
        packed.covariance_times, packed.dimension, components, spare, tolerance
    )
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    is_significant = eigenvalues > max(tolerance * eigenvalues[0], noise_floor)
    eigenpairs = (
        eigenvalues[is_significant],
        (eigenvectors * signs)[:, is_significant],
        residuals[is_significant],
    )
    return Whitening(packed.count, packed.sums, total_variance, *eigenpairs, scale)


def whiten(
    rows: DataFrame, whitening: Whitening, vector_col: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` column, which holds each row's whitened coordinates.

    The result is null if the vector is null, contains a null or non-finite entry, or does not
    match the fitted dimension. All rows are preserved, and no shuffle is needed.
    """

    def project(vectors: np.ndarray) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(whitening.variances)
        return pa.ListArray.from_arrays(offsets, whitening.apply(vectors).ravel())

    projected = _apply_vector_udf(rows, vector_col, whitening, project, "array<double>")
    return rows.withColumn("whitened", projected)


def with_deviation(
    rows: DataFrame, whitening: Whitening, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``deviation``: n**2 times the squared distance from the mean of the n fitted vectors.

    The whitening must use a ``FixedPoint`` scale, which makes the result exact. The result is null
    on int64 overflow and for vectors that ``whiten`` maps to null.
    """
    if not isinstance(whitening.scale, FixedPoint):
        raise ValueError("exact deviations need a whitening in fixed point")

    def compute_deviations(vectors: np.ndarray) -> pa.Array:
        return pa.array(whitening.deviations(vectors))

    return rows.withColumn(
        "deviation",
        _apply_vector_udf(rows, vector_col, whitening, compute_deviations, "long"),
    )


def identity_error(rows: DataFrame, vector_col: str = "whitened") -> float:
    """Return the largest absolute entry of covariance minus identity, or 0 if no vector is valid."""
    packed = PackedVectors(rows, vector_col)
    if not packed.count:
        return 0.0
    identity = np.eye(packed.dimension)
    return float(np.abs(packed.covariance_times(identity) - identity).max())


class _ScaledBatch:
    """A batch of scaled vectors and their ``widths``, which are 0 for null or non-finite vectors."""

    def __init__(self, vectors: pa.Array, scale: Scale):
        self._lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        self._entries = scale(
            vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        )
        non_finite_indices = np.flatnonzero(~np.isfinite(self._entries))
        self.widths = self._lengths.copy()
        self.widths[
            np.cumsum(self._lengths).searchsorted(non_finite_indices, "right")
        ] = 0

    def matrix(self, row_mask: np.ndarray, width: int) -> np.ndarray:
        entries = self._entries[np.repeat(row_mask, self._lengths)]
        return entries.reshape(np.count_nonzero(row_mask), width)


def _cast_to_floating_point(rows: DataFrame, vector_col: str) -> Column:
    """Cast vectors to doubles, but leave float vectors as is to halve the data sent to Python."""
    ((_, dtype),) = rows.select(vector_col).dtypes
    return F.col(vector_col).cast(dtype if dtype == "array<float>" else "array<double>")


def _apply_vector_udf(
    rows: DataFrame,
    vector_col: str,
    whitening: Whitening,
    matrix_fn: Callable[[np.ndarray], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``matrix_fn`` to each batch's matrix of valid vectors; invalid vectors map to null."""
    ship_package(rows.sparkSession)
    dimension = len(whitening.sums)

    def transform_batch(vectors: pa.Array) -> pa.Array:
        scaled = _ScaledBatch(vectors, whitening.scale)
        is_valid = scaled.widths == (dimension or -1)
        result_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return matrix_fn(scaled.matrix(is_valid, dimension)).take(result_indices)

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    return F.arrow_udf(transform_batch, result_type).asNondeterministic()(
        _cast_to_floating_point(rows, vector_col)
    )


def _pack_vectors(scale: Scale, batches: Batches) -> Iterator[Columns]:
    """Pack vectors into blocks, using float32 when lossless because every pass rereads them."""
    for batch in batches:
        scaled = _ScaledBatch(batch["vector"], scale)
        for width in np.unique(scaled.widths[scaled.widths > 0]).tolist():
            matrix = scaled.matrix(scaled.widths == width, width)
            with np.errstate(over="ignore"):
                if np.array_equal(downcast := matrix.astype(np.float32), matrix):
                    matrix = downcast
            rows_per_block = max(1, BLOCK_VALUES // width)
            blocks = [
                matrix[start : start + rows_per_block]
                for start in range(0, len(matrix), rows_per_block)
            ]
            yield {
                "width": [width] * len(blocks),
                "count": [len(block) for block in blocks],
                "type": [matrix.dtype.str] * len(blocks),
                "entries": [block.tobytes() for block in blocks],
            }
