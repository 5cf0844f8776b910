"""PCA whitening: project embeddings onto their top principal components with unit variance.

The covariance is computed in two passes (sums, then outer products of the centred vectors) to
avoid losing precision when the mean is large. Only the aggregates are collected to the driver,
which computes the leading eigenpairs. The projection matrix has at most MAX_DIMENSIONS rows and
is broadcast to the executors.

Null vectors and vectors with null or non-finite elements are excluded. Shorter vectors are
zero-padded to the maximum length. Duplicate rows are counted each time they occur; fit on
`distinct` vectors to count them once. Zero-variance directions cannot be whitened and are dropped,
so an empty table, or one with a single distinct vector, yields no components. Components with
equal variance get a deterministic orthonormal basis. Only the vector column is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column
from dockhand.llm.batches import map_slices, iter_slices
from dockhand.llm.eigen import leading_eigenpairs
from dockhand.workers import ship_library

# Longer vectors are rejected. At this limit, the covariance matrix uses 128 MB.
MAX_DIMENSIONS = 4096
# Variance below this fraction of the total is treated as rounding error.
_MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `count` vectors. The columns of `axes` are unit eigenvectors.

    `sums` holds the per-dimension sums, which are exact for integers unless they overflow.
    """

    count: int
    sums: list[int | float]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, rows: DataFrame, vector_col: ColumnOrName, max_components: int
    ) -> Whitening:
        """Fit up to `max_components` principal components. Scans the input twice."""
        vectors_df = _select_valid_vectors(rows, vector_col)
        count, sums = _count_and_sums(vectors_df)
        covariance = _scatter_matrix(vectors_df, _mean(sums, count)) / max(count, 1)
        if not np.isfinite(covariance).all():
            raise OverflowError("The vectors' entries are too large to be squared")
        variances, axes = leading_eigenpairs(covariance, max_components)
        total_variance = float(covariance.trace())
        has_variance = variances > _MIN_VARIANCE_RATIO * total_variance
        return cls(
            count, sums, axes[:, has_variance], variances[has_variance], total_variance
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vector_col: ColumnOrName) -> Column:
        """Return the whitened vector, with one element per component, or null for invalid input.

        Elements beyond the fitted dimensions are ignored by the projection.
        """
        model_params = _mean(self.sums, self.count), self.axes / np.sqrt(self.variances)
        broadcast_params = SparkSession.active().sparkContext.broadcast(model_params)

        def project(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            whitened = (_to_matrix(vectors, len(mean)) - mean) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        return map_slices(
            project,
            F.when(is_valid_vector(vector_col), column(vector_col)),
            "array<double>",
        )

    def identity_error(self, rows: DataFrame, vector_col: ColumnOrName) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        The error is measured on `rows` rather than derived from the model, so `rows` must be the
        data the model was fitted on.
        """
        whitened_df = _select_valid_vectors(rows, vector_col).select(
            self.transform("vector").alias("vector")
        )
        scatter = _scatter_matrix(whitened_df, np.zeros(len(self.variances)))
        difference = scatter / max(self.count, 1) - np.eye(len(scatter))
        return float(np.abs(difference).max(initial=0))


def is_valid_vector(vector_col: ColumnOrName) -> Column:
    """Return whether the vector is non-null and contains only finite numbers."""
    is_finite = F.forall(
        column(vector_col), lambda x: F.abs(x.cast("double")) < float("inf")
    )
    return F.coalesce(is_finite, F.lit(False))


def _select_valid_vectors(rows: DataFrame, vector_col: ColumnOrName) -> DataFrame:
    return rows.select(column(vector_col).alias("vector")).where(
        is_valid_vector("vector")
    )


def _mean(sums: list[int | float], count: int) -> np.ndarray:
    return np.array([total / count for total in sums], float)


def _count_and_sums(vectors_df: DataFrame) -> tuple[int, list[int | float]]:
    """Return the row count and per-dimension sums.

    Prepending a 1 to each vector lets a single aggregation compute both.
    """
    elements = F.array_prepend(F.slice("vector", 1, MAX_DIMENSIONS + 1), 1)
    totals = (
        vectors_df.select(F.posexplode(elements).alias("place", "entry"))
        .groupBy("place")
        .agg(F.try_sum("entry"), F.sum(F.col("entry").cast("double")))
        .collect()
    )
    sums = [
        double_sum if exact_sum is None else exact_sum
        for _, exact_sum, double_sum in sorted(totals)
    ]
    count, *sums = sums or [0]
    if len(sums) > MAX_DIMENSIONS:
        raise ValueError(f"A vector has more than {MAX_DIMENSIONS} dimensions")
    return int(count), sums


def _scatter_matrix(vectors_df: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Return the sum of the outer products of the centred vectors.

    Each task computes a partial matrix for its partition, and Spark sums their upper triangles.
    """
    num_dims = len(centre)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_scatter = np.zeros((num_dims, num_dims))
        for batch in batches:
            for batch_slice in iter_slices(batch["vector"]):
                centred = _to_matrix(batch_slice, num_dims) - centre
                partial_scatter += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(partial_scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "total": partial_scatter.ravel()[flat_indices]}
        )

    ship_library(vectors_df.sparkSession.sparkContext)
    partial_sums_df = vectors_df.mapInArrow(
        compute_partial_scatter, "cell bigint, total double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    upper = np.zeros((num_dims, num_dims))
    upper.ravel()[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return upper + np.triu(upper, 1).T


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to `width`. Null vectors become zero rows."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
