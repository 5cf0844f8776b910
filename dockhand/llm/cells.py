"""Inverted file (IVF) partitioning: cluster vectors into cells so queries only probe nearby ones.

A query probes every cell whose centroid similarity is within a margin of the nearest centroid's.
The right margin depends on the data, so it is calibrated: sample queries are compared against all
rows, and the margin is set just wide enough to cover the cells of their exact nearest neighbours.
Clustered data then needs few probes, while unstructured data uses more and keeps the same recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockhand.llm.batches import map_slices

# Number of sampled calibration queries, and nearest neighbours per query.
TRIALS, _TRIAL_NEIGHBOURS = 512, 10
_ITERATIONS = 10
# Maximum number of rows in a cosine similarity matrix.
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Cells:
    """IVF cells, defined by unit-norm `centroids` and a cosine similarity `margin` for probing.

    Vectors whose dimension differs from that of the centroids are assigned to cell 0.
    """

    centroids: np.ndarray
    margin: float = 0.0

    @classmethod
    def fit(cls, sample: np.ndarray, num_cells: int) -> Cells:
        """Fit centroids with spherical k-means. `sample` must be unit vectors in random order."""
        _, first_indices = np.unique(sample, axis=0, return_index=True)
        centroids = sample[np.sort(first_indices)[:num_cells]]
        for _ in range(_ITERATIONS):
            sums = np.zeros_like(centroids)
            for batch in _iter_batches(sample):
                np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            np.divide(sums, norms, out=centroids, where=norms > 0)
        return cls(centroids)

    def home(self) -> Column:
        """Return the cell assigned to each row's `vector`."""
        return replace(self, margin=0.0).visited(np.ones(len(self.centroids)), 1)[0]

    def visited(self, cell_sizes: np.ndarray, min_rows: int) -> Column:
        """Return the cells within the margin, nearest first, adding more to cover `min_rows`."""
        if len(self.centroids) < 2:
            return F.array(F.lit(0))
        broadcast_cells = SparkSession.active().sparkContext.broadcast(self)

        def select_cells(vectors: pa.Array) -> pa.Array:
            cells = broadcast_cells.value
            probes = [[0]] * len(vectors)
            valid_rows = np.flatnonzero(
                vectors.value_lengths().to_numpy() == cells.centroids.shape[1]
            )
            for rows in _iter_batches(valid_rows):
                gaps = cells._gaps(directions(to_scaled_matrix(vectors.take(rows))))
                for row, row_gaps, order in zip(
                    rows, gaps, np.argsort(gaps, kind="stable")
                ):
                    min_cells = (
                        np.searchsorted(np.cumsum(cell_sizes[order]), min_rows) + 1
                    )
                    probes[row] = order[
                        : max(min_cells, (row_gaps <= cells.margin).sum())
                    ].tolist()
            return pa.array(probes, pa.list_(pa.int32()))

        return map_slices(select_cells, F.col("vector"), "array<int>")

    def reaching(
        self, recall: float, sample_queries: np.ndarray, assigned_df: DataFrame
    ) -> Cells:
        """Return a copy whose margin achieves `recall` for the sample queries on `assigned_df`."""
        broadcast_queries = assigned_df.sparkSession.sparkContext.broadcast(
            sample_queries
        )
        # Fetch one extra neighbour because each query also matches itself.
        k = _TRIAL_NEIGHBOURS + 1
        column_names = ["trial", "score", "cell"]

        def find_partition_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = broadcast_queries.value
            scores, cells = (
                np.zeros((len(queries), 0), dtype) for dtype in (np.float32, np.int32)
            )
            for chunk in (chunk for batch in batches for chunk in _iter_batches(batch)):
                scores = np.hstack(
                    [scores, queries @ directions(to_scaled_matrix(chunk["vector"])).T]
                )
                cells = np.hstack(
                    [cells, np.tile(chunk["cell"].to_numpy(), (len(queries), 1))]
                )
                top_k = np.argpartition(-scores, min(k, scores.shape[1]) - 1)[:, :k]
                scores, cells = (
                    np.take_along_axis(array, top_k, 1) for array in (scores, cells)
                )
            query_ids = np.repeat(np.arange(len(queries)), scores.shape[1])
            yield pa.record_batch(
                [query_ids, scores.ravel(), cells.ravel()], column_names
            )

        valid_df = assigned_df.where(
            F.size("vector") == sample_queries.shape[1]
        ).select("vector", "cell")
        candidates_df = valid_df.mapInArrow(
            find_partition_top_k, "trial bigint, score float, cell int"
        )
        rank = F.row_number().over(
            Window.partitionBy("trial").orderBy(F.desc("score"), "cell")
        )
        neighbours = (
            candidates_df.withColumn("rank", rank)
            .where(f"rank <= {k} AND rank > 1")
            .toArrow()
        )
        required_margins = self._gaps(sample_queries)[
            neighbours["trial"].to_numpy(), neighbours["cell"].to_numpy()
        ]
        return replace(
            self, margin=float(np.quantile(required_margins, recall, method="higher"))
        )

    def _gaps(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.centroids.T
        return similarities.max(axis=1, keepdims=True) - similarities


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each exactly by a power of 2 so squares stay finite."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def directions(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _iter_batches(rows):
    return (
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )
