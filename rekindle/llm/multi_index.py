"""An inverted multi-index (Babenko and Lempitsky, 2012) with one codebook for each half of a vector.

A vector's *cell* is its pair of nearest centroids, so ``k`` centroids per half give ``k * k`` cells. The squared
distance from a query to a cell's centre is the sum of two table lookups, and a heap yields cells in that order.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 15


@dataclass(frozen=True)
class MultiIndex:
    """The k-means codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "MultiIndex":
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def half_distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of each vector to the centroids in its codebook."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return squared_distances(first_half, self.first), squared_distances(
            second_half, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_distances, second_distances = self.half_distances(vectors)
        return first_distances.argmin(axis=1) * len(
            self.second
        ) + second_distances.argmin(axis=1)

    def probes(
        self, queries: np.ndarray, cell_sizes: Sequence[int], min_candidates: int
    ) -> Iterator[list[int]]:
        """Yield each query's nearest non-empty cells, stopping once they contain ``min_candidates`` entries."""
        for first_distances, second_distances in zip(*self.half_distances(queries)):
            cells, n_candidates = [], 0
            for cell in iter_nearest_cells(first_distances, second_distances):
                if cell_sizes[cell]:
                    cells.append(cell)
                    n_candidates += cell_sizes[cell]
                    if n_candidates >= min_candidates:
                        break
            yield cells

    def entries_ahead(self, query: np.ndarray, cell_sizes: np.ndarray) -> np.ndarray:
        """Return the number of entries that precede each cell in the probe order for ``query``."""
        order = np.argsort(np.add.outer(*self.half_distances(query[None])).ravel())
        probe_depths = np.empty(self.n_cells, np.int64)
        probe_depths[order] = np.cumsum(cell_sizes[order]) - cell_sizes[order]
        return probe_depths


def iter_nearest_cells(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Lazily yield all cells in ascending order of the sum of the two halves' distances."""
    rows = np.argsort(first_distances).tolist()
    columns = np.argsort(second_distances).tolist()
    row_distances = first_distances[rows].tolist()
    column_distances = second_distances[columns].tolist()
    heap = [(row_distances[0] + column_distances[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                heap,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows. Fast, but rounding error scales with their squared norms."""
    return squared_norms(x)[:, None] - 2 * x @ y.T + squared_norms(y)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    distinct = np.unique(points, axis=0) if points.shape[1] else points[:1]
    centroids = np.random.default_rng(0).permutation(distinct)[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
