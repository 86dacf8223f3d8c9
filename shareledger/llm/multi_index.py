"""Inverted multi-index (Babenko and Lempitsky, 2012) for maximum inner product search.

Each half of a vector is quantised with its own codebook, so k centroids per half give k**2 cells.
The distance from a query to a centroid is their negated inner product, and the distance to a cell
is the sum over the two halves.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_CHUNK_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two subvectors. Cell `i * k + j` pairs `first[i]` with `second[j]`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *(
                _kmeans(half, min(num_centroids, len(sample)))
                for half in _split_subvectors(sample)
            )
        )

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = _split_subvectors(vectors)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, computing cell distances lazily.

        Uses the multi-sequence algorithm. With both codebooks sorted by distance, no pair is nearer
        than the one above it or to its left, so the heap only needs each active row's next pair.
        """
        first, second = _split_subvectors(query)
        row_distances, rows = _sort_distances(-(self.first @ first))
        column_distances, columns = _sort_distances(-(self.second @ second))
        width = len(columns)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heap[0]
            yield rows[row] * width + columns[column]
            if column + 1 < width:
                distance = row_distances[row] + column_distances[column + 1]
                heapq.heapreplace(heap, (distance, row, column + 1))
            else:
                heapq.heappop(heap)
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )

    def nearest_cells(
        self, query: np.ndarray, cell_sizes: list[int], scan_budget: int
    ) -> list[int]:
        """Return the nearest non-empty cells that cover `scan_budget` entries, or all if fewer."""
        cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                cells.append(cell)
                scan_budget -= cell_sizes[cell]
                if scan_budget <= 0:
                    break
        return cells


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _sort_distances(distances: np.ndarray) -> tuple[list[float], list[int]]:
    order = np.argsort(distances, kind="stable")
    return distances[order].tolist(), order.tolist()


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=num_centroids)[:, None]
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        fallback_centroids = points[rng.choice(len(points), num_centroids)]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), fallback_centroids)
    return centroids
