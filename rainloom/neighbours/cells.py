"""Partition feature space into Voronoi cells to prune the candidates that each query is compared with."""

import math
from dataclasses import dataclass

import numpy as np

from rainloom.functions.values import TOLERANCE

SAMPLES_PER_CELL = 32

_REFINEMENT_ITERATIONS = 4
_BATCH_ROWS = 1024

# Conservative bound on the rounding error of a distance computed by matrix product, relative to the squared norms.
PRODUCT_ERROR = 1e-10


def sample_size(n_rows: int) -> int:
    """Return how many of `n_rows` candidates to sample for `Cells.fit`."""
    return math.ceil(math.sqrt(n_rows) / 2) * SAMPLES_PER_CELL


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distance_bounds(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise squared distances between the rows of `a` and `b`."""
    squared_norm_sums = squared_norms(a)[:, None] + squared_norms(b)
    distances = squared_norm_sums - 2 * (a @ b.T)
    error = PRODUCT_ERROR * squared_norm_sums
    return distances - error, distances + error


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    half_squared_norms = squared_norms(pivots) / 2
    chunks = np.array_split(vectors, math.ceil(len(vectors) / _BATCH_ROWS))
    return np.concatenate(
        [(half_squared_norms - chunk @ pivots.T).argmin(axis=1) for chunk in chunks]
    )


@dataclass(frozen=True)
class Cells:
    """Voronoi cells, each containing the points nearest to its pivot. Pivots and anchors are relative to `origin`.

    anchors: the sampled candidates in each cell.
    home_only: whether a query probes only its assigned cell, instead of every cell that could contain a neighbour.
    """

    origin: np.ndarray
    pivots: np.ndarray
    anchors: list[np.ndarray]
    k: int
    home_only: bool = False

    @classmethod
    def fit(cls, sample: np.ndarray, k: int) -> "Cells":
        """Run a few k-means iterations on a shuffled sample, keeping only cells with at least `k` sampled rows."""
        origin = np.median(sample, axis=0)
        sample = sample - origin
        pivots = sample[: max(1, len(sample) // SAMPLES_PER_CELL)]
        for _ in range(_REFINEMENT_ITERATIONS):
            cell_ids = _find_nearest_pivots(sample, pivots)
            pivots = np.array(
                [sample[cell_ids == cell].mean(axis=0) for cell in np.unique(cell_ids)]
            )
        sizes = np.bincount(_find_nearest_pivots(sample, pivots), minlength=len(pivots))
        pivots = pivots[sizes >= min(k, sizes.max())]
        # Cells with consecutive ids share a task, so number them along the direction of greatest spread.
        pivots = pivots[
            np.argsort(pivots @ pivots[squared_norms(pivots).argmax()], kind="stable")
        ]
        cell_ids = _find_nearest_pivots(sample, pivots)
        return cls(
            origin, pivots, [sample[cell_ids == cell] for cell in range(len(pivots))], k
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        return _find_nearest_pivots(vectors - self.origin, self.pivots)

    def reach(self, queries: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return a search radius for each query that is guaranteed to contain `k` candidates."""
        radii = np.full(len(queries), np.inf)
        for cell in np.unique(cell_ids):
            if len(self.anchors[cell]) >= self.k:
                _, distances = _squared_distance_bounds(
                    queries[cell_ids == cell] - self.origin, self.anchors[cell]
                )
                radii[cell_ids == cell] = np.sqrt(
                    np.partition(distances, self.k - 1)[:, self.k - 1]
                )
        return radii + TOLERANCE

    def floors(self, queries: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to each cell's candidates, or NaN to skip the cell.

        A cell lies entirely beyond the hyperplane halfway between its pivot and that of the query's assigned cell.
        """
        lower, upper = _squared_distance_bounds(queries - self.origin, self.pivots)
        assigned_upper = upper[np.arange(len(queries)), cell_ids, None]
        unique_cells, inverse = np.unique(cell_ids, return_inverse=True)
        pivot_distances = np.sqrt(
            _squared_distance_bounds(self.pivots[unique_cells], self.pivots)[1]
        )[inverse]
        min_distances = np.maximum(lower - assigned_upper, 0) / np.maximum(
            2 * pivot_distances, TOLERANCE
        )
        if self.home_only:
            min_distances[np.arange(len(self.pivots)) != cell_ids[:, None]] = np.nan
        return min_distances

    def visits(
        self, queries: np.ndarray, known_radii: np.ndarray | float = np.nan
    ) -> tuple[np.ndarray, ...]:
        """Return the queries' assigned cells, their search radii, and a query-by-cell mask of the cells to probe.

        `known_radii` are distances within which `k` candidates have already been found, or NaN.
        """
        cell_ids = self.homes(queries)
        radii = np.fmin(self.reach(queries, cell_ids), known_radii + TOLERANCE)
        chunks = (
            slice(start, start + _BATCH_ROWS)
            for start in range(0, len(queries), _BATCH_ROWS)
        )
        return (
            cell_ids,
            radii,
            np.vstack(
                [self.floors(queries[c], cell_ids[c]) <= radii[c, None] for c in chunks]
            ),
        )
