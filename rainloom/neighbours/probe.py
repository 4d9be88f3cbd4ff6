"""Per-task search for the approximate join: hold cells in memory and compare each query with the cells it probes."""

from collections.abc import Iterator

import numpy as np

from rainloom.functions.values import TOLERANCE
from rainloom.neighbours.cells import PRODUCT_ERROR, squared_norms
from rainloom.neighbours.scan import top_k_indices

_PAIR_BATCH_SIZE = 1 << 21
_VALUES_AT_ONCE = 1 << 17


class Zone:
    """In-memory index of the candidates in a set of cells. The input must be sorted by cell."""

    def __init__(self, cells: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self._cells, self._starts, self._sizes = np.unique(
            cells, return_index=True, return_counts=True
        )
        self._ids = ids
        self._vectors = vectors
        self._lengths = squared_norms(vectors)

    def nearest(
        self, queries: np.ndarray, query_idx: np.ndarray, cells: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Yield the query index, id and distance of each query's `k` nearest candidates, nearest first.

        `query_idx` and `cells` are parallel arrays with one entry per probe. `query_idx` must be ascending.
        """
        cell_idx = self._cells.searchsorted(cells)
        batch_ids = (
            np.bincount(query_idx, self._sizes[cell_idx]).cumsum() // _PAIR_BATCH_SIZE
        )[query_idx]
        chunk_size = max(1, _VALUES_AT_ONCE // max(queries.shape[1], 1))
        for probes in np.split(
            np.arange(len(query_idx)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            rows, candidate_idx = self._screen(
                queries, query_idx[probes], cell_idx[probes], k
            )
            distances = np.empty(len(rows))
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                distances[chunk] = np.linalg.norm(
                    queries[rows[chunk]] - self._vectors[candidate_idx[chunk]], axis=1
                )
            top_k = top_k_indices(rows, self._ids[candidate_idx], distances, k)
            yield rows[top_k], self._ids[candidate_idx[top_k]], distances[top_k]

    def _screen(
        self, queries: np.ndarray, rows: np.ndarray, cell_idx: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Prefilter (query, candidate) index pairs with a matrix product, allowing for its rounding error."""
        offsets = np.append(0, self._sizes[cell_idx].cumsum())
        scores = np.empty(offsets[-1])
        order = cell_idx.argsort(kind="stable")
        for probes in np.split(order, np.flatnonzero(np.diff(cell_idx[order])) + 1):
            start = self._starts[cell_idx[probes[0]]]
            size = self._sizes[cell_idx[probes[0]]]
            products = queries[rows[probes]] @ self._vectors[start : start + size].T
            scores[offsets[probes, None] + np.arange(size)] = (
                self._lengths[start : start + size] - 2 * products
            )

        unique_rows, first_probes = np.unique(rows, return_index=True)
        row_offsets = np.append(offsets[first_probes], offsets[-1])
        sq_norms = squared_norms(queries[unique_rows])
        kth = [
            np.partition(s, k - 1)[k - 1] if len(s) > k else np.inf
            for s in np.split(scores, row_offsets[1:-1])
        ]
        # Within the radius, a candidate's norm is at most the query's norm plus the radius, which bounds the error.
        sq_radii = (np.sqrt(np.maximum(kth + sq_norms, 0)) + TOLERANCE) ** 2
        cutoffs = sq_radii + 8 * PRODUCT_ERROR * (sq_radii + sq_norms) - sq_norms
        pair_idx = np.flatnonzero(~(scores > cutoffs.repeat(np.diff(row_offsets))))
        probes = offsets.searchsorted(pair_idx, "right") - 1
        return rows[probes], self._starts[cell_idx[probes]] + pair_idx - offsets[probes]
