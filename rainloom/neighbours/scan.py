"""Per-task search for the neighbour join: hold the candidates in memory and process the queries in batches."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa

from rainloom.functions.arrow import join_bytes
from rainloom.functions.values import TOLERANCE
from rainloom.neighbours.cells import Cells, squared_norms

QUERY_BATCH_SIZE = 2048

_TILE_ROWS = 4096
_VALUES_AT_ONCE = 1 << 18

# Queries per sweep band (they share candidates), and the minimum number of multiplications that justifies sorting.
_BAND_ROWS = 64
_WORTH_SWEEPING = 4_000_000


class _Tile:
    """A block of candidates from one cell.

    Most candidates are pruned with a single-precision matrix product, allowing for its worst-case rounding
    error. Exact distances are then computed for the rest.
    """

    def __init__(self, cell: int, ids: np.ndarray, vectors: np.ndarray):
        self.cell = cell
        self._ids = ids
        self._vectors = vectors
        self._centre = vectors.mean(axis=0)
        self._error = (vectors.shape[1] + 8) * float(np.finfo(np.float32).eps)
        centred = vectors - self._centre
        sq_norms = squared_norms(centred)
        self._screen = np.column_stack(
            [-2 * centred, (1 - self._error) * sq_norms]
        ).astype(np.float32, order="C")
        self._slack = self._error * np.sqrt(sq_norms)

    def _centred(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return centred queries for `_scores`, their squared norms, and score cutoffs for the search radii `reach`."""
        centred = np.ones((len(queries), self._screen.shape[1]), np.float32)
        np.subtract(queries, self._centre, out=centred[:, :-1], casting="same_kind")
        sq_norms = squared_norms(centred[:, :-1]).astype(float)
        return (
            centred,
            sq_norms,
            (1 + self._error) * reach**2 - (1 - 2 * self._error) * sq_norms,
        )

    def sweep(
        self, queries: np.ndarray, reach: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Filter `rows`, a cluster of nearby queries, to those that may have a candidate within their search radius.

        Both sides are projected onto the axis from these queries to the tile, and sorted. Projected distance is a
        lower bound on true distance, so each band of queries only checks candidates up to its furthest endpoint.
        """
        if len(rows) * self._screen.size < _WORTH_SWEEPING:
            return rows
        centred, sq_norms, cutoffs = self._centred(queries[rows], reach[rows])
        direction = np.append(-centred[:, :-1].sum(axis=0), 0.0)
        direction = (direction / max(np.linalg.norm(direction), TOLERANCE)).astype(
            np.float32
        )
        projections = self._screen @ direction / -2 - self._slack
        endpoints = (
            centred @ direction
            + self._error * np.sqrt(sq_norms)
            + (1 + self._error) * reach[rows]
        )
        if not np.isfinite(projections).all() or np.isnan(endpoints).any():
            return rows
        order = endpoints.argsort()[::-1][
            : np.count_nonzero(endpoints >= projections.min())
        ]
        # Candidates only need to be sorted by the number of bands that end before them.
        band_ends = endpoints[order[::_BAND_ROWS]][::-1]
        buckets = band_ends.searchsorted(projections).astype(
            np.min_scalar_type(len(band_ends))
        )
        sizes = np.bincount(buckets, minlength=len(band_ends))[
            : len(band_ends)
        ].cumsum()[::-1]
        candidates = self._screen.take(
            buckets.argsort(kind="stable")[: sizes.max(initial=0)], axis=0
        )
        may_match = np.zeros(len(rows), bool)
        for start, size in zip(range(0, len(order), _BAND_ROWS), sizes):
            band = order[start : start + _BAND_ROWS]
            may_match[band] = ~(
                _scores(centred.take(band, axis=0), candidates[:size]).min(axis=1)
                > cutoffs[band]
            )
        return rows[may_match]

    def search(
        self, queries: np.ndarray, reach: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, id and distance of candidates within the search radius that may be in the top `k`."""
        centred, sq_norms, cutoffs = self._centred(queries, reach)
        scores = _scores(centred, self._screen)
        active_rows = np.flatnonzero(~(scores.min(axis=1) > cutoffs))
        scores = scores[active_rows]
        cutoffs = cutoffs[active_rows]
        sq_norms = sq_norms[active_rows]
        if scores.shape[1] > k:
            is_dense = (scores <= cutoffs[:, None].astype(np.float32)).sum(
                axis=1, dtype=np.int16
            ) > 2 * k
            kth = np.partition(scores[is_dense], k - 1)[:, k - 1] + sq_norms[is_dense]
            max_radii = np.sqrt(
                np.maximum(kth, 0) * (1 + 8 * self._error)
                + 12 * self._error * sq_norms[is_dense]
            )
            cutoffs[is_dense] = np.fmin(
                cutoffs[is_dense], (max_radii + TOLERANCE) ** 2 - sq_norms[is_dense]
            )
        rows, columns = np.divmod(
            np.flatnonzero(~(scores > cutoffs[:, None].astype(np.float32))),
            scores.shape[1],
        )
        rows = active_rows[rows]

        distances = np.empty(len(rows))
        chunk_size = max(1, _VALUES_AT_ONCE // self._screen.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            distances[chunk] = np.sqrt(
                squared_norms(queries[rows[chunk]] - self._vectors[columns[chunk]])
            )
        in_radius = distances <= reach[rows]
        return rows[in_radius], self._ids[columns[in_radius]], distances[in_radius]


def _scores(centred: np.ndarray, screen: np.ndarray) -> np.ndarray:
    """Compute pruning scores. A score plus the query's squared norm is a lower bound on the squared distance."""
    return centred @ screen.T


def scan(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest candidates in this task. Input must be sorted candidates first, by cell and id."""
    tiles = []
    for batch in batches:
        first_query = len(batch) - batch["is_query"].true_count
        if first_query:
            tiles += _build_tiles(batch.slice(0, first_query), cells.k)
        for start in range(first_query, len(batch), QUERY_BATCH_SIZE):
            yield from _search_batch(batch.slice(start, QUERY_BATCH_SIZE), tiles, cells)


def _vectors(rows: pa.RecordBatch) -> np.ndarray:
    values = join_bytes(rows["vector"])
    return values.reshape(len(rows), len(values) // len(rows))


def _build_tiles(candidates: pa.RecordBatch, k: int) -> Iterator[_Tile]:
    # Among duplicate vectors, only the `k` with the smallest ids can appear in the result.
    vector_codes = pd.Series(candidates["vector"].dictionary_encode().indices)
    candidates = candidates.filter(
        (vector_codes.groupby(vector_codes).cumcount() < k).to_numpy()
    )
    cells = candidates["cell"].to_numpy()
    ids = candidates["id"].to_numpy()
    vectors = _vectors(candidates)
    for cell, offset, count in zip(
        *np.unique(cells, return_index=True, return_counts=True)
    ):
        for start in range(offset, offset + count, _TILE_ROWS):
            rows = slice(start, min(start + _TILE_ROWS, offset + count))
            yield _Tile(cell, ids[rows], vectors[rows])


def _search_batch(
    batch: pa.RecordBatch, tiles: list[_Tile], cells: Cells
) -> Iterator[pa.RecordBatch]:
    queries = _vectors(batch)
    home_cells = batch["cell"].to_numpy()
    k = cells.k
    cell_ids = np.unique(
        np.append(home_cells, np.array([tile.cell for tile in tiles], home_cells.dtype))
    )
    lower_bounds = replace(cells, pivots=cells.pivots[cell_ids]).floors(
        queries, cell_ids.searchsorted(home_cells)
    )
    lower_bounds = dict(zip(cell_ids, np.ascontiguousarray(lower_bounds.T)))
    best_distances = np.repeat(batch["reach"].to_numpy()[:, None], k, axis=1)
    matches = []
    # Search each query's home cell first. Matches there shrink its search radius, which prunes other cells.
    for is_home_pass in (True, False):
        for tile in tiles:
            radii = best_distances[:, -1] + TOLERANCE
            query_idx = np.flatnonzero(
                ((home_cells == tile.cell) == is_home_pass)
                & (lower_bounds[tile.cell] <= radii)
            )
            if not is_home_pass:
                groups = np.split(
                    query_idx, np.flatnonzero(np.diff(home_cells[query_idx])) + 1
                )
                query_idx = np.concatenate(
                    [tile.sweep(queries, radii, group) for group in groups]
                )
            if len(query_idx):
                rows, ids, distances = tile.search(
                    queries[query_idx], radii[query_idx], k
                )
                _update_top_k(best_distances, query_idx[rows], distances)
                matches.append((query_idx[rows], ids, distances))
    if matches:
        rows, ids, distances = map(np.concatenate, zip(*matches))
        in_radius = np.flatnonzero(distances <= best_distances[rows, -1] + TOLERANCE)
        top_k = in_radius[
            top_k_indices(rows[in_radius], ids[in_radius], distances[in_radius], k)
        ]
        columns = [batch["id"].take(rows[top_k]), ids[top_k], distances[top_k]]
        yield pa.record_batch(columns, names=["row_id", "neighbour_id", "distance"])


def _update_top_k(best: np.ndarray, rows: np.ndarray, distances: np.ndarray) -> None:
    """Merge new distances into each row's sorted top k in `best`, in place. `rows` must be ascending."""
    if len(rows):
        unique_rows, starts, group_idx = np.unique(
            rows, return_index=True, return_inverse=True
        )
        positions = np.arange(len(rows)) - starts[group_idx]
        new_distances = np.full((len(unique_rows), positions.max() + 1), np.inf)
        new_distances[group_idx, positions] = distances
        best[unique_rows] = np.sort(np.hstack([best[unique_rows], new_distances]))[
            :, : best.shape[1]
        ]


def top_k_indices(
    rows: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's `k` nearest pairs, breaking distance ties by the smaller id."""
    order = np.lexsort((distances, rows))
    tie_groups = np.cumsum(
        (np.diff(distances[order], prepend=0) > TOLERANCE)
        | (np.diff(rows[order], prepend=0) > 0)
    )
    order = order[np.lexsort((ids[order], tie_groups))]
    return order[np.arange(len(order)) - rows[order].searchsorted(rows[order]) < k]
