"""Transpose and range-partition a feature matrix for statistics that need each feature in sorted order.

Each feature is range-partitioned into slices of roughly equal size. Tasks sort their batches column by column
and emit partial value counts (a "piece") for each slice. One task then merges each slice, and sees a bounded
number of distinct values regardless of the row count or how often a value repeats.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rainloom.functions.arrow import (
    get_group_indices,
    join_bytes,
    split_bytes,
    to_matrix,
)
from rainloom.functions.sql import add_columns, aggregate, array, double, over
from rainloom.functions.values import is_finite, uniform
from rainloom.matrix import FEATURES, LABEL, SEED
from rainloom.operators.groups import attach
from rainloom.operators.series import CUMULATIVE_FRAME

ROWS_PER_SLICE = 2_000_000
SLICE_KEY = ("position", "slice")

# All cut points are broadcast, so their total is capped. Beyond this limit the slices get larger instead.
_MAX_CUTS = 8_000_000
_SAMPLED_PER_SLICE = 200

# When rows of several matrices are interleaved, a task buffers this many values per matrix and label before sorting.
_BUFFER_VALUES = 1_000_000

_PIECE_SCHEMA = "position int, slice int, label int, rows int, size int, values binary, counts binary"


@dataclass(frozen=True)
class SlicedColumns:
    """Partial value counts and slice boundaries. Group `pieces` by `SLICE_KEY` and pass each group to `merge_pieces`.

    Row i of `cuts` holds the inclusive upper bounds of all but the last slice of feature i.
    """

    pieces: DataFrame
    cuts: Broadcast

    @property
    def slices(self) -> int:
        return self.cuts.value.shape[1] + 1


def slice_columns(
    df: DataFrame, n_rows: int, width: int, rows_per_slice: int = ROWS_PER_SLICE
) -> SlicedColumns:
    """Range-partition the `width` features of `n_rows` labelled rows. Values must not be null or NaN."""
    n_slices = min(math.ceil(n_rows / rows_per_slice), _MAX_CUTS // max(width, 1))
    cuts = df.sparkSession.sparkContext.broadcast(
        _estimate_cut_points(df, n_rows, width, n_slices)
    )

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch[FEATURES])
            labels = batch[LABEL].to_numpy()
            for label in np.unique(labels):
                yield _build_pieces(
                    np.ascontiguousarray(values[labels == label].T), cuts.value, label
                )

    return SlicedColumns(
        df.select(LABEL, FEATURES).mapInArrow(slice_batches, _PIECE_SCHEMA), cuts
    )


def slice_columns_with_missing(
    df: DataFrame,
    matrix_index: str,
    shape: tuple[int, int, int],
    row_key: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> SlicedColumns:
    """Range-partition several matrices with missing values in one pass, numbering positions consecutively across them.

    `shape` is (number of matrices, approximate rows per matrix, width). `matrix_index` and `row_key` are SQL
    expressions for a row's matrix and its sampling key. Each slice also receives placeholders for values outside its
    range, which preserve all ranks, every kind of non-finite value, and the nearest finite value on either side.
    """
    n_matrices, n_rows, width = shape
    n_slices = max(
        min(
            math.ceil(n_rows / rows_per_slice), _MAX_CUTS // max(n_matrices * width, 1)
        ),
        1,
    )
    df = add_columns(df, {"_first": f"int(({matrix_index}) * {width})"})
    cut_points = np.full((n_matrices * width, n_slices - 1), np.inf)
    if n_slices > 1:
        # Unlike a random sample, this filter is pushed down and runs before the features are computed.
        sample_df = df.filter(
            f"{uniform(row_key, SEED)} < {double(_SAMPLED_PER_SLICE * n_slices / n_rows)}"
        )
        values_df = sample_df.selectExpr(
            "_first", f"posexplode({FEATURES}) AS (i, x)"
        ).filter(is_finite("x"))
        if len(
            quantiles := _quantiles(
                values_df.selectExpr("_first + i AS position", "x"), n_slices
            )
        ):
            cut_points[quantiles["position"].to_numpy()] = to_matrix(quantiles["cuts"])
    cuts = df.sparkSession.sparkContext.broadcast(cut_points)

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (offset, label), blocks in _buffer_batches(batches):
            columns = np.ascontiguousarray(np.vstack(blocks).T)
            matrix_cuts = cuts.value[offset : offset + width]
            yield _build_pieces(columns, matrix_cuts, label, offset)
            if n_slices > 1:
                yield _build_boundary_pieces(columns, matrix_cuts, label, offset)

    return SlicedColumns(
        df.select("_first", LABEL, FEATURES).mapInArrow(slice_batches, _PIECE_SCHEMA),
        cuts,
    )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], list[np.ndarray]]]:
    """Buffer row blocks by position offset and label. Sorting more rows together collapses more duplicate values."""
    buffers = defaultdict(list)
    for batch in batches:
        values = to_matrix(batch[FEATURES])
        for indices in get_group_indices(batch, ["_first", LABEL]):
            key = batch["_first"][indices[0]].as_py(), batch[LABEL][indices[0]].as_py()
            buffers[key].append(values[indices])
            if sum(block.size for block in buffers[key]) >= _BUFFER_VALUES:
                yield key, buffers.pop(key)
    yield from buffers.items()


def _estimate_cut_points(
    df: DataFrame, n_rows: int, width: int, n_slices: int
) -> np.ndarray:
    """Estimate quantiles from a sample. They affect only load balancing, not results."""
    if n_slices <= 1:
        return np.empty((width, 0))
    sample_df = df.sample(min(1.0, _SAMPLED_PER_SLICE * n_slices / n_rows), SEED)
    return to_matrix(
        _quantiles(
            sample_df.selectExpr(f"posexplode({FEATURES}) AS (position, x)"), n_slices
        )["cuts"]
    )


def _quantiles(values_df: DataFrame, n_slices: int) -> pa.Table:
    cuts_expr = f"approx_percentile(x, {array(double(i / n_slices) for i in range(1, n_slices))}, {10 * n_slices})"
    return (
        aggregate(values_df, ["position"], {"cuts": cuts_expr})
        .toArrow()
        .sort_by("position")
    )


def _find_slice_ends(columns: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    width, n_rows = columns.shape
    return np.column_stack(
        [
            [c.searchsorted(points, "right") for c, points in zip(columns, cuts)],
            [n_rows] * width,
        ]
    )


def _build_pieces(
    columns: np.ndarray, cuts: np.ndarray, label: int, offset: int = 0
) -> pa.RecordBatch:
    """Sort `columns` in place and compute the value counts of each slice."""
    columns.sort(axis=1)
    is_run_start = np.ones(columns.shape, bool)
    is_run_start[:, 1:] = (columns[:, 1:] != columns[:, :-1]) & ~np.isnan(
        columns[:, :-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    slice_ends = _find_slice_ends(columns, cuts)
    width, n_rows = columns.shape
    bounds = np.concatenate(
        [
            [0],
            run_starts.searchsorted(
                (slice_ends + n_rows * np.arange(width)[:, None]).ravel()
            ),
        ]
    )
    counts = np.diff(run_starts, append=columns.size)
    return _serialize_pieces(
        columns.take(run_starts),
        counts,
        bounds,
        np.diff(slice_ends, prepend=0),
        label,
        offset,
    )


def _build_boundary_pieces(
    columns: np.ndarray, cuts: np.ndarray, label: int, offset: int
) -> pa.RecordBatch:
    """Summarise the values on either side of each slice of sorted `columns` as a nearest value and count per category.

    The categories are negative infinity, finite values, positive infinity and NaN.
    """
    edges = np.pad(
        _find_slice_ends(
            columns, [[-np.inf, np.finfo(float).max, np.inf]] * len(columns)
        ),
        [(0, 0), (1, 0)],
    )
    ends = _find_slice_ends(columns, cuts)
    starts = ends - np.diff(ends, prepend=0)
    before = np.minimum(edges[:, None], starts[..., None])
    after = np.maximum(edges[:, None], ends[..., None])
    indices = np.dstack([before[..., 1:] - 1, after[..., :-1]])
    counts = np.dstack([np.diff(before), np.diff(after)])
    non_empty = counts > 0
    values = columns[non_empty.nonzero()[0], indices[non_empty]]
    bounds = np.append(0, non_empty.sum(axis=2).cumsum())
    return _serialize_pieces(
        values, counts[non_empty], bounds, counts.sum(axis=2), label, offset
    )


def _serialize_pieces(
    values: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
    row_counts: np.ndarray,
    label: int,
    offset: int,
) -> pa.RecordBatch:
    """Serialise the non-empty pieces delimited by `bounds`. `row_counts` is indexed by feature and slice."""
    positions, slice_ids = np.indices(row_counts.shape, np.int32).reshape(2, -1)
    pieces = {
        "position": positions + offset,
        "slice": slice_ids,
        "label": np.full_like(slice_ids, label),
        "rows": row_counts.ravel().astype(np.int32),
        "size": np.diff(bounds).astype(np.int32),
        "values": split_bytes(values, bounds),
        "counts": split_bytes(counts.astype(np.int32), bounds),
    }
    return pa.record_batch(pieces).filter(pieces["size"] > 0)


def merge_pieces(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's distinct values in ascending order, with their counts in class 0 and class 1."""
    values, inverse = np.unique(join_bytes(pieces["values"]), return_inverse=True)
    labels = np.repeat(pieces["label"].to_numpy(), pieces["size"].to_numpy())
    counts = np.bincount(
        labels * len(values) + inverse,
        join_bytes(pieces["counts"], np.int32),
        2 * len(values),
    )
    return values, counts.reshape(2, len(values))


def values_at_ranks(
    columns: SlicedColumns, ranks: Sequence[Sequence[int]]
) -> DataFrame:
    """Return `position` and `value` for a small set of zero-based, ascending ranks per feature."""
    ranks_expr = (
        f"{array(array(map(str, feature_ranks)) for feature_ranks in ranks)}[position]"
    )
    if columns.slices == 1:
        pieces = add_columns(columns.pieces, {"ranks": ranks_expr})
    else:
        sizes = aggregate(columns.pieces, SLICE_KEY, {"n": "sum(rows)"})
        sizes = add_columns(
            sizes,
            {"below": f"sum(n) {over(['position'], f'slice {CUMULATIVE_FRAME}')} - n"},
        )
        sizes = add_columns(
            sizes,
            {
                "ranks": f"filter(transform({ranks_expr}, r -> r - below), r -> r >= 0 AND r < n)"
            },
        )
        pieces = attach(columns.pieces, sizes.filter("size(ranks) > 0"), SLICE_KEY)

    def look_up_ranks(group: pa.Table) -> pa.Table:
        values, counts = merge_pieces(group)
        rank_values = values[
            counts.sum(axis=0).cumsum().searchsorted(group["ranks"][0].as_py(), "right")
        ]
        return pa.table(
            {
                "position": pa.repeat(group["position"][0], len(rank_values)),
                "value": rank_values,
            }
        )

    return pieces.groupBy(*SLICE_KEY).applyInArrow(
        look_up_ranks, "position int, value double"
    )
