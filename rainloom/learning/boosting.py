"""Histogram-based gradient-boosted trees for matrices with many rows or features.

The algorithm follows MLlib: regression trees on binned features, with the first fitted to -1/1 labels and the rest to
the negative gradient of the logistic loss. Rows stay cached in their partitions at one byte per value. For each tree
level, Spark aggregates target histograms by node, feature and bin. Only the smaller child of a split is aggregated;
its sibling's histogram is derived by subtraction from the parent's.

Targets are fixed-point integers, so sums are exact and scores do not depend on the cluster configuration.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from rainloom.functions.arrow import to_matrix
from rainloom.learning.examples import TrainTestData
from rainloom.learning.forests import compute_bin_edges, to_bins, train_values
from rainloom.learning.splits import BINS, Tree
from rainloom.matrix import FEATURES, LABEL, ROW_ID
from rainloom.sources.files import Location

# Targets lie between -4 and 4 and are stored as fixed-point integers with this scale.
_FIXED_POINT_SCALE = 1 << 20

# Added to each target so one sum encodes both the row count and the target sum. Exceeds twice any block's target sum.
_PACKED_COUNT_UNIT = 2.0**38
_BLOCK_ROWS = 1 << 14

_VALUES_AT_ONCE = 1 << 15
_ROUNDS_PER_CHECKPOINT = 20

# Partition histograms are merged on the executors until at most this many bytes remain for the driver to collect.
_COLLECTED_BYTES = 128 << 20
_BYTES_PER_BIN = 12

# A block of rows: bin indices shaped (features, rows), -1/1 labels, current margins and targets for the next round.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def boosted_scores(
    data: TrainTestData, n_rounds: int, depth: int, rate: float, smallest_leaf: int
) -> DataFrame:
    """Boost for `n_rounds` on all training rows and return each test row's class 1 probability as `score`."""
    if n_rounds < 1 or depth < 0 or smallest_leaf < 1 or not 0 < rate <= 1:
        raise ValueError(
            "Boosting needs a round, a row per leaf, a depth of at least 0 and a rate in (0, 1]"
        )
    edges = compute_bin_edges(data)
    trees = _fit(
        data,
        _build_train_blocks(data, edges),
        [1.0] + [rate] * (n_rounds - 1),
        depth,
        smallest_leaf,
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = to_bins(to_matrix(batch[FEATURES]), edges)
            margins = sum(tree.share[tree.leaves(bins)] for tree in trees)
            yield batch.select([ROW_ID, LABEL]).append_column(
                "score", pa.array(_probability(margins))
            )

    test_df = data.matrix.test.select(ROW_ID, LABEL, FEATURES)
    return test_df.mapInArrow(
        score_batches, test_df.selectExpr(ROW_ID, LABEL, "double(NULL) AS score").schema
    )


def _probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-2 * margins, 700)))


def _build_train_blocks(data: TrainTestData, edges: list[np.ndarray]) -> RDD:
    """Bin the training rows and pack them into blocks, using at most one partition per core."""
    row_bytes = data.width + 1
    block_bytes = _BLOCK_ROWS * row_bytes

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, labels in map(train_values, batches):
            columns = np.vstack([to_bins(values, edges), labels.astype(np.uint8)])
            yield pa.record_batch({"packed": [columns.T.tobytes()]})

    def unpack_block(packed: bytearray) -> _Block:
        columns = np.frombuffer(packed, np.uint8).reshape(-1, row_bytes).T
        signed_labels = 2 * columns[-1].astype(np.int8) - 1
        return (
            columns[:-1].copy(),
            signed_labels,
            np.zeros(len(signed_labels)),
            signed_labels.astype(np.int32) * _FIXED_POINT_SCALE,
        )

    def assemble_blocks(rows: Iterable[Row]) -> Iterator[_Block]:
        buffer = bytearray()
        for row in rows:
            buffer += row.packed
            while len(buffer) >= block_bytes:
                yield unpack_block(buffer[:block_bytes])
                del buffer[:block_bytes]
        if buffer:
            yield unpack_block(buffer)

    n_cores = data.arrays.sparkSession.sparkContext.defaultParallelism
    return (
        data.arrays.coalesce(n_cores)
        .mapInArrow(pack_batches, "packed binary")
        .rdd.mapPartitions(assemble_blocks)
    )


def _fit(
    data: TrainTestData,
    blocks: RDD,
    learning_rates: list[float],
    depth: int,
    smallest_leaf: int,
) -> list[Tree]:
    """Fit one tree per learning rate, storing each node's margin contribution in `share`.

    Each round unpersists the previous round's blocks.
    """
    trees = []
    with ExitStack() as checkpoint_cleanup, ExitStack() as cache_cleanup:
        for round_idx, rate in enumerate(learning_rates):
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if round_idx and round_idx % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            try:
                tree = _grow(blocks, data.width, depth, smallest_leaf)
            finally:
                cache_cleanup.close()
                cache_cleanup.callback(blocks.unpersist)
            if checkpoint_path := blocks.getCheckpointFile():
                checkpoint_cleanup.close()
                checkpoint_cleanup.callback(
                    Location(data.arrays.sparkSession, checkpoint_path).delete
                )
            tree.share *= rate / _FIXED_POINT_SCALE
            trees.append(tree)
            blocks = blocks.map(partial(_update_margins_and_residuals, tree=tree))
    return trees


def _update_margins_and_residuals(block: _Block, tree: Tree) -> _Block:
    bins, signed_labels, margins, _ = block
    margins = margins + tree.share[tree.leaves(bins)]
    return (
        bins,
        signed_labels,
        margins,
        np.rint(
            4
            * _FIXED_POINT_SCALE
            * _probability(-signed_labels * margins)
            * signed_labels
        ).astype(np.int32),
    )


def _grow(blocks: RDD, width: int, depth: int, smallest_leaf: int) -> Tree:
    """Grow a regression tree with one pass over `blocks` per level, storing each node's mean target in `share`."""
    tree, nodes = Tree.root(), np.zeros(1, np.intp)
    histograms = _aggregate_histograms(blocks, tree, nodes, width)
    tree.share[0] = histograms[1, 0].sum() / histograms[0, 0].sum()
    for remaining_depth in reversed(range(depth)):
        split_indices, features, thresholds, counts, sums = _find_best_splits(
            histograms, smallest_leaf
        )
        left, right = (
            tree.split(nodes[split_indices], features, thresholds, sums / counts)
            .reshape(-1, 2)
            .T
        )
        if not (remaining_depth and len(split_indices)):
            break
        smaller_children = np.where(counts[:, 0] <= counts[:, 1], left, right)
        child_histograms = _aggregate_histograms(blocks, tree, smaller_children, width)
        nodes = np.append(smaller_children, left + right - smaller_children)
        histograms = np.concatenate(
            [child_histograms, histograms[:, :, split_indices] - child_histograms],
            axis=2,
        )
    return tree


def _find_best_splits(totals: np.ndarray, smallest_leaf: int) -> tuple[np.ndarray, ...]:
    """Return the indices of nodes with positive gain, their best features and thresholds, and child counts and sums."""
    counts, sums = cumulative = totals.cumsum(axis=3)
    right_counts = counts[..., -1:] - counts
    # Gain is the reduction in squared error, up to a constant factor per node.
    gains = (sums * counts[..., -1:] - sums[..., -1:] * counts) ** 2 / np.maximum(
        counts * right_counts, 1
    )
    gains *= np.minimum(counts, right_counts) >= smallest_leaf
    best_gains = gains.max(axis=2)
    split_indices = np.flatnonzero(best_gains.any(axis=0))
    features = best_gains.argmax(axis=0)[split_indices]
    thresholds = gains[features, split_indices].argmax(axis=1)
    left_totals = cumulative[:, features, split_indices, thresholds]
    return (
        split_indices,
        features,
        thresholds,
        *np.stack(
            [left_totals, cumulative[:, features, split_indices, -1] - left_totals],
            axis=2,
        ),
    )


def _aggregate_histograms(
    blocks: RDD, tree: Tree, nodes: np.ndarray, width: int
) -> np.ndarray:
    """Aggregate row counts and target sums by feature, node and bin for the given leaf `nodes`."""

    def merge_histograms(left: tuple, right: tuple) -> tuple:
        return np.add(left[0], right[0], dtype=np.int64), left[1] + right[1]

    partition_histograms = blocks.mapPartitions(
        partial(_compute_partition_histograms, tree=tree, nodes=nodes, width=width)
    )
    fan_in = max(_COLLECTED_BYTES // (width * len(nodes) * BINS * _BYTES_PER_BIN), 2)
    reduce_depth = math.ceil(math.log(blocks.getNumPartitions(), fan_in))
    totals = (
        partition_histograms.treeReduce(merge_histograms, reduce_depth)
        if reduce_depth > 1
        else partition_histograms.reduce(merge_histograms)
    )
    return np.array(totals, float).reshape(2, width, len(nodes), BINS)


def _compute_partition_histograms(
    blocks: Iterable[_Block], tree: Tree, nodes: np.ndarray, width: int
) -> Iterator[tuple]:
    n_cells = len(nodes) * BINS
    node_offsets = np.full(len(tree.share), -1)
    node_offsets[nodes] = np.arange(0, n_cells, BINS)
    counts = np.zeros((width, n_cells), np.uint32)
    sums = np.zeros((width, n_cells))
    for bins, _, _, targets in blocks:
        row_offsets = node_offsets[tree.leaves(bins)]
        row_indices = np.flatnonzero(row_offsets >= 0)
        chunk_size = min(
            max(_VALUES_AT_ONCE // max(len(row_indices), n_cells), 1), width
        )
        offsets = row_offsets[row_indices] + n_cells * np.arange(chunk_size)[:, None]
        weights = np.tile(targets[row_indices] + _PACKED_COUNT_UNIT, chunk_size)
        for feature_slice in (
            slice(start, start + chunk_size) for start in range(0, width, chunk_size)
        ):
            chunk = (
                bins[feature_slice]
                if len(row_indices) == len(targets)
                else bins[feature_slice].take(row_indices, axis=1)
            )
            packed_totals = np.bincount(
                (chunk + offsets[: len(chunk)]).ravel(),
                weights[: chunk.size],
                len(chunk) * n_cells,
            )
            n_rows = np.rint(packed_totals / _PACKED_COUNT_UNIT)
            counts[feature_slice] += n_rows.astype(np.uint32).reshape(-1, n_cells)
            sums[feature_slice] += (
                packed_totals - n_rows * _PACKED_COUNT_UNIT
            ).reshape(-1, n_cells)
    yield counts, sums
