"""Distributed training and scoring of deep random forests without collecting the full model.

A deep tree's node count grows with its row count, so the driver holds only the top tree: the nodes with too many rows
for one task. These are split level by level using class counts aggregated over all rows. Rows are then shuffled to
the subtrees (branches) rooted at the top tree's leaves. Each task grows its branch to full depth, scores the test rows
routed to it, and discards it. Spark averages the votes.

Counts and votes are integers and all sampling is seeded by IDs, so scores do not depend on the cluster configuration.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.functions.arrow import join_bytes, to_matrix
from rainloom.functions.sql import aggregate, double, select
from rainloom.learning.examples import TrainTestData
from rainloom.learning.splits import (
    BINS,
    LEAF,
    Tree,
    best_splits,
    class_counts,
    grow_branch,
    weighted_positive_fraction,
    sample_candidate_features,
)
from rainloom.matrix import FEATURES, LABEL, ROW_ID, SEED, sample_features
from rainloom.workspace import materialize, materialized_briefly

# A node becomes a single-task branch once its training rows fit in this many bytes, at one byte per value.
BRANCH_BYTES = 32_000_000

# This sample is used only to compute bin edges. The trees are trained on the full dataset.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_BLOCK_VALUES = 2_000_000
_ID_BYTES = 8
_VOTE_SCALE = 1 << 40

# Maximum trees per shuffle pass (each writes its own copy of the binned rows to disk) and per task.
_TREES_PER_PASS = 20
_TREES_PER_TASK = 13

# CDF of Poisson(1), which models how many times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])

_BLOCK_SCHEMA = "is_test boolean, n_rows int, block binary"


class _ForestConfig(NamedTuple):
    """Settings shared by all trees. Each column of a block holds one row's feature bins, label and ID bytes."""

    width: int
    weights: np.ndarray
    bagged: bool

    def blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[dict, np.ndarray]]:
        for row in (
            row
            for batch in batches
            for i in range(len(batch))
            for row in batch.slice(i, 1).to_pylist()
        ):
            decompressed = pa.decompress(
                row["block"], (self.width + 1 + _ID_BYTES) * row["n_rows"], "zstd"
            )
            yield row, np.frombuffer(decompressed, np.uint8).reshape(-1, row["n_rows"])

    def parts(self, block: np.ndarray) -> tuple[np.ndarray, ...]:
        ids = block[-_ID_BYTES:].T.copy().view(np.int64).ravel()
        return block[: self.width], block[self.width].astype(np.intp), ids

    def copies(self, ids: np.ndarray, tree: int) -> np.ndarray:
        """Return each row's bootstrap count for a tree, sampled with the SplitMix64 hash (1 without bagging)."""
        if not self.bagged:
            return np.ones(len(ids))
        hashes = ids.view(np.uint64) * 0x9E3779B97F4A7C15 + int(
            np.random.default_rng([SEED, tree]).integers(1 << 63)
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> shift)) * multiplier
        return _POISSON_CDF.searchsorted(hashes / 2.0**64).astype(float)

    def draw(self, tree: int, node: int) -> np.random.Generator:
        return np.random.default_rng([SEED, tree, node + 1])

    def tried(self, tree: int, node: int) -> np.ndarray:
        return sample_candidate_features(self.draw(tree, node), 1, self.width)


class _Branch(NamedTuple):
    """A leaf of a top tree and its remaining depth. Multiple trees share a branch only at an unsplit root."""

    trees: Sequence[int]
    node: int
    depth: int


def forest_scores(
    data: TrainTestData, trees: int, depth: int, weights: Sequence[float], bagged: bool
) -> DataFrame:
    """Fit a forest and score each test row by its leaves' mean class 1 fraction, weighted by the class `weights`."""
    if trees < 1 or depth < 0:
        raise ValueError("A forest needs at least one tree and a depth of at least 0")
    rules = _ForestConfig(data.width, np.array(weights, float), bagged)
    edges = compute_bin_edges(data)
    test_df = materialize(
        data.matrix.test.select(
            ROW_ID, LABEL, FEATURES, F.monotonically_increasing_id().alias("id")
        )
    )
    train_df = select(
        data.arrays,
        [LABEL, FEATURES],
        {"id": f"coalesce(bigint({ROW_ID}), xxhash64({FEATURES}))"},
    )
    binned_df = train_df.mapInArrow(
        partial(_bin_batches, edges=edges, is_test=False), _BLOCK_SCHEMA
    ).union(
        select(test_df, ["id", FEATURES], {LABEL: "0"}).mapInArrow(
            partial(_bin_batches, edges=edges, is_test=True), _BLOCK_SCHEMA
        )
    )
    n_partitions = max(
        data.partitions, test_df.sparkSession.sparkContext.defaultParallelism
    )
    branch_rows = BRANCH_BYTES // (data.width + 1 + _ID_BYTES)
    with materialized_briefly(binned_df.repartition(n_partitions)) as blocks:
        if data.n_train <= branch_rows and depth:
            n_tasks = max(min(n_partitions, trees), math.ceil(trees / _TREES_PER_TASK))
            top_trees = [Tree.root()] * trees
            passes = [
                [
                    _Branch(range(task_id, trees, n_tasks), 0, depth)
                    for task_id in range(n_tasks)
                ]
            ]
        else:
            top_trees, branches_by_tree = _grow_trunks(
                blocks.filter("NOT is_test"), rules, trees, depth, branch_rows
            )
            passes = [
                [*chain(*branches_by_tree[start : start + _TREES_PER_PASS])]
                for start in range(0, trees, _TREES_PER_PASS)
            ]
        votes_df = reduce(
            DataFrame.union,
            [
                materialize(_aggregate_votes(blocks, rules, top_trees, branches))
                for branches in passes
            ],
        )
    scores_df = aggregate(
        votes_df, ["id"], {"score": f"sum(votes) / {double(trees * _VOTE_SCALE)}"}
    )
    return test_df.join(scores_df, "id").select(ROW_ID, LABEL, "score")


def compute_bin_edges(data: TrainTestData) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from a sample of the training rows."""
    return [
        _compute_feature_edges(values)
        for values in sample_features(
            data.arrays, data.n_train, data.width, _BIN_EDGE_SAMPLE_ROWS
        ).T
    ]


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Convert `values` to bin indices shaped (features, rows)."""
    return np.array(
        [
            feature_edges.searchsorted(column)
            for feature_edges, column in zip(edges, values.T, strict=True)
        ],
        np.uint8,
    )


def train_values(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a training batch's features and labels, validating that features are finite and labels are binary."""
    values = to_matrix(batch[FEATURES])
    labels = batch[LABEL].to_numpy(zero_copy_only=False)
    if not (np.isfinite(values).all() and np.isin(labels, (0, 1)).all()):
        raise ValueError("Training needs finite features and labels of 0 or 1")
    return values, labels


def _compute_feature_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, or only those nearest the quantiles if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < BINS:
        return midpoints
    quantile_positions = np.interp(
        np.arange(1, BINS) * len(values) / BINS,
        counts.cumsum()[:-1],
        np.arange(len(midpoints)),
    )
    return midpoints[np.unique(quantile_positions.round().astype(int))]


def _serialize_block(
    block: np.ndarray, is_test: bool, **extra_cols: pa.Array
) -> pa.RecordBatch:
    compressed = pa.compress(block.tobytes(), "zstd", asbytes=True)
    n_rows = pa.array([block.shape[1]], pa.int32())
    return pa.record_batch(
        {"is_test": [is_test], "n_rows": n_rows, "block": [compressed]} | extra_cols
    )


def _bin_batches(
    batches: Iterator[pa.RecordBatch], edges: list[np.ndarray], is_test: bool
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        values, labels = (
            (to_matrix(batch[FEATURES]), batch[LABEL].to_numpy())
            if is_test
            else train_values(batch)
        )
        id_bytes = batch["id"].to_numpy().view(np.uint8).reshape(-1, _ID_BYTES)
        buffer.append(
            np.vstack([to_bins(values, edges), labels.astype(np.uint8), id_bytes.T])
        )
        if sum(block.size for block in buffer) >= _BLOCK_VALUES:
            yield _serialize_block(np.hstack(buffer), is_test)
            buffer = []
    if buffer:
        yield _serialize_block(np.hstack(buffer), is_test)


def _group_rows_by_leaf(
    top_tree: Tree, bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    leaves = top_tree.leaves(bins).astype(np.min_scalar_type(len(top_tree.share)))
    groups = np.split(leaves.argsort(kind="stable"), np.bincount(leaves).cumsum()[:-1])
    return (
        (node, row_indices)
        for node, row_indices in enumerate(groups)
        if len(row_indices)
    )


def _grow_trunks(
    blocks: DataFrame, rules: _ForestConfig, trees: int, depth: int, branch_rows: int
) -> tuple[list[Tree], list[list[_Branch]]]:
    """Grow the top trees with one pass over the training `blocks` per level, and return them with their branches."""
    top_trees = [Tree.root() for _ in range(trees)]
    branches_by_tree = [[] for _ in range(trees)]
    nodes_to_split = [(tree, 0) for tree in range(trees)]
    while nodes_to_split:
        splits = _find_top_level_splits(
            blocks, rules, top_trees, nodes_to_split
        ).collect()
        nodes_to_split = []
        for tree, node, feature, threshold, flat_counts in sorted(splits):
            top_tree = top_trees[tree]
            split_counts = np.reshape(flat_counts, (2, 2))
            top_tree.share[node] = weighted_positive_fraction(
                split_counts.sum(axis=0), rules.weights
            )
            if feature == LEAF or not depth:
                branches_by_tree[tree].append(_Branch([tree], node, 0))
                continue
            children = top_tree.split(
                *np.array([[node], [feature], [threshold]]),
                weighted_positive_fraction(split_counts, rules.weights),
            )
            for child, child_counts in zip(children.tolist(), split_counts):
                remaining_depth = depth - 1 if child_counts.all() else 0
                if remaining_depth and child_counts.sum() > branch_rows:
                    nodes_to_split.append((tree, child))
                else:
                    branches_by_tree[tree].append(
                        _Branch([tree], child, remaining_depth)
                    )
        depth -= 1
    return top_trees, branches_by_tree


def _find_top_level_splits(
    blocks: DataFrame,
    rules: _ForestConfig,
    top_trees: list[Tree],
    nodes: list[tuple[int, int]],
) -> DataFrame:
    candidate_features = {node_key: rules.tried(*node_key) for node_key in nodes}

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = Counter()
        for _, block in rules.blocks(batches):
            bins, labels, ids = rules.parts(block)
            for tree in {tree for tree, _ in candidate_features}:
                bootstrap_counts = rules.copies(ids, tree)
                for node, row_indices in _group_rows_by_leaf(top_trees[tree], bins):
                    if (tree, node) in candidate_features:
                        values = (
                            bins[feature].take(row_indices)
                            for feature in candidate_features[tree, node].ravel()
                        )
                        histograms[tree, node] += np.array(
                            [
                                *class_counts(
                                    values,
                                    labels[row_indices],
                                    bootstrap_counts[row_indices],
                                    1,
                                )
                            ]
                        )
        if histograms:
            records = [
                {"tree": tree, "node": node, "counts": counts.tobytes()}
                for (tree, node), counts in histograms.items()
            ]
            yield pa.RecordBatch.from_pylist(records)

    def select_best_split(histograms: pa.Table) -> pa.Table:
        tree = histograms["tree"][0].as_py()
        node = histograms["node"][0].as_py()
        counts = (
            join_bytes(histograms["counts"])
            .reshape(len(histograms), -1, BINS, 2, 1)
            .sum(axis=0)
        )
        features, thresholds, split_counts = best_splits(
            counts, candidate_features[tree, node], rules.weights
        )
        return pa.table(
            {
                "tree": [tree],
                "node": [node],
                "feature": features,
                "cut": thresholds,
                "sides": [split_counts.ravel()],
            }
        )

    grouped_histograms = blocks.mapInArrow(
        compute_histograms, "tree long, node long, counts binary"
    ).groupBy("tree", "node")
    return grouped_histograms.applyInArrow(
        select_best_split,
        "tree long, node long, feature long, cut long, sides array<double>",
    )


def _aggregate_votes(
    blocks: DataFrame,
    rules: _ForestConfig,
    top_trees: list[Tree],
    branches: list[_Branch],
) -> DataFrame:
    """Shuffle rows into one partition per branch, grow its subtrees, and sum their `votes` by test `id`."""
    task_ids = {
        (branch.trees[0], branch.node): task_id
        for task_id, branch in enumerate(branches)
    }

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in rules.blocks(batches):
            bins, _, ids = rules.parts(block)
            for tree in {tree for tree, _ in task_ids}:
                in_bag = rules.copies(ids, tree) > 0
                for node, row_indices in _group_rows_by_leaf(top_trees[tree], bins):
                    task_id = task_ids[tree, node]
                    if not row["is_test"] and len(branches[task_id].trees) == 1:
                        row_indices = row_indices[
                            in_bag[row_indices] & (branches[task_id].depth > 0)
                        ]
                    if len(row_indices):
                        yield _serialize_block(
                            block.take(row_indices, axis=1),
                            row["is_test"],
                            task=pa.array([task_id], pa.int32()),
                        )

    def grow_subtrees(branch: _Branch, train_blocks: list[np.ndarray]) -> list[Tree]:
        if not train_blocks:
            return [
                Tree.root(top_trees[tree].share[branch.node]) for tree in branch.trees
            ]
        bins, labels, ids = rules.parts(np.hstack(train_blocks))
        sampling_params = (
            (rules.copies(ids, tree), rules.draw(tree, branch.node))
            for tree in branch.trees
        )
        return [
            grow_branch(
                bins, labels, bootstrap_counts, rules.weights, branch.depth, rng
            )
            for bootstrap_counts, rng in sampling_params
        ]

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train_blocks, subtrees = [], None
        for row, block in rules.blocks(batches):
            if not row["is_test"]:
                train_blocks.append(block)
                continue
            subtrees, (bins, _, ids) = subtrees or grow_subtrees(
                branches[row["task"]], train_blocks
            ), rules.parts(block)
            votes = sum(
                (tree.share[tree.leaves(bins)] * _VOTE_SCALE).round().astype(np.int64)
                for tree in subtrees
            )
            yield pa.record_batch({"id": ids, "votes": votes})

    routed_df = blocks.mapInArrow(
        route_rows, f"{_BLOCK_SCHEMA}, task int"
    ).repartitionById(len(branches), "task")
    votes_df = routed_df.sortWithinPartitions("is_test").mapInArrow(
        compute_votes, "id long, votes long"
    )
    return aggregate(votes_df, ["id"], {"votes": "sum(votes)"})
