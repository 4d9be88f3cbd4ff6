"""Task-local decision tree routines: class histograms, split selection and tree traversal.

Binned data is stored as a byte matrix of shape (features, rows).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

BINS = 32

# Sentinel feature index for leaf nodes.
LEAF = -1

# Splits are selected in batches of nodes whose histograms total about this many entries, so they fit in the CPU cache.
_COUNTS_AT_ONCE = 1 << 16

# Input values are counted in batches of about this size for the same reason.
_VALUES_AT_ONCE = 1 << 16

# Nodes with at least this many rows are counted individually, feature by feature, which is much cheaper per row.
_LARGE_NODE = 1500


@dataclass
class Tree:
    """Node-indexed arrays. Bins <= `cut` go to node `left`, the rest to `left` + 1. `share` is the class 1 fraction."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    share: np.ndarray

    @classmethod
    def root(cls, share: float = 0.0) -> "Tree":
        return cls(
            np.array([LEAF], np.int32),
            np.zeros(1, np.uint8),
            np.zeros(1, np.int32),
            np.array([share]),
        )

    def split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        cuts: np.ndarray,
        child_values: np.ndarray,
    ) -> np.ndarray:
        """Add two children to each of `nodes`, store `child_values` in `share`, and return the child indices."""
        children = len(self.share) + np.arange(2 * len(nodes))
        self.feature[nodes], self.cut[nodes], self.left[nodes] = (
            features,
            cuts,
            children[::2],
        )
        self.feature = np.append(self.feature, np.full(len(children), LEAF, np.int32))
        self.cut, self.left = (
            np.append(old, np.zeros(len(children), old.dtype))
            for old in (self.cut, self.left)
        )
        self.share = np.append(self.share, child_values)
        return children

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        node_ids = np.zeros(bins.shape[1], np.int32)
        rows = np.arange(bins.shape[1])
        while len(rows := rows[self.feature[node_ids[rows]] != LEAF]):
            nodes = node_ids[rows]
            node_ids[rows] = self.left[nodes] + (
                bins[self.feature[nodes], rows] > self.cut[nodes]
            )
        return node_ids


def sample_candidate_features(
    rng: np.random.Generator, n_nodes: int, width: int
) -> np.ndarray:
    """Sample ceil(sqrt(`width`)) features without replacement for each node, returning one column per node."""
    n_candidates = math.ceil(math.sqrt(width))
    return (
        rng.random((n_nodes, width), np.float32)
        .argpartition(n_candidates - 1)[:, :n_candidates]
        .T.copy()
    )


def class_counts(
    values: Iterable[np.ndarray], groups: np.ndarray, copies: np.ndarray, n: int
) -> Iterator[np.ndarray]:
    """Sum the row weights `copies` by bin, class and node for each feature. `groups` is class * `n` + node."""
    for column in values:
        yield np.bincount(
            column * np.intp(2 * n) + groups, copies, BINS * 2 * n
        ).reshape(BINS, 2, n)


def best_splits(
    counts: np.ndarray, tried: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's feature (or `LEAF`) and threshold with the highest Gini gain, and counts by child and class.

    `counts` is indexed by candidate feature, bin, class and node.
    """
    nodes = np.arange(tried.shape[1])
    cumsum = counts.transpose(1, 2, 0, 3).astype(float, order="C")
    for lower, upper in pairwise(cumsum):
        upper += lower
    totals = cumsum[-1]
    n_left = cumsum[:, 0] * weights[0] + cumsum[:, 1] * weights[1]
    # For two classes this equals the impurity decrease, up to a constant factor per node.
    gains = (cumsum[:, 1] * totals[0] - cumsum[:, 0] * totals[1]) ** 2 / np.maximum(
        n_left * (n_left[-1] - n_left), 1e-9
    )
    best = gains.max(axis=0).argmax(axis=0)
    cuts = gains[:, best, nodes].argmax(axis=0)
    left_counts = cumsum[cuts, :, best, nodes]
    child_counts = np.stack(
        [left_counts, totals[:, best, nodes].T - left_counts], axis=1
    )
    return (
        np.where(gains[cuts, best, nodes] > 0, tried[best, nodes], LEAF),
        cuts,
        child_counts,
    )


def weighted_positive_fraction(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted fraction of class 1. The last axis of `counts` is the class."""
    weighted = counts * weights
    return weighted[..., 1] / np.maximum(weighted.sum(axis=-1), 1e-9)


def grow_branch(
    bins: np.ndarray,
    labels: np.ndarray,
    copies: np.ndarray,
    weights: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> Tree:
    """Grow a subtree level by level until its nodes are pure or it reaches `depth` levels.

    Rows stay sorted by node. Each feature value is encoded as 2 * bin + label.
    """
    rows = np.flatnonzero(copies)
    codes = np.add(bins, bins, order="C")
    codes += labels.astype(np.uint8)
    tree = Tree.root(
        weighted_positive_fraction(np.bincount(labels, copies, 2), weights)
    )
    nodes = np.zeros(1, np.intp)
    sizes = np.array([len(rows)])
    copies = None if (copies == 1).all() else copies
    for _ in range(depth):
        if not len(rows):
            break
        candidates = sample_candidate_features(rng, len(nodes), len(bins))
        bounds = np.append(0, sizes.cumsum())
        batch_size = max(_COUNTS_AT_ONCE // (BINS * 2 * len(candidates)), 1)
        results = []
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, min(start + batch_size, len(nodes)))
            batch_rows = rows[bounds[start] : bounds[batch.stop]]
            splits = best_splits(
                _compute_node_histograms(
                    codes, copies, batch_rows, sizes[batch], candidates[:, batch]
                ),
                candidates[:, batch],
                weights,
            )
            results.append(
                (
                    *splits,
                    *_partition_child_rows(codes, batch_rows, sizes[batch], *splits),
                )
            )
        features, cuts, child_counts, is_impure, rows, sizes = map(
            np.concatenate, zip(*results)
        )
        is_split = features != LEAF
        children = tree.split(
            nodes[is_split],
            features[is_split],
            cuts[is_split],
            weighted_positive_fraction(child_counts[is_split], weights),
        )
        nodes = children[is_impure[is_split].ravel()]
    return tree


def _compute_node_histograms(
    codes: np.ndarray,
    copies: np.ndarray | None,
    rows: np.ndarray,
    sizes: np.ndarray,
    tried: np.ndarray,
) -> np.ndarray:
    """Build histograms for `best_splits` from `rows` grouped into nodes of `sizes`. `copies=None` means weight 1."""
    is_large = sizes >= _LARGE_NODE
    ends = sizes.cumsum()
    counts = _counts_together(
        codes,
        copies,
        rows[~is_large.repeat(sizes)],
        np.where(is_large, 0, sizes),
        tried,
    )
    for node in np.flatnonzero(is_large):
        node_rows = rows[ends[node] - sizes[node] : ends[node]]
        row_weights = None if copies is None else copies.take(node_rows)
        counts[:, :, node].T[:] = [
            np.bincount(codes[feature].take(node_rows), row_weights, 2 * BINS)
            for feature in tried[:, node]
        ]
    return counts.reshape(BINS, 2, *tried.shape).transpose(2, 0, 1, 3)


def _counts_together(
    codes: np.ndarray,
    copies: np.ndarray | None,
    rows: np.ndarray,
    sizes: np.ndarray,
    tried: np.ndarray,
) -> np.ndarray:
    """Build histograms for many small nodes at once, indexed by code, candidate feature and node."""
    key_dtype = np.min_scalar_type(BINS * 2 * tried.size - 1).type
    node_ids = np.arange(len(sizes), dtype=key_dtype).repeat(sizes)
    feature_offsets = tried * codes.shape[1]
    key_offsets = np.arange(0, tried.size, len(sizes), key_dtype)[:, None]
    counts = np.zeros(BINS * 2 * tried.size)
    batch_size = max(_VALUES_AT_ONCE // len(tried), 1)
    for start in range(0, len(rows), batch_size):
        batch_rows = rows[start : start + batch_size]
        nodes = node_ids[start : start + batch_size]
        flat_indices = feature_offsets.repeat(
            np.bincount(nodes, minlength=len(sizes)), axis=1
        )
        flat_indices += batch_rows
        keys = codes.take(flat_indices) * key_dtype(tried.size)
        keys += nodes
        keys += key_offsets
        row_weights = (
            None if copies is None else np.tile(copies.take(batch_rows), len(tried))
        )
        counts += np.bincount(keys.ravel(), row_weights, len(counts))
    return counts.reshape(-1, *tried.shape)


def _partition_child_rows(
    codes: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
    features: np.ndarray,
    cuts: np.ndarray,
    sides: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return a mask of the impure children, their rows sorted by child, and their row counts."""
    is_impure = sides.all(axis=2) & (features != LEAF)[:, None]
    right = codes.take((features * codes.shape[1]).repeat(sizes) + rows) > (
        2 * cuts + 1
    ).astype(np.uint8).repeat(sizes)
    child_ids = (
        np.arange(0, is_impure.size, 2, np.min_scalar_type(is_impure.size)).repeat(
            sizes
        )
        + right
    )
    sizes = np.bincount(child_ids, minlength=is_impure.size)
    return (
        is_impure,
        rows.take(child_ids.argsort(kind="stable"))[is_impure.repeat(sizes)],
        sizes[is_impure.ravel()],
    )
