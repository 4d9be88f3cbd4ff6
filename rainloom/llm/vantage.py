"""Exact Hamming-distance range search over 64-bit fingerprints using vantage-point trees.

Each tree node splits fingerprints by their distance d to a vantage point: the outer branch takes d > threshold,
and the inner branch d <= threshold + radius. By the triangle inequality, d differs by at most `radius` for two
fingerprints within `radius` of each other, so one branch contains both and no cross-branch comparison is needed.
The top levels partition fingerprints into overlapping shards, and each shard's task builds its own subtree.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEAF_SIZE = 256
MIN_SHARD_SIZE = 2048
MAX_SHARD_SIZE = 4_000_000
SAMPLE_PER_SHARD = 64
VANTAGE_TRIALS = 16

# Fraction of a node's points in its larger branch. The search stops at the target; a split must be below the maximum.
TARGET_SPLIT_RATIO = 0.65
MAX_SPLIT_RATIO = 0.85

# A shard id, or (vantage point, threshold, inner branch, outer branch).
Tree = int | tuple


def find_near_pairs(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return all node pairs (`a`, `b`) whose fingerprints differ in at most `radius` bits.

    Each input row needs a `node` and a unique `fingerprint`. In each pair, `a` has the smaller fingerprint.
    """

    def find_pairs(points: np.ndarray) -> np.ndarray:
        return np.hstack(
            [np.empty((2, 0), int), *_find_pairs_within_radius(points, radius)]
        )

    return _search_shards(fingerprints, radius, shard_size, find_pairs).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as `find_near_pairs`.

    Each shard emits at most one edge per fingerprint.
    """

    def build_spanning_forest(points: np.ndarray) -> np.ndarray:
        parents = np.arange(len(points))
        for edges in _find_pairs_within_radius(points, radius):
            _union_components(parents, edges)
        non_roots = np.flatnonzero(parents != np.arange(len(points)))
        return np.stack([_find_roots(parents, non_roots), non_roots])

    return _search_shards(fingerprints, radius, shard_size, build_spanning_forest)


def _search_shards(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int | None,
    search_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    tree = _fit_partition_tree(fingerprints, radius, shard_size)

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _assign_shards(tree, batch, radius)

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        return pa.table(
            [
                shard["node"].take(idx)
                for idx in search_fn(shard["fingerprint"].to_numpy())
            ],
            ["a", "b"],
        )

    df = fingerprints.select("node", "fingerprint")
    node_type = fingerprints.schema["node"].dataType
    sharded_df = df.mapInArrow(
        shard_batches, StructType([*df.schema]).add("shard", "long")
    )
    return sharded_df.groupBy("shard").applyInArrow(
        search_shard, StructType().add("a", node_type).add("b", node_type)
    )


def _fit_partition_tree(
    fingerprints: DataFrame, radius: int, shard_size: int | None
) -> Tree:
    """Fit the top tree levels on SAMPLE_PER_SHARD fingerprints per shard. Affects shard balance only, not results."""
    count = fingerprints.count()
    if shard_size is None:
        rows_per_task = (
            count // fingerprints.sparkSession.sparkContext.defaultParallelism
        )
        shard_size = min(max(rows_per_task, MIN_SHARD_SIZE), MAX_SHARD_SIZE)
    if count <= shard_size:
        return 0
    sample_interval = math.ceil(shard_size / SAMPLE_PER_SHARD)
    sample_df = fingerprints.select("fingerprint").filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_interval)) == 0
    )
    rng = np.random.default_rng(0)
    shard_ids = itertools.count()

    def build_tree(points: np.ndarray) -> Tree:
        split = (
            _choose_split(points, radius, rng)
            if len(points) * sample_interval > shard_size
            else None
        )
        if split is None:
            return next(shard_ids)
        return (
            *split,
            *(
                build_tree(points[mask])
                for mask in _branch_masks(points, *split, radius)
            ),
        )

    return build_tree(np.sort(sample_df.toArrow()["fingerprint"].to_numpy()))


def _assign_shards(
    tree: Tree, batch: pa.RecordBatch, radius: int
) -> Iterator[pa.RecordBatch]:
    """Add a `shard` column, emitting each row once per shard it belongs to."""
    if isinstance(tree, int):
        yield batch.append_column("shard", pa.array(np.full(len(batch), tree)))
        return
    vantage, threshold, *branches = tree
    for branch, mask in zip(
        branches,
        _branch_masks(batch["fingerprint"].to_numpy(), vantage, threshold, radius),
    ):
        if mask.any():
            yield from _assign_shards(branch, batch.filter(mask), radius)


def _hamming_distances(points: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((points ^ others).view(np.uint64))


def _branch_masks(
    points: np.ndarray, vantage: int, threshold: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _hamming_distances(points, vantage)
    return distances <= threshold + radius, distances > threshold


def _choose_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> tuple[int, int] | None:
    """Return a vantage point and threshold that keep both branches below MAX_SPLIT_RATIO, or None if not found.

    Trials alternate between data points and random points, because a tight cluster only has a useful spread of
    distances when measured from outside it.
    """
    best_split = None
    best_size = MAX_SPLIT_RATIO * len(points)
    for trial in range(VANTAGE_TRIALS):
        vantage = int(
            rng.integers(-(1 << 63), 1 << 63)
            if trial % 2
            else points[rng.integers(len(points))]
        )
        cumulative_counts = np.bincount(
            _hamming_distances(points, vantage), minlength=65 + radius
        ).cumsum()
        max_branch_sizes = np.maximum(
            cumulative_counts[radius:], len(points) - cumulative_counts[:65]
        )
        if max_branch_sizes.min() < best_size:
            best_split = (vantage, int(max_branch_sizes.argmin()))
            best_size = max_branch_sizes.min()
        if best_size <= TARGET_SPLIT_RATIO * len(points):
            break
    return best_split


def _find_pairs_within_radius(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield the indices of pairs within `radius` as (2, n) arrays. A pair is emitted once per leaf containing it."""
    rng = np.random.default_rng(1)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        subset = points[indices]
        if len(subset) > LEAF_SIZE and (split := _choose_split(subset, radius, rng)):
            stack += [indices[mask] for mask in _branch_masks(subset, *split, radius)]
            continue
        step = max(1, LEAF_SIZE**2 // len(subset))
        for start in range(0, len(subset), step):
            matches = np.flatnonzero(
                _hamming_distances(subset[start : start + step, None], subset[start:])
                <= radius
            )
            pairs = np.stack(np.divmod(matches, len(subset) - start))
            yield indices[start + pairs[:, pairs[0] < pairs[1]]]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        parents[nodes] = roots = parents[roots]
    return roots


def _union_components(parents: np.ndarray, edges: np.ndarray) -> None:
    while edges.size:
        edges = np.sort(_find_roots(parents, edges), axis=0)
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(parents, edges[1], edges[0])
