"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook, so K centroids per half give K x K cells. A query probes cells
in order of the summed distance to their two centroids until it has enough candidates, which are then reranked by exact
distance. The candidate count is calibrated against a brute-force search to reach the requested recall.

Rows are dropped if the id is null, or if the vector is null, all zeros, not of the most common dimension, or contains
a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
columns are ignored, and empty input returns no rows.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainloom.functions.arrow import flatten, split_bytes, to_matrix
from rainloom.llm.rows import stream_rows
from rainloom.workspace import materialize

ENTRIES_PER_CELL = 4
SAMPLE_PER_CENTROID = 32
LLOYD_PASSES = 12
CALIBRATION_QUERIES = 200
BLOCK_ROWS = 1024
SHARDS_PER_CORE = 4
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 256, 65_536

# Rows shuffled to a shard: an index entry with its cell, or a query with the cells to probe. Arrays are raw bytes.
PROBE_COLUMNS = ["shard", "id", "vector", "cells"]
PROBE_SCHEMA = "shard long, id long, vector binary, cells binary"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. Cell i * K + j pairs centroid i of `first` with centroid j of `second`."""

    first: np.ndarray
    second: np.ndarray

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _squared_distances(vectors[:, :half], self.first), _squared_distances(
            vectors[:, half:], self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of summed distance, keeping only the search frontier in the heap."""
        first, second = (half[0] for half in self.distances(vector[None]))
        rows = np.argsort(first, kind="stable")
        columns = np.argsort(second, kind="stable")
        first = first[rows].tolist()
        second = second[columns].tolist()
        rows = rows.tolist()
        columns = columns.tolist()
        frontier = [(first[0] + second[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (first[i + 1] + second[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Index with `entries` (id, vector, cell) on shared storage and the small codebooks and cell sizes in memory."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        sample_rows: int = 32_768,
    ) -> "MultiIndex":
        """Index all valid rows. `sample_rows` limits both the training sample and the size of the codebooks."""
        valid_df = materialize(_get_valid_vectors(vectors, id_column, vector_column))
        most_common = (
            valid_df.groupBy(F.size("vector").alias("width"))
            .count()
            .orderBy(F.desc("count"), "width")
            .first()
        )
        dim, count = most_common or (0, 0)
        rows = valid_df.filter(F.size("vector") == dim)
        sample = to_matrix(_sample(rows, sample_rows)["vector"])
        n_centroids = max(
            1,
            min(
                math.isqrt(count // ENTRIES_PER_CELL),
                sample_rows // SAMPLE_PER_CENTROID,
            ),
        )
        codebooks = Codebooks(
            *(_k_means(half, n_centroids) for half in np.hsplit(sample, [dim // 2]))
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _split_batches(batches):
                yield block.append_column(
                    "cell", pa.array(codebooks.cells(to_matrix(block["vector"])))
                )

        entries = materialize(
            rows.mapInArrow(assign_cells, "id long, vector array<double>, cell long")
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.n_cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, codebooks, cell_sizes)

    def candidates_for(self, recall: float, k: int) -> int:
        """Estimate the number of candidates per query needed to reach the given `recall` at `k`.

        Ground truth for CALIBRATION_QUERIES indexed rows is computed in a single pass over all entries.
        """
        sample = _sample(self.entries, CALIBRATION_QUERIES)
        query_vectors = dict(zip(sample["id"].to_pylist(), to_matrix(sample["vector"])))

        def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["id"].to_numpy()
                cells = batch["cell"].to_numpy()
                matrix = to_matrix(batch["vector"])
                for query_id, vector in query_vectors.items():
                    top_k, distances = _rerank(
                        matrix, ids, np.flatnonzero(ids != query_id), vector, k
                    )
                    neighbours = {
                        "id": ids[top_k],
                        "distance": distances,
                        "cell": cells[top_k],
                    }
                    yield pa.record_batch(
                        {"query_id": np.full(len(top_k), query_id), **neighbours}
                    )

        ground_truth = _select_top_k(
            self.entries.mapInArrow(
                brute_force, "query_id long, id long, distance double, cell long"
            ),
            k,
        )
        required_candidates = []
        for query_id, cells in (
            ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
        ):
            cell_distances = np.add.outer(
                *self.codebooks.distances(query_vectors[query_id][None])
            )
            probe_order = np.argsort(cell_distances, axis=None, kind="stable")
            entries_before = np.empty_like(self.cell_sizes)
            entries_before[probe_order] = (
                np.cumsum(self.cell_sizes[probe_order]) - self.cell_sizes[probe_order]
            )
            required_candidates += (entries_before[cells] + 1).tolist()
        return int(np.quantile(required_candidates or [0], recall, method="higher"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_candidates: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_rows: int | None = None,
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours among at least `n_candidates` entries.

        The output columns are `query_id`, 1-based `rank`, `id` and Euclidean `distance`. An entry with the query's own
        id is skipped, and ties go to the smaller id. Cells are concatenated and split into shards of about
        `shard_rows` rows, so even a single skewed cell is spread across tasks. Each task loads one shard at a time
        and streams the queries that probe its cells.
        """
        codebooks = self.codebooks
        sizes = self.cell_sizes
        min_candidates = max(n_candidates, k + 1)
        offsets = np.cumsum(sizes) - sizes
        dim = codebooks.first.shape[1] + codebooks.second.shape[1]
        target_shard_rows = int(sizes.sum()) // (
            SHARDS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        shard_rows = shard_rows or min(
            max(target_shard_rows, MIN_SHARD_ROWS), MAX_SHARD_ROWS
        )
        # Set the partition count explicitly: Spark sizes partitions by bytes, which underestimates the compute cost.
        num_partitions = 1 + int(sizes.sum()) // shard_rows

        def shard_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = batch["cell"].to_numpy()
                shards = (
                    offsets[cells] + batch["spread"].to_numpy() % sizes[cells]
                ) // shard_rows
                bounds = np.arange(len(batch) + 1)
                vector_bytes = split_bytes(flatten(batch["vector"]), bounds * dim)
                yield pa.record_batch(
                    [shards, batch["id"], vector_bytes, split_bytes(cells, bounds)],
                    PROBE_COLUMNS,
                )

        def route_queries(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                vector = np.array(row["vector"])
                for shard, cells in _assign_probes_to_shards(
                    codebooks.traverse(vector),
                    sizes,
                    offsets,
                    min_candidates,
                    shard_rows,
                ).items():
                    yield dict(
                        zip(
                            PROBE_COLUMNS,
                            (
                                shard,
                                row["id"],
                                vector.tobytes(),
                                np.array(cells).tobytes(),
                            ),
                        )
                    )

        sharded_entries = self.entries.withColumn(
            "spread", F.xxhash64("id")
        ).mapInArrow(shard_entries, PROBE_SCHEMA)
        valid_queries = _get_valid_vectors(queries, id_column, vector_column).filter(
            F.size("vector") == dim
        )
        probes = stream_rows(
            valid_queries.repartition(num_partitions, "id"), route_queries, PROBE_SCHEMA
        )
        combined = sharded_entries.withColumn("is_query", F.lit(False)).unionByName(
            probes.withColumn("is_query", F.lit(True))
        )
        partitioned = combined.repartition(
            num_partitions, "shard"
        ).sortWithinPartitions("shard", "is_query")
        shard_results = stream_rows(
            partitioned,
            lambda rows: _search_shards(rows, k),
            "query_id long, id long, distance double",
        )
        return _select_top_k(shard_results, k).select(
            "query_id", "rank", "id", "distance"
        )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index `vectors` and search for `queries`, with the candidate count calibrated to reach `recall`."""
    index = MultiIndex.build(vectors, id_column, vector_column)
    return index.search(
        queries, k, index.candidates_for(recall, k), id_column, vector_column
    )


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    rows = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample(df: DataFrame, size: int) -> pa.Table:
    """Sample up to `size` rows deterministically, regardless of partitioning."""
    modulus = max(1, df.count() // (2 * size))
    return (
        df.filter(F.pmod(F.hash("id"), F.lit(modulus)) == 0)
        .orderBy(F.xxhash64("id"), "id")
        .limit(size)
        .toArrow()
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:k]
    for _ in range(LLOYD_PASSES):
        blocks = np.array_split(points, math.ceil(len(points) / BLOCK_ROWS))
        labels = np.concatenate(
            [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _assign_probes_to_shards(
    cells: Iterator[int],
    sizes: np.ndarray,
    offsets: np.ndarray,
    enough: int,
    shard_rows: int,
) -> dict:
    """Take `cells` until their total entry count reaches `enough`, and group them by the shards they overlap."""
    cells_by_shard = {}
    for cell in cells:
        if size := sizes.item(cell):
            offset = offsets.item(cell)
            for shard in range(
                offset // shard_rows, (offset + size - 1) // shard_rows + 1
            ):
                cells_by_shard.setdefault(shard, []).append(cell)
            if (enough := enough - size) <= 0:
                break
    return cells_by_shard


def _search_shards(rows: Iterator[dict], k: int) -> Iterator[dict]:
    """Yield each query's top `k` entries per shard. `rows` must be sorted by shard, with entries before queries."""
    loaded_shard = None
    for (shard, is_query), group in groupby(rows, itemgetter("shard", "is_query")):
        if not is_query:
            ids, vectors, cells = zip(*map(itemgetter("id", "vector", "cells"), group))
            ids = np.array(ids)
            cells = np.frombuffer(b"".join(cells), np.int64)
            loaded_shard = shard
            matrix = np.frombuffer(b"".join(vectors)).reshape(len(ids), -1)
        elif shard == loaded_shard:
            for query in group:
                is_candidate = np.isin(
                    cells, np.frombuffer(query["cells"], np.int64)
                ) & (ids != query["id"])
                top_k, distances = _rerank(
                    matrix,
                    ids,
                    np.flatnonzero(is_candidate),
                    np.frombuffer(query["vector"]),
                    k,
                )
                for neighbour_id, distance in zip(
                    ids[top_k].tolist(), distances.tolist()
                ):
                    yield {
                        "query_id": query["id"],
                        "id": neighbour_id,
                        "distance": distance,
                    }


def _rerank(
    matrix: np.ndarray, ids: np.ndarray, indices: np.ndarray, vector: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and exact distances of the `k` rows nearest to `vector` among `indices`."""
    differences = matrix[indices] - vector
    distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
    shortlist = np.flatnonzero(
        distances
        <= (np.partition(distances, k - 1)[k - 1] if len(indices) > k else np.inf)
    )
    top_k = shortlist[np.lexsort((ids[indices[shortlist]], distances[shortlist]))[:k]]
    return indices[top_k], distances[top_k]


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
