"""Exact k-nearest-neighbour join between two DataFrames of `row_id` and finite `features`.

Each candidate is assigned to one cell, and cells are grouped into zones. A query is routed only to zones with
a cell that could contain one of its neighbours. To handle skew from duplicate rows or hot regions, a zone's
candidates are sharded when they are too large for one task, and its queries are sharded when there are many.
Spark then merges the per-task results into the global top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainloom.functions.arrow import split_bytes, split_lists, to_matrix
from rainloom.functions.sql import add_columns, aggregate, array
from rainloom.matrix import FEATURES, ROW_ID, sample_features
from rainloom.neighbours.cells import Cells, sample_size
from rainloom.neighbours.scan import QUERY_BATCH_SIZE, scan
from rainloom.operators.ranks import rank_with_ties
from rainloom.sources.tables import create_local_dataframe

NEIGHBOURS = 5

# Target number of candidate feature values held in memory per task. A task may hold up to twice as many.
VALUES_PER_TASK = 6_000_000

# Minimum and maximum multiplications per task. Below the minimum, a task is not worth its startup overhead.
_TASK_COST_BOUNDS = (2e8, 5e11)
_SAMPLED_QUERIES = 400
_PAIRS_SCHEMA = "row_id bigint, neighbour_id bigint, distance double"


@dataclass(frozen=True)
class _Side:
    """One side of a join, with its row count and a bounded, deterministic sample."""

    rows: DataFrame
    count: int
    sample: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, n_samples: int | None = None) -> "_Side":
        df = df.select(ROW_ID, FEATURES)
        count, n_features = df.selectExpr(
            "count(*)", f"coalesce(max(size({FEATURES})), 0)"
        ).first()
        return cls(
            df,
            count,
            sample_features(df, count, n_features, n_samples or sample_size(count)),
        )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame | None = None,
    k: int = NEIGHBOURS,
    task_values: int = VALUES_PER_TASK,
) -> DataFrame:
    """Find each query's exact `k` nearest candidates. Without `candidates`, self-join and exclude self-matches.

    Returns `row_id`, `rank_no`, `neighbour_id` and `distance`. Distance ties are broken by the smaller id.
    """
    if candidates is None:
        side = _Side.of(queries)
        query_side = replace(side, sample=side.sample[:_SAMPLED_QUERIES])
        return ranked(
            _find_candidate_pairs(query_side, side, k + 1, task_values).filter(
                f"neighbour_id != {ROW_ID}"
            ),
            k,
        )
    return ranked(
        _find_candidate_pairs(
            _Side.of(queries, _SAMPLED_QUERIES), _Side.of(candidates), k, task_values
        ),
        k,
    )


def ranked(pairs: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest pairs for each query, with their `rank_no`."""
    ranked_df = rank_with_ties(pairs, [ROW_ID], "distance", "neighbour_id")
    return ranked_df.filter(f"rank_no <= {k}").select(
        ROW_ID, "rank_no", "neighbour_id", "distance"
    )


def _find_candidate_pairs(
    queries: _Side, candidates: _Side, k: int, task_values: int
) -> DataFrame:
    if not (queries.count and candidates.count):
        return create_local_dataframe(queries.rows.sparkSession, [], _PAIRS_SCHEMA)
    cells = Cells.fit(candidates.sample, k)
    query_df = add_columns(queries.rows, {"radius": "double(NULL)"})
    if candidates.count * cells.pivots.shape[1] > task_values:
        # With multiple zones, search each query's home cell first to get a radius that prunes the other zones.
        home_pairs = _search(
            replace(queries, rows=query_df),
            candidates,
            replace(cells, home_only=True),
            task_values,
        )
        radius = f"IF(count(*) = {k}, max(distance), NULL)"
        query_df = queries.rows.join(
            aggregate(ranked(home_pairs, k), [ROW_ID], {"radius": radius}),
            ROW_ID,
            "left",
        )
    return _search(replace(queries, rows=query_df), candidates, cells, task_values)


def _plan_zones(
    queries: _Side, candidates: _Side, cells: Cells, task_values: int
) -> tuple[np.ndarray, ...]:
    """Return each zone's first cell and its candidate and query shard counts, estimated from the samples."""
    n_features = max(cells.pivots.shape[1], 1)
    cell_sizes = (
        np.array([len(a) for a in cells.anchors])
        * candidates.count
        / len(candidates.sample)
        * n_features
    )
    costs = cell_sizes * cells.visits(queries.sample)[2].mean(axis=0) * queries.count
    zone_starts = np.unique(
        (cell_sizes.cumsum() - cell_sizes) // task_values, return_index=True
    )[1]
    candidate_shards = np.maximum(
        np.add.reduceat(cell_sizes, zone_starts) // task_values, 1
    )
    task_cost = np.clip(
        costs.sum() / queries.rows.sparkSession.sparkContext.defaultParallelism,
        *_TASK_COST_BOUNDS,
    )
    query_shards = np.maximum(
        np.round(np.add.reduceat(costs, zone_starts) / candidate_shards / task_cost), 1
    )
    return zone_starts, candidate_shards.astype(int), query_shards.astype(int)


def _count_query_groups(queries: _Side, cells: Cells) -> np.ndarray:
    """Return the number of query groups per cell. A group is pruned as one batch, so only hot cells are split."""
    sample_counts = np.bincount(
        cells.homes(queries.sample), minlength=len(cells.pivots)
    )
    return (
        np.maximum(sample_counts - 1, 0)
        * queries.count
        // (len(queries.sample) * QUERY_BATCH_SIZE)
        + 1
    )


def _search(
    queries: _Side, candidates: _Side, cells: Cells, task_values: int
) -> DataFrame:
    """Return each query's `k` nearest candidates from every task it is routed to."""
    zone_starts, grid_rows, grid_cols = _plan_zones(
        queries, candidates, cells, task_values
    )
    # Broadcast only the fields, as executors may not be able to import the class.
    cells_bc = queries.rows.sparkSession.sparkContext.broadcast(vars(cells))

    def assign_zones(df: DataFrame, is_query: bool) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _route_to_zones(batch, Cells(**cells_bc.value), zone_starts, is_query)
                for batch in batches
            )

        df = df.mapInArrow(
            route_batches,
            "id bigint, vector binary, cell int, reach double, zones array<int>",
        )
        return df.selectExpr(
            "id",
            "vector",
            "cell",
            "reach",
            f"{is_query} AS is_query",
            "explode(zones) AS zone",
        )

    # A zone's tasks form a grid. Each candidate is replicated across one grid row, each query across one column.
    n_tasks = grid_rows * grid_cols
    offset, n_rows, n_cols = (
        f"{array(map(str, v))}[zone]"
        for v in (n_tasks.cumsum() - n_tasks, grid_rows, grid_cols)
    )
    df = assign_zones(candidates.rows, False).unionByName(
        assign_zones(queries.rows, True)
    )
    df = add_columns(
        df, {"copy": f"explode(sequence(0, IF(is_query, {n_rows}, {n_cols}) - 1))"}
    )
    group = f"cell + pmod(hash(id), {array(map(str, _count_query_groups(queries, cells)))}[cell])"
    row_idx = f"IF(is_query, copy, pmod(hash(id), {n_rows}))"
    col_idx = f"IF(is_query, pmod({group}, {n_cols}), copy)"
    df = add_columns(df, {"task": f"{offset} + {row_idx} * {n_cols} + {col_idx}"}).drop(
        "zone", "copy"
    )
    df = df.repartitionById(int(n_tasks.sum()), "task").sortWithinPartitions(
        "is_query", "cell", "id"
    )
    return df.mapInArrow(
        lambda batches: scan(batches, Cells(**cells_bc.value)), _PAIRS_SCHEMA
    )


def _route_to_zones(
    batch: pa.RecordBatch, cells: Cells, zone_starts: np.ndarray, is_query: bool
) -> pa.RecordBatch:
    """Assign each row its cell and target zones: a candidate's own zone, or every zone a query must search."""
    vectors = to_matrix(batch[FEATURES])
    row_offsets = np.arange(len(batch) + 1)
    if is_query:
        home_cells, radii, probe_mask = cells.visits(
            vectors, batch["radius"].to_numpy(zero_copy_only=False)
        )
        rows, zones = np.nonzero(
            np.logical_or.reduceat(probe_mask, zone_starts, axis=1)
        )
        list_offsets = rows.searchsorted(row_offsets)
    else:
        home_cells = cells.homes(vectors)
        radii = np.zeros(len(batch))
        list_offsets = row_offsets
        zones = zone_starts.searchsorted(home_cells, "right") - 1
    columns = {
        "id": batch[ROW_ID],
        "vector": split_bytes(vectors, row_offsets * vectors.shape[1]),
        "cell": home_cells.astype(np.int32),
        "reach": radii,
        "zones": split_lists(zones.astype(np.int32), list_offsets),
    }
    return pa.record_batch(columns)
