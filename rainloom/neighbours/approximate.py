"""An approximate nearest-neighbour join whose cost per query is nearly independent of the number of candidates.

Candidates are clustered into as many small, fixed-size cells as needed, and each query is compared only with the
members of its nearest cells. Cells are fitted in Spark and stored as a DataFrame. Finding a row's nearest cells is the
same problem on a table `CELL_ROWS` times smaller, so it is solved recursively until an exact search is feasible.
Cells are grouped into zones, and a query is shuffled once per zone, regardless of how many cells it probes there.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.functions.arrow import (
    flatten,
    join_bytes,
    build_output_schema,
    split_bytes,
    split_lists,
    to_matrix,
)
from rainloom.functions.sql import add_columns, aggregate, over, select
from rainloom.matrix import FEATURES, MAX_SAMPLED_VALUES, ROW_ID
from rainloom.neighbours.join import (
    NEIGHBOURS,
    VALUES_PER_TASK,
    nearest_neighbours,
    ranked,
)
from rainloom.neighbours.probe import Zone
from rainloom.workspace import materialize

log = logging.getLogger(__name__)

CELL_ROWS = 16
EXACT_CELLS = 16_384
ZONE_VALUES = 2 * VALUES_PER_TASK

_TRIAL_QUERIES = 400
_FIRST_TRIAL_PROBES = 128
_ROUTING_RECALL = 0.95
_PROBES_PER_TASK = 5_000_000
_ROUTED_SCHEMA = "row_id bigint, vector binary, cells array<bigint>, zone int"


@dataclass(frozen=True)
class CellIndex:
    """An inverted file (IVF) index.

    members: the candidates with their assigned `cell`.
    centres: the cell centroids, as rows of id and features.
    """

    members: DataFrame
    centres: DataFrame
    exact_cells: int

    @classmethod
    def fit(
        cls, candidates: DataFrame, k: int, exact_cells: int = EXACT_CELLS
    ) -> "CellIndex":
        """Run one k-means iteration seeded by sampled candidates. Up to `exact_cells` cells are searched exactly."""
        # Among duplicate candidates, only the `k` with the smallest ids can ever be selected.
        numbered_df = select(
            candidates,
            [ROW_ID, FEATURES],
            {"copy": f"row_number() {over([FEATURES], ROW_ID)}"},
        )
        df = materialize(numbered_df.filter(f"copy <= {k}").drop("copy"))
        count, min_id = df.selectExpr("count(*)", f"coalesce(min({ROW_ID}), 0)").first()
        seeds = df.filter(
            f"pmod(xxhash64({ROW_ID}, {count}), {CELL_ROWS}) = 0 OR {ROW_ID} = {min_id}"
        )
        assignments = _with_cells(df, seeds, 1, exact_cells)
        members = materialize(
            select(assignments, [ROW_ID, FEATURES], {"cell": "cells[0]"})
        )
        centre = vector_to_array(Summarizer.mean(array_to_vector(FEATURES))).alias(
            FEATURES
        )
        return cls(
            members,
            materialize(members.groupBy(F.col("cell").alias(ROW_ID)).agg(centre)),
            exact_cells,
        )

    def visits(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return each query's `probes` nearest cells as `row_id`, `rank_no` and `cell`."""
        routed_df = _with_cells(queries, self.centres, probes, self.exact_cells)
        exploded_df = routed_df.selectExpr(ROW_ID, "posexplode(cells) AS (place, cell)")
        return select(exploded_df, [ROW_ID], {"rank_no": "place + 1", "cell": "cell"})

    def probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many cells to probe to reach `recall`, using an exact search on a sample of queries."""
        sample_queries = materialize(
            queries.orderBy(F.xxhash64(ROW_ID)).limit(_TRIAL_QUERIES)
        )
        assignments = select(self.members, ["cell"], {"neighbour_id": ROW_ID})
        exact_neighbours = nearest_neighbours(sample_queries, self.members, k)
        ground_truth = materialize(
            exact_neighbours.join(assignments, "neighbour_id").select(ROW_ID, "cell")
        )
        probes = max(_FIRST_TRIAL_PROBES, k)
        while True:
            cell_ranks = ground_truth.join(
                self.visits(sample_queries, probes), [ROW_ID, "cell"], "left"
            ).collect()
            required_probes = np.quantile(
                [row.rank_no or np.inf for row in cell_ranks] or [1],
                recall,
                method="higher",
            )
            if required_probes <= probes:
                # Cells are never empty, so probing `k` cells guarantees `k` neighbours.
                return max(int(required_probes), k)
            probes *= 4

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find each query's `k` nearest neighbours in its `probes` nearest cells.

        Each zone is replicated and its queries are salted across the replicas to avoid skew.
        """
        zones = math.ceil(_count_rows_and_values(self.members)[1] / ZONE_VALUES) or 1
        tasks = max(
            queries.count() * probes / _PROBES_PER_TASK,
            queries.sparkSession.sparkContext.defaultParallelism,
        )
        n_replicas = math.ceil(tasks / zones)

        def assign_tasks(df: DataFrame, is_query: bool, salt_expr: str) -> DataFrame:
            df = add_columns(
                df.mapInArrow(partial(_route_to_zones, zones=zones), _ROUTED_SCHEMA),
                {"lane": salt_expr},
            )
            task_expr = f"int(zone * {n_replicas} + lane)"
            return select(
                df,
                [ROW_ID, "vector", "cells"],
                {"is_query": str(is_query), "task": task_expr},
            )

        members = select(self.members, [ROW_ID, FEATURES], {"cells": "array(cell)"})
        routed_queries = _with_cells(queries, self.centres, probes, self.exact_cells)
        df = assign_tasks(
            members, False, f"explode(sequence(0, {n_replicas - 1}))"
        ).union(
            assign_tasks(
                routed_queries, True, f"pmod(xxhash64({ROW_ID}), {n_replicas})"
            )
        )
        df = df.repartitionById(zones * n_replicas, "task").sortWithinPartitions(
            "is_query", F.col("cells")[0], ROW_ID
        )
        return ranked(
            df.mapInArrow(
                partial(_search_zone, k=k),
                "row_id bigint, neighbour_id bigint, distance double",
            ),
            k,
        )


def approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame | None = None,
    k: int = NEIGHBOURS,
    recall: float = 0.9,
    exact_cells: int = EXACT_CELLS,
) -> DataFrame:
    """Approximate `nearest_neighbours`, finding roughly the fraction `recall` of the true neighbours.

    Every query still gets `k` neighbours, with exact distances.
    """
    queries = queries.select(ROW_ID, FEATURES)
    if candidates is None:
        neighbours = approximate_neighbours(
            queries, queries, k + 1, recall, exact_cells
        )
        return ranked(neighbours.filter(f"neighbour_id != {ROW_ID}").drop("rank_no"), k)
    index = CellIndex.fit(candidates, k, exact_cells)
    probes = index.probes_for(queries, k, recall)
    log.info("Each query looks into %d cells", probes)
    return index.search(queries, k, probes)


def get_neighbour_join(recall: float | None) -> Callable[..., DataFrame]:
    """Return the exact join if `recall` is None, otherwise the approximate join with that target recall."""
    return (
        nearest_neighbours
        if recall is None
        else partial(approximate_neighbours, recall=recall)
    )


def _count_rows_and_values(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the total number of feature values."""
    return rows.selectExpr("count(*)", f"coalesce(sum(size({FEATURES})), 0)").first()


def _with_cells(
    rows: DataFrame, centres: DataFrame, n_cells: int, exact_cells: int
) -> DataFrame:
    """Return each row's id and features, with the ids of its `n_cells` nearest centres as `cells`, nearest first."""
    rows, (n_centres, n_values) = rows.select(ROW_ID, FEATURES), _count_rows_and_values(
        centres
    )
    if n_centres > max(exact_cells, CELL_ROWS):
        neighbours = approximate_neighbours(
            rows, centres, n_cells, _ROUTING_RECALL, exact_cells
        )
    elif not 0 < n_values <= MAX_SAMPLED_VALUES:
        neighbours = nearest_neighbours(rows, centres, n_cells)
    else:
        return _with_broadcast_cells(rows, centres, n_cells)
    cells_expr = "sort_array(collect_list(struct(rank_no, neighbour_id))).neighbour_id"
    return rows.join(aggregate(neighbours, [ROW_ID], {"cells": cells_expr}), ROW_ID)


def _with_broadcast_cells(
    rows: DataFrame, centres: DataFrame, n_cells: int
) -> DataFrame:
    """Assign cells by broadcasting a bounded set of centres, which avoids shuffling row-centre pairs."""
    table = centres.select(ROW_ID, FEATURES).toArrow()
    sc = rows.sparkSession.sparkContext
    broadcast_centres = sc.broadcast(
        (table[ROW_ID].to_numpy().astype(np.int64), to_matrix(table[FEATURES]))
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zone = Zone(np.zeros_like(broadcast_centres.value[0]), *broadcast_centres.value)
        for batch in batches:
            row_indices = np.arange(len(batch))
            matches = zone.nearest(
                to_matrix(batch[FEATURES]),
                row_indices,
                np.zeros_like(row_indices),
                n_cells,
            )
            query_rows, cells, _ = map(np.concatenate, zip(*matches))
            yield batch.append_column(
                "cells",
                split_lists(cells, query_rows.searchsorted(np.arange(len(batch) + 1))),
            )

    return rows.mapInArrow(
        assign_cells, build_output_schema(rows, rows.columns, "cells array<bigint>")
    )


def _explode_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and cell id of every element of `cells`."""
    return np.arange(len(batch)).repeat(
        batch["cells"].value_lengths().to_numpy()
    ), flatten(batch["cells"])


def _route_to_zones(
    batches: Iterator[pa.RecordBatch], zones: int
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per zone containing any of its `cells`, keeping only the cells in that zone."""
    for batch in batches:
        ids = batch[ROW_ID].to_numpy().astype(np.int64)
        vectors = to_matrix(batch[FEATURES])
        row_indices, cells = _explode_cells(batch)
        zone_ids = (
            (cells.astype(np.uint64) * 0x9E3779B97F4A7C15 >> 32) % zones
        ).astype(np.int32)
        order = zone_ids.argsort(kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(zone_ids[order])) + 1):
            rows, offsets = np.unique(row_indices[group], return_index=True)
            columns = {
                ROW_ID: ids[rows],
                "vector": split_bytes(
                    vectors[rows].astype(float),
                    np.arange(len(rows) + 1) * vectors.shape[1],
                ),
                "cells": split_lists(cells[group], np.append(offsets, len(group))),
                "zone": zone_ids[group[offsets]],
            }
            yield pa.record_batch(columns)


def _search_zone(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest members among the cells it probes in one zone.

    Members must precede queries in the input and be sorted by cell.
    """
    members, zone = [], None
    for batch in batches:
        ids, values, (row_indices, cells) = (
            batch[ROW_ID].to_numpy(),
            join_bytes(batch["vector"]),
            _explode_cells(batch),
        )
        vectors = values.reshape(len(batch), len(values) // len(batch))
        if n_members := len(batch) - batch["is_query"].true_count:
            members.append((cells[:n_members], ids[:n_members], vectors[:n_members]))
        if n_members < len(batch):
            zone = zone or Zone(*map(np.concatenate, zip(*members)))
            members = []
            for rows, neighbours, distances in zone.nearest(
                vectors, row_indices[n_members:], cells[n_members:], k
            ):
                yield pa.record_batch(
                    [ids[rows], neighbours, distances],
                    names=[ROW_ID, "neighbour_id", "distance"],
                )
