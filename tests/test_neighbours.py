"""Tests for nearest-neighbour joins and SMOTE against brute-force pairwise distances."""

import numpy as np
import pyarrow as pa
import pytest

from rainloom.functions.arrow import split_bytes
from rainloom.learning import transforms
from rainloom.matrix import FeatureMatrix
from rainloom.neighbours import approximate, join, scan
from rainloom.neighbours.approximate import CellIndex, approximate_neighbours
from rainloom.neighbours.cells import Cells
from rainloom.neighbours.join import nearest_neighbours
from rainloom.queries import matrices
from tests.helpers import assert_close
from tests.learning_data import make_feature_matrix

RNG = np.random.default_rng(5)
POINT_CLOUDS = {
    "blobs": RNG.normal(size=(1500, 3)) + 8 * RNG.integers(0, 3, (1500, 3)),
    "lattice": RNG.integers(0, 9, (1500, 3)) / 10,
    "mostly_copies": np.where(
        RNG.random((1500, 1)) < 0.6, 1.5, RNG.normal(size=(1500, 4))
    ),
    "wild_scales": RNG.standard_cauchy((1500, 4)) ** 3 * [1e-3, 1, 10, 1e3]
    + [0, 0, 1e8, 0],
    "fewer_than_five": RNG.normal(size=(203, 2)),
}


def _table(spark, vectors):
    return make_feature_matrix(spark, vectors, [0] * len(vectors)).rows


def _pairwise_distances(queries, candidates):
    return np.sqrt(((queries[:, None] - candidates) ** 2).sum(axis=2))


def _collect_neighbours(result_df, queries):
    pairs = np.array(sorted(result_df.collect())).reshape(len(queries), -1, 4)
    assert (pairs[:, :, 1] == np.arange(pairs.shape[1]) + 1).all()
    return pairs[:, :, 2].astype(int) - 1, pairs[:, :, 3]


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_exact_join_matches_brute_force_across_tasks(spark, cloud):
    queries = POINT_CLOUDS[cloud][:200]
    candidates = POINT_CLOUDS[cloud][200:]
    result_df = nearest_neighbours(
        _table(spark, queries), _table(spark, candidates), task_values=500
    )
    ids, distances = _collect_neighbours(result_df, queries)
    true_distances = _pairwise_distances(queries, candidates)
    np.testing.assert_array_equal(
        ids, np.argsort(true_distances.round(10), kind="stable")[:, :5]
    )
    assert_close(distances, np.sort(true_distances)[:, :5])


def test_self_join_excludes_self_matches(spark):
    vectors = POINT_CLOUDS["mostly_copies"][:300]
    true_distances = _pairwise_distances(vectors, vectors) + np.diag([np.inf] * 300)
    ids, _ = _collect_neighbours(nearest_neighbours(_table(spark, vectors)), vectors)
    np.testing.assert_array_equal(ids, np.argsort(true_distances, kind="stable")[:, :5])


def test_most_cells_are_pruned_for_clustered_data():
    cells = Cells.fit(POINT_CLOUDS["blobs"][200:], 5)
    assert cells.visits(POINT_CLOUDS["blobs"][:200])[2].mean() < 0.1


def _find_neighbours_locally(queries, candidates, sample_size):
    """Return the five nearest neighbour IDs for each query by running a single task's scan locally."""
    cells = Cells.fit(candidates[:sample_size], 5)
    batches = []
    for is_query, vectors in ((False, candidates), (True, queries)):
        cell_ids, search_radii, _ = cells.visits(vectors)
        ids = cell_ids.argsort(kind="stable")
        packed = split_bytes(vectors[ids], np.arange(len(ids) + 1) * vectors.shape[1])
        columns = {
            "id": ids,
            "vector": packed,
            "cell": cell_ids[ids],
            "reach": search_radii[ids],
        }
        batches.append(pa.record_batch(columns | {"is_query": [is_query] * len(ids)}))
    neighbours = pa.Table.from_batches(scan.scan(iter(batches), cells)).sort_by(
        "row_id"
    )
    return neighbours["neighbour_id"].to_numpy().reshape(len(queries), -1)


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_sweep_pruning_preserves_exact_neighbours(monkeypatch, cloud):
    monkeypatch.setattr(scan, "_WORTH_SWEEPING", 1)
    monkeypatch.setattr(scan, "_BAND_ROWS", 2)
    queries = POINT_CLOUDS[cloud][:200]
    candidates = POINT_CLOUDS[cloud][200:]
    expected_ids = np.argsort(
        _pairwise_distances(queries, candidates).round(10), kind="stable"
    )[:, :5]
    np.testing.assert_array_equal(
        _find_neighbours_locally(queries, candidates, 320), expected_ids
    )


def test_sweep_pruning_reduces_comparisons_within_probed_cells(monkeypatch):
    rng = np.random.default_rng(8)
    original_scores = scan._scores
    pair_counts = []
    vectors = rng.normal(size=(24_000, 5)) @ rng.normal(size=(5, 40)) + rng.normal(
        size=(24_000, 40)
    )
    monkeypatch.setattr(
        scan,
        "_scores",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_scores(a, b),
    )
    sweep_ids = _find_neighbours_locally(vectors[:6000], vectors[6000:], 320)
    sweep_pair_count = sum(pair_counts)
    monkeypatch.setattr(scan, "_WORTH_SWEEPING", np.inf)
    np.testing.assert_array_equal(
        sweep_ids, _find_neighbours_locally(vectors[:6000], vectors[6000:], 320)
    )
    assert sweep_pair_count < 0.7 * (sum(pair_counts) - sweep_pair_count)


def test_approximate_join_meets_minimum_recall(spark, tables, feature_table):
    train = feature_table.scaled[feature_table.in_train]
    test = feature_table.scaled[~feature_table.in_train]
    ids, distances = _collect_neighbours(matrices.knn_join_approx(spark, tables), test)
    true_distances = np.array(
        [np.linalg.norm(train.to_numpy() - row, axis=1) for row in test.to_numpy()]
    )
    assert ids.shape[1] == 5 and all(len(set(row)) == 5 for row in ids)
    assert_close(
        distances,
        np.take_along_axis(true_distances, train.index.searchsorted(ids + 1), axis=1),
    )
    assert np.mean(distances <= np.sort(true_distances)[:, [4]] + 1e-9) >= 0.85


def test_approximate_join_returns_k_neighbours_at_low_target_recall(spark):
    queries = POINT_CLOUDS["lattice"][:200]
    candidates = POINT_CLOUDS["lattice"][200:]
    result_df = approximate_neighbours(
        _table(spark, queries), _table(spark, candidates), recall=0.01
    )
    assert _collect_neighbours(result_df, queries)[0].shape == (200, 5)


@pytest.mark.parametrize("cloud", ["lattice", "wild_scales"])
def test_search_emits_top_k_of_probed_cells_once_per_zone(spark, monkeypatch, cloud):
    queries = POINT_CLOUDS[cloud][:50]
    candidates = POINT_CLOUDS[cloud][50:]
    original_ranked = approximate.ranked
    pair_dfs = []
    index = CellIndex.fit(_table(spark, candidates), 5)
    queries_df = _table(spark, queries)
    monkeypatch.setattr(approximate, "ZONE_VALUES", 2000)
    monkeypatch.setattr(
        approximate,
        "ranked",
        lambda df, k: pair_dfs.append(df) or original_ranked(df, k),
    )
    ids, distances = _collect_neighbours(
        index.search(queries_df, 5, probes=30), queries
    )
    probed_df = index.visits(queries_df, 30).join(
        index.members.selectExpr("row_id AS member", "cell"), "cell"
    )
    probed_indices = np.array(probed_df.select("row_id", "member").collect()).T - 1
    probed_distances = np.full((len(queries), len(candidates)), np.inf)
    probed_distances[*probed_indices] = _pairwise_distances(queries, candidates)[
        *probed_indices
    ]
    np.testing.assert_array_equal(
        ids, np.argsort(probed_distances.round(10), kind="stable")[:, :5]
    )
    assert_close(distances, np.sort(probed_distances)[:, :5])
    assert 5 * len(queries) < pair_dfs[-1].count() <= 3 * 5 * len(queries)


def test_radius_from_assigned_cell_improves_pruning_with_noisy_features(feature_table):
    train, test = (
        feature_table.scaled[mask].to_numpy()
        for mask in (feature_table.in_train, ~feature_table.in_train)
    )
    cells = Cells.fit(train[:640], 5)
    distances = _pairwise_distances(test[:100], train)
    same_cell_distances = np.where(
        cells.homes(test[:100])[:, None] == cells.homes(train), distances, np.inf
    )
    loose_mask = cells.visits(test[:100])[2]
    tight_mask = cells.visits(test[:100], np.sort(same_cell_distances)[:, 4])[2]
    assert np.take_along_axis(
        tight_mask, cells.homes(train)[np.argsort(distances)[:, :5]], axis=1
    ).all()
    assert tight_mask.sum() < loose_mask.sum()


def test_candidates_per_query_grow_sublinearly_with_row_count(spark, large_tables):
    matrix = FeatureMatrix.from_columns(
        spark.read.parquet(f"{large_tables}/feature_rows.parquet")
    )
    matrix = transforms.standardize(
        transforms.impute_median(matrix, "zero"), keep_constant=False
    ).materialized()
    sample_filter = "pmod(hash(row_id), 10) = 0"
    assert 9 < matrix.train.count() / matrix.train.where(sample_filter).count() < 11
    queries_df = matrix.test.where(sample_filter)
    avg_candidates = []
    for candidates_df in (matrix.train.where(sample_filter), matrix.train):
        index = CellIndex.fit(candidates_df, 5)
        probes_df = index.visits(
            queries_df, index.probes_for(queries_df, 5, recall=0.8)
        )
        avg_candidates.append(
            probes_df.join(index.members.select("cell"), "cell").count()
            / queries_df.count()
        )
    assert (
        avg_candidates[1] < 3 * avg_candidates[0]
        and avg_candidates[1] < 0.07 * matrix.train.count()
    )


def test_hierarchical_index_preserves_recall_and_excludes_self_matches(spark):
    vectors = POINT_CLOUDS["blobs"]
    true_distances = _pairwise_distances(vectors, vectors) + np.diag(
        [np.inf] * len(vectors)
    )
    _, distances = _collect_neighbours(
        approximate_neighbours(_table(spark, vectors), exact_cells=30), vectors
    )
    assert (
        distances.min() > 0
        and np.mean(distances <= np.sort(true_distances)[:, [4]] + 1e-9) >= 0.85
    )


def test_smote_interpolates_between_nearest_minority_neighbours(
    spark, tables, feature_table
):
    train = feature_table.filled[feature_table.in_train]
    labels = feature_table.labels[feature_table.in_train]
    resampled = (
        matrices.smote(spark, tables).toArrow().to_pandas().sort_values("sample_id")
    )
    original = resampled[~resampled.synthetic]
    synthetic = resampled[resampled.synthetic]
    assert (
        original.sample_id.tolist() == train.index.tolist()
        and original.base_id.isna().all()
    )
    assert_close(np.stack(original.features), train)
    assert synthetic.sample_id.tolist() == list(range(1, len(synthetic) + 1))
    assert resampled.rain_next.mean() == 0.5

    minority = train[labels == 1]
    base = minority.loc[synthetic.base_id].to_numpy()
    neighbour = minority.loc[synthetic.neighbour_id].to_numpy()
    assert_close(
        np.stack(synthetic.features),
        base + synthetic.fraction.to_numpy()[:, None] * (neighbour - base),
    )
    distances = np.linalg.norm(neighbour - base, axis=1, keepdims=True)
    ranks = (_pairwise_distances(base, minority.to_numpy()) < distances - 1e-9).sum(
        axis=1
    )
    assert ranks.max() == 5 and np.bincount(ranks)[1:].min() > 0.15 * len(synthetic)
    assert (
        synthetic.base_id != synthetic.neighbour_id
    ).all() and synthetic.base_id.nunique() > 0.95 * len(minority)
    assert_close(
        synthetic.fraction.quantile([0, 0.25, 0.5, 0.75, 1]),
        [0, 0.25, 0.5, 0.75, 1],
        0.04,
    )


def test_only_skewed_cells_are_split_into_query_groups():
    cells = Cells.fit(POINT_CLOUDS["blobs"], 5)
    sample = cells.origin + cells.pivots[[0] * 90 + list(range(1, 11))]
    group_counts = join._count_query_groups(join._Side(None, 1_000_000, sample), cells)
    assert (
        900_000 / group_counts[0] < 1.1 * scan.QUERY_BATCH_SIZE
        and (group_counts[1:] == 1).all()
    )
