"""Tests for the classifiers, using exact comparisons where the optimum is unique and held-out quality otherwise."""

import time
from unittest.mock import Mock

import numpy as np
import pytest

from rainloom.columns import CORE_MEASURES
from rainloom.learning import boosting, forests, linear, per_series, splits, trees
from rainloom.learning.examples import TrainTestData
from rainloom.learning.learners import LEARNERS
from rainloom.learning.trees import forest
from rainloom.matrix import FeatureMatrix
from rainloom.plans.feature_sets import compact_bank_matrix
from rainloom.queries import matrices
from rainloom.queries.common_sql import LABELLED
from rainloom.sources.files import Location
from rainloom.sources.splits import read_prepared
from rainloom.sources.tables import create_local_dataframe
from tests.helpers import assert_close, collect_column
from tests.learning_data import logistic_scores, make_feature_matrix

QUALITY_CHECKED_MODELS = (
    "random_forest",
    "balanced_forest",
    "mlp",
    "gbt_deep",
    "gbt_light",
    "svm",
)


def _make_binary_dataset(n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate two overlapping classes with four features of varying scale."""
    rng = np.random.default_rng(9)
    labels = rng.integers(0, 2, n_samples)
    return (rng.normal(size=(n_samples, 4)) + labels[:, None]) * [1, 30, 0.1, 1], labels


def test_logistic_regression_converges_on_collinear_compact_bank(spark, tables):
    matrix = compact_bank_matrix(*read_prepared(spark, tables)).materialized()
    train, test = (
        df.toPandas().sort_values("row_id") for df in (matrix.train, matrix.test)
    )
    expected = logistic_scores(
        np.stack(train.features), train.rain_next, np.stack(test.features)
    )
    assert_close(
        collect_column(
            LEARNERS["logistic"].predict(TrainTestData(matrix)), "score", "row_id"
        ),
        expected,
        2e-5,
    )


def test_svm_minimizes_hinge_objective_within_tolerance(spark, monkeypatch):
    features, labels = _make_binary_dataset(300)
    # A tiny collect limit forces multi-level aggregation of the per-task partial sums.
    monkeypatch.setattr(linear, "_COLLECTED_BYTES", 1)
    model = linear.fit_support_vectors(
        make_feature_matrix(spark, features[:, :2], labels).rows.coalesce(3), 2
    )

    def compute_objective(params: np.ndarray) -> np.ndarray:
        margins = (2 * labels - 1) * (params[:, :1] + params[:, 1:] @ features[:, :2].T)
        return (params[:, 1:] ** 2).sum(axis=1) / 2 + np.maximum(1 - margins, 0).sum(
            axis=1
        )

    fitted = np.array([[model.intercept, *model.weights]])
    rng = np.random.default_rng(0)
    perturbed = (
        fitted + rng.normal(size=(20_000, 3)) * np.logspace(-5, 0, 20_000)[:, None]
    )
    assert compute_objective(fitted)[0] <= compute_objective(perturbed).min() * (
        1 + 2 * linear.MARGIN_TOLERANCE
    )


@pytest.mark.parametrize("fit", [linear.fit_logistic, linear.fit_support_vectors])
def test_linear_fit_raises_if_not_converged(spark, fit):
    with pytest.raises(linear.ConvergenceError):
        fit(
            make_feature_matrix(spark, *_make_binary_dataset(100)).rows.coalesce(1),
            4,
            max_steps=2,
        )


def test_forest_is_independent_of_parallelism_and_respects_max_depth(
    spark, monkeypatch
):
    def compute_scores(parallelism: int, **options) -> list[float]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", parallelism)
        matrix = make_feature_matrix(
            session, *_make_binary_dataset(500), ["train"] * 400 + ["test"] * 100
        )
        dataset = TrainTestData(
            FeatureMatrix(matrix.rows.repartition(parallelism), matrix.names)
        )
        return collect_column(forest(dataset, **options), "score", "row_id")

    assert compute_scores(2, trees=60) == compute_scores(7, trees=60)
    assert len(set(compute_scores(2, trees=1, depth=1))) <= 2 and set(
        compute_scores(2, trees=1, depth=1)
    ) != set(compute_scores(2, trees=1))


@pytest.mark.parametrize("balanced", [False, True])
def test_subtree_training_matches_whole_trees_and_collects_only_top_levels(
    spark, monkeypatch, balanced
):
    # A single feature rules out random feature sampling, so results do not depend on where a node is processed.
    features, labels = _make_binary_dataset(700)
    dataset = TrainTestData(
        make_feature_matrix(
            spark, features[:, :1].round(), labels, ["train"] * 600 + ["test"] * 100
        )
    )
    baseline = collect_column(forest(dataset, 3, balanced), "score", "row_id")
    original_grow_trunks = forests._grow_trunks
    trunk_results = []
    monkeypatch.setattr(forests, "BRANCH_BYTES", 3000)
    monkeypatch.setattr(forests, "_TREES_PER_PASS", 2)
    monkeypatch.setattr(
        forests,
        "_grow_trunks",
        lambda *args: trunk_results.append(original_grow_trunks(*args))
        or trunk_results[0],
    )
    assert collect_column(forest(dataset, 3, balanced), "score", "row_id") == baseline
    assert all(3 <= len(trunk.share) <= 7 for trunk in trunk_results[0][0])
    if balanced:
        same_value = features[600:, :1].round() == features[:600, 0].round()
        neg_likelihood, pos_likelihood = (
            same_value[:, labels[:600] == label].mean(axis=1) for label in (0, 1)
        )
        assert_close(baseline, pos_likelihood / (neg_likelihood + pos_likelihood))


@pytest.mark.parametrize("bagged", [False, True])
def test_batched_node_splitting_produces_same_tree(monkeypatch, bagged):
    def grow_tree(batch_size: int) -> splits.Tree:
        monkeypatch.setattr(splits, "_COUNTS_AT_ONCE", batch_size, raising=False)
        monkeypatch.setattr(splits, "_VALUES_AT_ONCE", batch_size, raising=False)
        return splits.grow_branch(
            bins,
            labels,
            sample_counts,
            np.array([1, 3.0]),
            200,
            np.random.default_rng(1),
        )

    rng = np.random.default_rng(2)
    bins = rng.integers(0, splits.BINS, (9, 3000), np.uint8)
    labels = rng.integers(0, 2, 3000)
    sample_counts = rng.poisson(1, 3000).astype(float) if bagged else np.ones(3000)
    baseline = grow_tree(10**9)
    original_best_splits = splits.best_splits
    nodes_per_batch = []
    monkeypatch.setattr(
        splits,
        "best_splits",
        lambda *args: nodes_per_batch.append(args[1].shape[1])
        or original_best_splits(*args),
    )
    np.testing.assert_equal(vars(grow_tree(1000)), vars(baseline))
    assert max(nodes_per_batch) == 5
    leaves = baseline.leaves(bins)
    weights = sample_counts * np.where(labels, 3, 1)
    assert_close(
        baseline.share[leaves],
        np.bincount(leaves, weights * labels)[leaves]
        / np.bincount(leaves, weights)[leaves],
    )
    # A leaf stays impure only if all three sampled features are constant across its rows.
    for leaf in np.unique(
        leaves[(baseline.share[leaves] != labels) & (sample_counts > 0)]
    ):
        assert (
            np.ptp(bins[:, (leaves == leaf) & (sample_counts > 0)], axis=1) == 0
        ).sum() >= 3


@pytest.mark.parametrize("bagged", [False, True])
def test_separate_histograms_for_large_nodes_produce_same_tree(monkeypatch, bagged):
    def grow_tree() -> dict:
        return vars(
            splits.grow_branch(
                bins,
                labels,
                sample_counts,
                np.array([1, 3.0]),
                6,
                np.random.default_rng(1),
            )
        )

    rng = np.random.default_rng(3)
    original_counts_together = splits._counts_together
    max_node_sizes = []
    bins = rng.integers(0, splits.BINS, (9, 20_000), np.uint8)
    labels = rng.integers(0, 2, 20_000)
    sample_counts = rng.poisson(1, 20_000).astype(float) if bagged else np.ones(20_000)
    monkeypatch.setattr(
        splits,
        "_counts_together",
        lambda *args: max_node_sizes.append(args[3].max())
        or original_counts_together(*args),
    )
    tree = grow_tree()
    assert 0 < max(max_node_sizes) < splits._LARGE_NODE
    monkeypatch.setattr(splits, "_LARGE_NODE", 10**9)
    np.testing.assert_equal(tree, grow_tree())


def test_naive_bayes_scores_extreme_outliers(spark):
    features = [
        [0.0, 1.0],
        [0.0, 2.0],
        [1.0, 5.0],
        [1.0, 7.0],
        [1e200, -1e200],
        [1.0, 6.0],
    ]
    matrix = make_feature_matrix(
        spark, features, [0, 0, 1, 1, 0, 1], ["train"] * 4 + ["test"] * 2
    )
    outlier_score, inlier_score = collect_column(
        LEARNERS["gaussian_nb"].predict(TrainTestData(matrix)), "score", "row_id"
    )
    assert 0 <= outlier_score <= 1 and inlier_score == 1


def test_training_on_one_class_fails(spark):
    with pytest.raises(ValueError, match="both classes"):
        TrainTestData(
            make_feature_matrix(
                spark, [[0.0], [1.0], [2.0]], [1, 1, 0], ["train", "train", "test"]
            )
        )


def test_per_station_models_match_reference(spark, tables, duck):
    hours_pdf = duck.sql(
        f"WITH {LABELLED} FROM labelled ORDER BY station_code, ts"
    ).df()
    scored_pdf = (
        matrices.model_per_station(spark, tables)
        .toArrow()
        .to_pandas()
        .sort_values("ts")
    )
    assert len(scored_pdf) == (hours_pdf.split == "test").sum()
    for station, station_pdf in scored_pdf.groupby("station_code"):
        train, test = (
            hours_pdf[(hours_pdf.station_code == station) & (hours_pdf.split == split)]
            for split in ("train", "test")
        )
        if train.rain_next.nunique() == 2:
            expected = logistic_scores(
                train[list(CORE_MEASURES)], train.rain_next, test[list(CORE_MEASURES)]
            )
        else:
            expected = np.full(len(test), train.rain_next.mean())
        assert_close(station_pdf.score, expected, 1e-7)


@pytest.mark.parametrize("rows_per_task", [10_000, 50])
def test_distributed_fit_of_long_series_matches_reference(spark, rows_per_task):
    rng = np.random.default_rng(6)
    x = rng.normal(size=400) * 3
    y = (x + rng.logistic(size=400) > 2).astype(int)
    series_slices = {
        "long": slice(0, 300),
        "other": slice(300, 380),
        "short": slice(380, 400),
    }
    rows = [
        (key, *row)
        for key, row_slice in series_slices.items()
        for row in zip(x[row_slice], y[row_slice])
    ] + [("wet", 0.0, 1)]
    train_df = create_local_dataframe(spark, rows, "key string, x double, y int")
    models = per_series.fit_per_series(train_df, ["key"], ["x"], "y", rows_per_task)
    test_df = create_local_dataframe(
        spark,
        [(key, 1.5) for key in (*series_slices, "unseen", "wet")],
        "key string, x double",
    )
    expected = [
        logistic_scores(x[row_slice], y[row_slice], [[1.5]])[0]
        for row_slice in series_slices.values()
    ]
    scores = collect_column(
        per_series.score_per_series(test_df, models, ["key"], ["x"]), "score", "key"
    )
    assert_close(scores, [*expected, None, 1], 1e-7)


def test_partition_count_scales_with_matrix_size(spark, monkeypatch):
    matrix = make_feature_matrix(spark, *_make_binary_dataset(100))
    for n_rows, expected_partitions in (
        (100, 1),
        (2_000_000, 8),
        (25_000_000, 24),
        (150_000_000, 48),
    ):
        monkeypatch.setattr(
            FeatureMatrix, "class_sizes", lambda _, n=n_rows: {"train": (n - 1, 1)}
        )
        assert (
            TrainTestData(matrix).arrays.rdd.getNumPartitions() == expected_partitions
        )


def test_histogram_boosting_for_large_matrices_matches_mllib(spark, monkeypatch):
    # With fewer distinct values than bins, both implementations have the same split candidates.
    # The test split duplicates the training rows.
    features, labels = _make_binary_dataset(600)
    features = (features / [1, 30, 0.1, 1] * 2).round()
    dataset = TrainTestData(
        make_feature_matrix(
            spark, [*features] * 2, [*labels] * 2, ["train"] * 600 + ["test"] * 600
        )
    )
    monkeypatch.setattr(trees, "BOOSTED_TREES", 4)
    expected = collect_column(
        trees.boosted_trees(dataset, 3, 0.3, 20), "score", "row_id"
    )
    monkeypatch.setattr(trees, "_MANY_VALUES", 2400)
    monkeypatch.setattr(
        trees, "GBTClassifier", Mock(side_effect=AssertionError("boosted row by row"))
    )
    assert_close(
        collect_column(trees.boosted_trees(dataset, 3, 0.3, 20), "score", "row_id"),
        expected,
        1e-5,
    )


def test_boosting_is_independent_of_partitioning_and_cleans_up_storage(
    spark, monkeypatch
):
    dataset = TrainTestData(
        make_feature_matrix(spark, *_make_binary_dataset(500), ["train", "test"] * 250)
    )
    original_grow = boosting._grow
    round_rdds = []
    baseline = collect_column(
        boosting.boosted_scores(dataset, 3, 2, 0.3, 1), "score", "row_id"
    )
    dataset.arrays = dataset.arrays.repartition(6)
    for name, value in (
        ("_BLOCK_ROWS", 16),
        ("_COLLECTED_BYTES", 1),
        ("_ROUNDS_PER_CHECKPOINT", 1),
    ):
        monkeypatch.setattr(boosting, name, value)
    monkeypatch.setattr(
        boosting,
        "_grow",
        lambda *args: round_rdds.append(args[0]) or original_grow(*args),
    )
    assert (
        collect_column(
            boosting.boosted_scores(dataset, 3, 2, 0.3, 1), "score", "row_id"
        )
        == baseline
    )
    assert not any(rdd.is_cached for rdd in round_rdds)
    assert [
        Location(spark, rdd.getCheckpointFile()).exists() for rdd in round_rdds[1:]
    ] == [False, False]
