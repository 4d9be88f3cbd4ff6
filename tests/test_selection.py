"""Tests for fitted transforms and feature selection against NumPy reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from rainloom.learning import transforms
from rainloom.learning.selection import select_mrmr
from rainloom.learning.slices import slice_columns, values_at_ranks
from rainloom.queries import matrices
from tests.helpers import INF, NAN, assert_close, collect_column
from tests.learning_data import make_feature_matrix


def _fisher_exact_p_value(joint_count, row_total, col_total, total):
    weights = [
        math.comb(row_total, k) * math.comb(total - row_total, col_total - k)
        for k in range(col_total + 1)
    ]
    return float(
        Fraction(
            sum(weight for weight in weights if weight <= weights[joint_count]),
            sum(weights),
        )
    )


def _reference_significance_test(x: pd.Series, y: pd.Series):
    n, n_pos = len(x), int(y.sum())
    if x.nunique() == 2:
        return (
            "fisher",
            None,
            _fisher_exact_p_value(
                int(y[x == x.max()].sum()), int((x == x.max()).sum()), n_pos, n
            ),
        )
    u = x.rank()[y == 1].sum() - n_pos * (n_pos + 1) / 2
    z = (abs(u - n_pos * (n - n_pos) / 2) - 0.5) / math.sqrt(
        n_pos * (n - n_pos) / n * x.rank().var()
    )
    return "mann_whitney", u, min(1, math.erfc(z / math.sqrt(2)))


@pytest.fixture(scope="module")
def mixed():
    """Return continuous, rounded, sparse, binary, constant and perfectly separating features, with their labels."""
    rng = np.random.default_rng(1)
    y = (rng.random(400) < 0.15).astype(int)
    signal = y + rng.normal(size=400)
    columns = [
        signal,
        signal.round(1),
        np.maximum(signal - 1, 0),
        signal > 0.5,
        np.full(400, 0.1),
        signal + 20 * y,
    ]
    return np.column_stack(columns), y


def test_transforms_are_fitted_on_finite_train_values_only(spark):
    values = [
        [1.0, 0.1, NAN],
        [3.0, 0.1, INF],
        [None, 0.1, None],
        [5.0, 0.3, 2.0],
        [-INF, INF, NAN],
    ]
    matrix = make_feature_matrix(spark, values, [0] * 5, ["train"] * 3 + ["test"] * 2)

    def collect_features(transformed):
        return collect_column(transformed.rows, "features", "row_id")[2:]

    assert_close(
        collect_features(transforms.standardize(matrix)),
        [[None, 0, None], [3, 0.2, None], [None] * 3],
    )
    assert collect_features(transforms.impute_median(matrix)) == [
        [2, 0.1, None],
        [5, 0.3, None],
        [2, 0.1, None],
    ]
    assert collect_features(transforms.impute_median(matrix, "dropped")) == [
        [2, 0.1],
        [5, 0.3],
        [2, 0.1],
    ]
    assert collect_features(transforms.impute_extremes(matrix)) == [
        [2, 0.1, 0],
        [5, 0.3, 2],
        [1, 0.1, 0],
    ]
    assert transforms.drop_constant(matrix).names == ["a"]
    assert collect_column(matrix.drop_incomplete().rows, "row_id", "row_id") == [2, 4]
    assert collect_column(
        matrix.drop_incomplete(infinite_too=True).rows, "row_id", "row_id"
    ) == [4]


def test_order_statistics_are_exact_across_many_slices(spark, mixed):
    x, y = mixed
    column_slices = slice_columns(
        make_feature_matrix(spark, x, y).rows, *x.shape, rows_per_slice=25
    )
    actual = sorted(
        values_at_ranks(column_slices, [(0, 199, 200, 399)] * x.shape[1]).collect()
    )
    assert [row.value for row in actual] == np.sort(x.T)[
        :, [0, 199, 200, 399]
    ].ravel().tolist()


def test_mrmr_matches_greedy_reference(spark, tables, feature_table):
    x = feature_table.scaled[feature_table.in_train]
    y = feature_table.labels[feature_table.in_train]
    r_squared = x.corrwith(y) ** 2
    relevance = r_squared / (1 - r_squared) * (len(x) - 2)
    abs_corr = x.corr().abs().clip(lower=0.001)
    selected = []
    for step in sorted(matrices.select_mrmr(spark, tables).collect()):
        scores = (
            relevance / (abs_corr[selected].mean(axis=1) if selected else 1)
        ).drop(selected)
        assert step.feature == scores.index[scores >= scores.max() * (1 - 1e-9)][0]
        assert_close(
            [step.f_statistic, step.score], [relevance[step.feature], scores.max()]
        )
        assert_close(
            step.redundancy, step.f_statistic / step.score if selected else None
        )
        selected.append(step.feature)
    assert len(selected) == 20


def test_mrmr_skips_features_without_finite_positive_f_statistic(spark):
    values = np.transpose(
        [[0.1] * 4, [0, 0, 1, 1], [1, 2, 1, 2], [1, 2, 4, 6], [1, 2, 4, 6]]
    )
    assert collect_column(
        select_mrmr(make_feature_matrix(spark, values, [0, 0, 1, 1]), 20),
        "feature",
        "rank_no",
    ) == ["d", "e"]


def test_select_significant_applies_benjamini_yekutieli_correction(
    spark, tables, feature_table
):
    x = feature_table.filled[feature_table.in_train]
    y = feature_table.labels[feature_table.in_train]
    results = sorted(
        matrices.select_significant(spark, tables).collect(),
        key=lambda row: row.p_value,
    )
    assert sorted(row.feature for row in results) == list(feature_table.scaled.columns)
    for row in results:
        test_name, u, p_value = _reference_significance_test(x[row.feature], y)
        assert (row.test_name, row.u_statistic) == (test_name, u)
        assert row.p_value == pytest.approx(p_value, rel=1e-8, abs=1e-300)
    threshold_step = (
        0.05 / len(results) / sum(1 / i for i in range(1, len(results) + 1))
    )
    n_significant = max(
        i for i, row in enumerate(results, 1) if row.p_value <= i * threshold_step
    )
    assert [row.selected for row in results] == [
        i < n_significant for i in range(len(results))
    ]
