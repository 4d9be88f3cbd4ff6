"""Tests for the window feature banks against per-window reference implementations."""

import numpy as np
import pandas as pd
import pytest

from rainloom.banks.extract import (
    COMPACT_BANK,
    FULL_BANK,
    extract_feature_table,
    extract_feature_vectors,
)
from rainloom.banks.fitted import window_models
from rainloom.columns import CORE_MEASURES
from rainloom.operators.series import Series
from tests import window_formulas
from tests.helpers import assert_close, timestamp_at, collect_column, make_series

HOURLY = Series(("station_code",), block_size=100).hourly()

EDGE_CASE_WINDOWS = [
    [0.0] * 12,
    [0.1] * 12,
    [0.1 * i for i in range(12)],
    [1.0, -1.0] * 6,
    [0.0] * 11 + [0.3],
    [
        0.3,
        0.1 + 0.2,
        0.6,
        0.7,
        0.07,
        0.0009,
        100.0,
        999.9,
        -3e-7,
        0.29999999999999993,
        9.5,
        1.0,
    ],
    [5.0] * 6 + [5.00001] * 6,
    [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 0.0, 0.0, 0.0],
]


@pytest.fixture(scope="module")
def values(tables) -> list[float]:
    """Return the flattened edge-case windows followed by 120 prepared values of each core measure."""
    hours_pdf = pd.read_parquet(f"{tables}/prepared_hours.parquet").sort_values(
        ["station_code", "ts"]
    )
    return [
        *np.ravel(EDGE_CASE_WINDOWS),
        *hours_pdf[list(CORE_MEASURES)].head(120).to_numpy().T.ravel(),
    ]


def _compute_window_features(spark, values, family, size=12):
    rows = sorted(
        extract_feature_table(
            make_series(spark, values), HOURLY, ["x"], [family], size
        ).collect()
    )
    assert [row.ts for row in rows] == [
        timestamp_at(hour) for hour in range(size, len(values))
    ]
    return [
        (np.array(values[start : start + size]), row) for start, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "family", FULL_BANK + COMPACT_BANK, ids=lambda family: family.__name__
)
def test_feature_family_matches_reference(spark, values, family):
    for window, row in _compute_window_features(spark, values, family):
        expected = getattr(window_formulas, family.__name__)(window)
        assert list(row.asDict())[3:] == list(expected)
        for name, value in expected.items():
            assert_close(row[name], value, 1e-8, f"{name} of {window.tolist()}")


def test_feature_vectors_align_with_names_for_every_measure(spark, values):
    series_df = make_series(spark, values[:40]).selectExpr("*", "1 - x AS y")
    vectors_df, names = extract_feature_vectors(
        series_df, HOURLY, ["y", "x"], COMPACT_BANK
    )
    assert len(names) == len(set(names)) == 2 * 32
    for start, features in enumerate(collect_column(vectors_df, "features")):
        x = np.array(values[start : start + 12])
        expected = {
            f"{measure}__{name}": value
            for measure, window in (("y", 1 - x), ("x", x))
            for name, value in (
                window_formulas.statistical(window) | window_formulas.temporal(window)
            ).items()
        }
        assert_close(features, [expected[name] for name in names])


def _least_squares(target, *regressors):
    design = np.column_stack([np.ones(len(target)), *regressors])
    coefficients = np.linalg.lstsq(design, target)[0]
    rss = np.sum((target - design @ coefficients) ** 2)
    std_error = np.sqrt(
        rss
        / (len(target) - len(coefficients))
        * np.linalg.inv(design.T @ design)[-1, -1]
    )
    return coefficients, rss, coefficients[-1] / std_error


def test_window_models_match_ordinary_least_squares(spark):
    random_walk = np.random.default_rng(3).normal(size=60).cumsum().tolist()
    for x, row in _compute_window_features(spark, random_walk, window_models):
        diffs = np.diff(x)
        assert_close(
            row.autoregression, _least_squares(x[2:], x[1:-1], x[:-2])[0], 1e-7
        )

        def fit_adf(lags, start, x=x, diffs=diffs):
            return _least_squares(
                diffs[start:],
                *(diffs[start - k : -k] for k in range(1, lags + 1)),
                x[start:-1],
            )

        lags = np.argmin([9 * np.log(fit_adf(k, 2)[1]) + 2 * k for k in range(3)])
        assert_close(
            [row.unit_root_lags, row.unit_root_statistic],
            [lags, fit_adf(lags, lags)[2]],
            1e-7,
        )
        assert (row.unit_root_p_value < 0.05) == (row.unit_root_statistic < -2.8616)

        drift = np.polynomial.Polynomial.fit(x[:-1] - x.mean(), diffs, 3).convert()
        assert_close(row.drift_coefficients, drift.coef, 1e-7)
        assert_close(
            row.drift_fixed_point,
            x.mean() + max(r.real for r in drift.roots() if r.imag == 0),
            1e-6,
        )


def test_window_models_handle_flat_and_peaked_windows(spark):
    two_peaks = [0.0, 0.0, 3.0, 0.0, 0.0, 0.0, 4.0, 9.0, 4.0, 0.0, 0.0, 0.0]
    rows = [
        row
        for _, row in _compute_window_features(
            spark, [2.0] * 12 + two_peaks + [0.0], window_models
        )
    ]
    flat, peaked = rows[0], rows[-1]
    assert flat.autoregression == [None] * 3 and flat.drift_coefficients == [None] * 4
    assert (flat.unit_root_p_value, flat.drift_fixed_point, flat.wavelet_peaks) == (
        None,
        None,
        [0, 0],
    )
    assert peaked.wavelet_peaks == [2, 1]
