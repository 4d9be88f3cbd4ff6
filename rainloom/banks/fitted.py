"""Features from small models fitted to each window. They are null if the window does not determine the model."""

import math

import numpy as np

from rainloom.banks.formulas import Listed, FeatureExpressions, Window
from rainloom.banks.frequency import ricker
from rainloom.functions.statistics import normal_tail
from rainloom.functions.values import TOLERANCE

AUTOREGRESSION_ORDER = 2
UNIT_ROOT_LAGS = 2
DRIFT_DEGREE = 3
PEAK_WIDTHS = (1, 5)

# MacKinnon (1994) polynomials that map a Dickey-Fuller statistic (regression with a constant) to a z-score:
# their valid range, the cutoff between the two, and their coefficients in ascending order of degree.
_MACKINNON_RANGE = (-18.83, 2.74)
_MACKINNON_SWITCH = -1.61
_MACKINNON_POLYNOMIALS = (
    (2.1659, 1.4412, 0.038269),
    (1.7339, 0.93202, -0.12745, -0.010368),
)

# A vector is collinear with the preceding ones if orthogonalization leaves less than this fraction of its squared norm.
_COLLINEARITY_TOLERANCE = 1e-14


def window_models(w: Window) -> FeatureExpressions:
    """Build autoregression, unit-root test, drift polynomial, drift fixed point and wavelet peak count features."""
    statistic, p_value, lags = w.vectorized(_unit_root_test, 3)
    *drift_coefficients, fixed_point = w.vectorized(_drift, DRIFT_DEGREE + 2)
    return {
        "autoregression": Listed(
            w.vectorized(_autoregression, AUTOREGRESSION_ORDER + 1)
        ),
        "unit_root_statistic": statistic,
        "unit_root_p_value": p_value,
        "unit_root_lags": f"int({lags})",
        "drift_coefficients": Listed(drift_coefficients),
        "drift_fixed_point": fixed_point,
        "wavelet_peaks": Listed(
            [f"int({n})" for n in w.vectorized(_wavelet_peaks, len(PEAK_WIDTHS))]
        ),
    }


def _fit_least_squares(
    target: np.ndarray, regressors: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit least squares with an intercept to all windows at once, using Gram-Schmidt orthogonalization.

    Returns the coefficients, intercept first, and the squared residual norm of each regressor after
    projecting out the preceding ones, followed by that of the target. Near-zero norms are returned as NaN.
    """
    vectors = np.stack([np.ones_like(target), *regressors, target])
    thresholds = np.maximum(
        _COLLINEARITY_TOLERANCE * (vectors * vectors).sum(axis=1), TOLERANCE**2
    )
    squared_norms = np.empty_like(thresholds)
    loadings = []
    for i, vector in enumerate(vectors):
        squared_norm = (vector * vector).sum(axis=0)
        squared_norms[i] = np.where(squared_norm > thresholds[i], squared_norm, np.nan)
        loadings.append((vectors[i + 1 :] * vector).sum(axis=1) / squared_norms[i])
        vectors[i + 1 :] -= loadings[i][:, None] * vector
    coefficients = np.empty_like(thresholds[:-1])
    for i in reversed(range(len(coefficients))):
        coefficients[i] = loadings[i][-1] - (
            loadings[i][:-1] * coefficients[i + 1 :]
        ).sum(axis=0)
    return coefficients, squared_norms


def _build_lagged_regressors(
    values: np.ndarray, start: int, n_lags: int
) -> list[np.ndarray]:
    return [values[start - k : len(values) - k] for k in range(1, n_lags + 1)]


def _autoregression(x: np.ndarray) -> np.ndarray:
    """Fit an autoregressive model and return the intercept followed by the coefficient of each lag."""
    return _fit_least_squares(
        x[AUTOREGRESSION_ORDER:],
        _build_lagged_regressors(x, AUTOREGRESSION_ORDER, AUTOREGRESSION_ORDER),
    )[0]


def _unit_root_test(x: np.ndarray) -> np.ndarray:
    """Return the augmented Dickey-Fuller statistic, its p-value and the lag order selected by AIC."""
    diffs = np.diff(x, axis=0)

    def fit_adf(n_lags: int, start: int) -> tuple[np.ndarray, np.ndarray]:
        n_obs = len(diffs) - start
        coefficients, squared_norms = _fit_least_squares(
            diffs[start:],
            [*_build_lagged_regressors(diffs, start, n_lags), x[start:-1]],
        )
        statistic = coefficients[-1] * np.sqrt(
            squared_norms[-2] * (n_obs - n_lags - 2) / squared_norms[-1]
        )
        return statistic, n_obs * np.log(squared_norms[-1]) + 2 * n_lags

    candidate_lags = range(UNIT_ROOT_LAGS + 1)
    best_lags = np.nan_to_num(
        [fit_adf(k, UNIT_ROOT_LAGS)[1] for k in candidate_lags], nan=math.inf
    ).argmin(axis=0)
    statistic = np.choose(best_lags, [fit_adf(k, k)[0] for k in candidate_lags])
    clipped = np.clip(statistic, *_MACKINNON_RANGE)
    left_zscore, right_zscore = (
        np.polynomial.polynomial.polyval(clipped, polynomial)
        for polynomial in _MACKINNON_POLYNOMIALS
    )
    p_value = normal_tail(
        -np.where(clipped <= _MACKINNON_SWITCH, left_zscore, right_zscore)
    )
    return np.stack(
        [statistic, p_value, np.where(np.isnan(statistic), np.nan, best_lags)]
    )


def _drift(x: np.ndarray) -> np.ndarray:
    """Fit the next difference as a polynomial in the mean-centered value.

    Returns the coefficients followed by the largest fixed point, a value at which the fitted drift is 0.
    """
    mean = x.mean(axis=0)
    centered = x[:-1] - mean
    coefficients, _ = _fit_least_squares(
        np.diff(x, axis=0), list(np.cumprod([centered] * DRIFT_DEGREE, axis=0))
    )
    solvable = np.abs(coefficients[-1]) > TOLERANCE
    companion_matrices = np.tile(np.eye(DRIFT_DEGREE, k=-1), (solvable.sum(), 1, 1))
    companion_matrices[:, :, -1] = (
        -coefficients[:-1, solvable] / coefficients[-1, solvable]
    ).T
    roots = np.linalg.eigvals(companion_matrices)
    fixed_point = np.full_like(mean, np.nan)
    fixed_point[solvable] = mean[solvable] + np.where(
        roots.imag == 0, roots.real, -math.inf
    ).max(axis=1)
    return np.vstack([coefficients, fixed_point])


def _wavelet_peaks(x: np.ndarray) -> np.ndarray:
    """Count the Ricker wavelet ridge lines that persist from width 1 up to each of `PEAK_WIDTHS`."""
    deviations = x - x.mean(axis=0)
    hours = range(len(x))
    ridges, counts = np.ones(x.shape, bool), {}
    for width in range(1, max(PEAK_WIDTHS) + 1):
        response = (
            np.array([[ricker(t - j, width) for j in hours] for t in hours])
            @ deviations
        )
        peaks = (
            response[1:-1] - np.maximum(np.maximum(response[:-2], response[2:]), 0)
            > TOLERANCE
        )
        # A ridge line may shift by one hour between consecutive widths.
        ridges = np.pad(
            peaks & (ridges[:-2] | ridges[1:-1] | ridges[2:]), ((1, 1), (0, 0))
        )
        counts[width] = ridges.sum(axis=0, dtype=float)
    return np.stack([counts[width] for width in PEAK_WIDTHS])
