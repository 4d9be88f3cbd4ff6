"""Naive reference implementations of the feature bank for a single window of 12 values."""

import math
from collections import Counter
from decimal import Decimal
from itertools import combinations, groupby

import numpy as np

EPS = 1e-9
DECILES = (0.1, 0.2, 0.3, 0.4, 0.6, 0.7, 0.8, 0.9)
BINS = (2, 3, 5, 10, 100)


def _is_constant(x):
    return np.ptp(x) <= EPS


def _standardized_moment(x, order):
    return np.mean((x - x.mean()) ** order) / x.std() ** order


def _entropy(counts):
    probabilities = np.array([count for count in counts if count]) / sum(counts)
    return -np.sum(probabilities * np.log(probabilities))


def _bin_counts(x, bins):
    if _is_constant(x):
        return [len(x)]
    lower_edges = np.linspace(x.min(), x.max(), bins + 1)[:-1]
    return np.bincount([np.sum(lower_edges <= value + EPS) - 1 for value in x])


def _group_equal_values(x):
    sorted_values = np.sort(x)
    return np.split(sorted_values, np.flatnonzero(np.diff(sorted_values) > EPS) + 1)


def moments(x):
    return {
        "sum_values": x.sum(),
        "mean": x.mean(),
        "median": np.median(x),
        "minimum": x.min(),
        "maximum": x.max(),
        "abs_energy": x @ x,
        "root_mean_square": math.sqrt(x @ x / 12),
        "absolute_maximum": abs(x).max(),
        "mean_7_absolute_max": np.sort(abs(x))[-7:].mean(),
        "variance": x.var(),
        "std": x.std(),
        "variation_coefficient": None if abs(x.mean()) <= EPS else x.std() / x.mean(),
        "skewness": (
            0 if _is_constant(x) else _standardized_moment(x, 3) * math.sqrt(132) / 10
        ),
        "kurtosis": (
            0
            if _is_constant(x)
            else (13 * (_standardized_moment(x, 4) - 3) + 6) * 11 / 90
        ),
        "quantiles": np.quantile(x, DECILES),
    }


def shape(x):
    deviations = x - x.mean()
    leading_digits = Counter(
        Decimal(repr(float(value))).normalize().as_tuple().digits[0] for value in x
    )
    digit_counts = [leading_digits[digit] for digit in range(1, 10)]
    return {
        "variance_above_std": x.std() > 1 + EPS,
        "large_std": [x.std() > i / 20 * np.ptp(x) + EPS for i in range(1, 20)],
        "symmetry_looking": [
            abs(x.mean() - np.median(x)) < i / 20 * np.ptp(x) - EPS for i in range(20)
        ],
        "ratio_beyond_sigma": [
            np.mean(abs(deviations) > r * x.std() + EPS)
            for r in (0.5, 1, 1.5, 2, 2.5, 3, 5, 6, 7, 10)
        ],
        "count_above_mean": np.sum(deviations > EPS),
        "count_below_mean": np.sum(deviations < -EPS),
        "share_nonnegative": np.mean(x >= -EPS),
        "share_nonpositive": np.mean(x <= EPS),
        "value_counts": [np.sum(abs(x - value) <= EPS) for value in (0, 1, -1)],
        "range_counts": [
            np.sum((x >= a - EPS) & (x < b - EPS))
            for a, b in ((-1, 1), (-1e12, 0), (0, 1e12))
        ],
        "benford_correlation": (
            np.corrcoef(np.log10(1 + 1 / np.arange(1, 10)), digit_counts)[0, 1]
            if len(set(digit_counts)) > 1
            else None
        ),
    }


def repeats(x):
    groups = _group_equal_values(x)
    duplicate_groups = [group for group in groups if len(group) > 1]
    return {
        "has_duplicate": bool(duplicate_groups),
        "has_duplicate_max": len(groups[-1]) > 1,
        "has_duplicate_min": len(groups[0]) > 1,
        "recurring_value_share": len(duplicate_groups) / len(groups),
        "recurring_point_share": sum(map(len, duplicate_groups)) / 12,
        "recurring_value_sum": sum(group[0] for group in duplicate_groups),
        "recurring_point_sum": sum(map(sum, duplicate_groups)),
        "distinct_share": len(groups) / 12,
    }


def changes(x):
    diffs, diffs_by_corridor = np.diff(x), []
    for low, high in combinations(np.quantile(x, [0, 0.2, 0.4, 0.6, 0.8, 1]), 2):
        in_corridor = (x >= low - EPS) & (x <= high + EPS)
        corridor_diffs = diffs[in_corridor[1:] & in_corridor[:-1]]
        diffs_by_corridor.append(corridor_diffs if len(corridor_diffs) else np.zeros(1))
    return {
        "mean_change": diffs.mean(),
        "mean_abs_change": abs(diffs).mean(),
        "absolute_sum_of_changes": abs(diffs).sum(),
        "mean_second_derivative": (x[11] - x[10] - x[1] + x[0]) / 20,
        "complexity": np.linalg.norm(diffs),
        "complexity_normalised": (
            0 if _is_constant(x) else np.linalg.norm(diffs) / x.std()
        ),
        "corridor_mean": [
            corridor_diffs.mean() for corridor_diffs in diffs_by_corridor
        ],
        "corridor_var": [corridor_diffs.var() for corridor_diffs in diffs_by_corridor],
        "corridor_abs_mean": [
            abs(corridor_diffs).mean() for corridor_diffs in diffs_by_corridor
        ],
        "corridor_abs_var": [
            abs(corridor_diffs).var() for corridor_diffs in diffs_by_corridor
        ],
    }


def _count_peaks(x, support):
    neighbor_offsets = [offset for offset in range(-support, support + 1) if offset]
    return sum(
        all(x[i] > x[i + offset] + EPS for offset in neighbor_offsets)
        for i in range(support, 12 - support)
    )


def positions(x):
    def get_max_run_length(mask):
        return max((len(list(run)) for flag, run in groupby(mask) if flag), default=0)

    max_indices = np.flatnonzero(x >= x.max() - EPS)
    min_indices = np.flatnonzero(x <= x.min() + EPS)
    is_all_zero = abs(x).max() <= EPS
    chunks = [x[:2], x[2:4], *x[4:, None]]
    return {
        "first_max": max_indices[0] / 12,
        "first_min": min_indices[0] / 12,
        "last_max": (max_indices[-1] + 1) / 12,
        "last_min": (min_indices[-1] + 1) / 12,
        "longest_above_mean": get_max_run_length(x > x.mean() + EPS),
        "longest_below_mean": get_max_run_length(x < x.mean() - EPS),
        "peaks": [_count_peaks(x, support) for support in (1, 3, 5)],
        "crossings": [np.sum(np.diff(x > level + EPS)) for level in (-1, 0, 1)],
        "mass_quantiles": (
            None
            if is_all_zero
            else [
                (np.argmax(abs(x).cumsum() / abs(x).sum() >= q - EPS) + 1) / 12
                for q in DECILES
            ]
        ),
        "chunk_energy": (
            None if is_all_zero else [chunk @ chunk / (x @ x) for chunk in chunks]
        ),
    }


def autocorrelation(x):
    is_constant = x.var() <= 1e-8
    centered = x - x.mean()
    acf = (
        np.zeros(12)
        if is_constant
        else np.array(
            [np.mean(centered[: 12 - k] * centered[k:]) / x.var() for k in range(12)]
        )
    )
    pacf = [1.0]
    for order in range(1, 6):
        toeplitz_matrix = acf[abs(np.subtract.outer(range(order), range(order)))]
        is_singular = pacf[-1] is None or abs(np.linalg.det(toeplitz_matrix)) < 1e-6
        pacf.append(
            None
            if is_singular
            else np.linalg.solve(toeplitz_matrix, acf[1 : order + 1])[-1]
        )
    lagged_triples = [(x[: -2 * k], x[k:-k], x[2 * k :]) for k in (1, 2, 3)]
    return {
        "autocorrelation": None if is_constant else acf[:10],
        "acf_mean": acf[1:].mean(),
        "acf_median": np.median(acf[1:]),
        "acf_variance": acf[1:].var(),
        "partial_autocorrelation": None if is_constant else pacf,
        "c3": [np.mean(p * q * r) for p, q, r in lagged_triples],
        "time_reversal_asymmetry": [
            np.mean(r * r * q - q * p * p) for p, q, r in lagged_triples
        ],
    }


def _fit_linear_trend(y):
    y, t = np.array(y), np.arange(len(y))
    if _is_constant(y):
        return {"slope": 0, "intercept": y.mean(), "r_value": 0, "stderr": 0}
    slope, intercept = np.polyfit(t, y, 1)
    rss = np.sum((y - intercept - slope * t) ** 2)
    stderr = math.sqrt(rss / (len(y) - 2) / (len(y) * t.var())) if len(y) > 2 else 0
    return {
        "slope": slope,
        "intercept": intercept,
        "r_value": np.corrcoef(t, y)[0, 1],
        "stderr": stderr,
    }


def trend(x):
    linear_fit = _fit_linear_trend(x)
    # Under the null hypothesis of no trend, the density of r for 12 points is proportional to (1 - r^2)^4.
    density_integral = (np.polynomial.Polynomial([1, 0, -1]) ** 4).integ()
    chunk_fits = [
        _fit_linear_trend(
            [
                agg_func(x[start : start + chunk_size])
                for start in range(0, 12, chunk_size)
            ]
        )
        for chunk_size in (5, 10)
        for agg_func in (np.max, np.min, np.mean, np.var)
    ]
    chunk_features = {
        f"chunk_{name}": [fit[name] for fit in chunk_fits] for name in linear_fit
    }
    return (
        linear_fit
        | {
            "p_value": 1
            - density_integral(abs(linear_fit["r_value"])) / density_integral(1)
        }
        | chunk_features
    )


def spectrum(x):
    coefficients = np.fft.rfft(x)
    real, imaginary = (
        np.where(abs(part) <= EPS, 0.0, part)
        for part in (coefficients.real, coefficients.imag)
    )
    centroid = variance = skew = kurtosis = None
    if abs(x).max() > EPS:
        centroid = np.average(range(7), weights=abs(coefficients))
        variance, third_moment, fourth_moment = (
            np.average((np.arange(7) - centroid) ** order, weights=abs(coefficients))
            for order in (2, 3, 4)
        )
        if variance >= 0.5 - EPS:
            skew = third_moment / variance**1.5
            kurtosis = fourth_moment / variance**2
    return {
        "fourier_real": real,
        "fourier_imag": imaginary,
        "fourier_abs": abs(coefficients),
        "fourier_angle": np.degrees(np.arctan2(imaginary, real)),
        "spectrum_centroid": centroid,
        "spectrum_variance": variance,
        "spectrum_skew": skew,
        "spectrum_kurtosis": kurtosis,
    }


def power_wavelets(x):
    tapered = (x - x.mean()) * np.sin(np.pi * np.arange(12) / 12) ** 2
    power = abs(np.fft.rfft(tapered)) ** 2 / 4.5 * [1, 2, 2, 2, 2, 2, 1]
    u = np.arange(12) - 5.5

    def make_ricker_wavelet(width):
        return (
            2
            / (math.sqrt(3 * width) * np.pi**0.25)
            * (1 - u**2 / width**2)
            * np.exp(-(u**2) / (2 * width**2))
        )

    return {
        "power_density": power[[2, 5]],
        "fourier_entropy": (
            None
            if _is_constant(x)
            else [_entropy(_bin_counts(power / power.max(), n)) for n in BINS]
        ),
        **{
            f"ricker_{width}": np.convolve(x, make_ricker_wavelet(width))[5:17]
            for width in (2, 5, 10, 20)
        },
    }


def entropy(x):
    def match_templates(length, tolerance):
        templates = np.lib.stride_tricks.sliding_window_view(x, length)
        return (
            abs(templates[:, None] - templates[None]).max(axis=2)
            <= tolerance * x.std() + EPS
        )

    def compute_phi(length, tolerance):
        return np.log(match_templates(length, tolerance).mean(axis=1)).mean()

    matches_len3, matches_len2 = (
        np.triu(match_templates(length, 0.2), 1).sum() for length in (3, 2)
    )
    return {
        "binned_entropy": _entropy(_bin_counts(x, 10)),
        "sample_entropy": (
            -math.log(matches_len3 / matches_len2) if matches_len3 else None
        ),
        "approximate_entropy": [
            abs(compute_phi(2, r) - compute_phi(3, r))
            for r in (0.1, 0.3, 0.5, 0.7, 0.9)
        ],
    }


def patterns(x):
    ranks = [np.sum(x < value - EPS) for value in x]

    def count_ordinal_patterns(length):
        return Counter(
            tuple(np.argsort(ranks[i : i + length], kind="stable"))
            for i in range(13 - length)
        )

    def count_lempel_ziv_phrases(bins):
        upper_edges = np.linspace(x.min(), x.max(), bins + 1)[1:]
        seen = set()
        phrase = ()
        for value in x:
            phrase += (np.argmax(value <= upper_edges + EPS),)
            if phrase not in seen:
                seen.add(phrase)
                phrase = ()
        return len(seen)

    return {
        "permutation_entropy": [
            _entropy(count_ordinal_patterns(length).values()) for length in range(3, 8)
        ],
        "lempel_ziv": [count_lempel_ziv_phrases(bins) / 12 for bins in BINS],
    }


def statistical(x):
    return {
        "minimum": x.min(),
        "maximum": x.max(),
        "mean": x.mean(),
        "median": np.median(x),
        "root_mean_square": math.sqrt(np.mean(x * x)),
        "peak_to_peak": np.ptp(x),
        "variance": x.var(),
        "std": x.std(),
        "skewness": None if _is_constant(x) else _standardized_moment(x, 3),
        "kurtosis": None if _is_constant(x) else _standardized_moment(x, 4) - 3,
        "abs_energy": x @ x,
        "average_power": x @ x / 11,
        "percentile_20": np.sort(x)[1],
        "percentile_80": np.sort(x)[8],
        "iqr": np.quantile(x, 0.75) - np.quantile(x, 0.25),
        "mean_abs_deviation": abs(x - x.mean()).mean(),
        "median_abs_deviation": np.median(abs(x - np.median(x))),
        "entropy": _entropy([len(group) for group in _group_equal_values(x)])
        / math.log(12),
        "histogram_mode": x.min()
        + (np.argmax(_bin_counts(x, 10)) + 0.5) * np.ptp(x) / 10,
    }


def temporal(x):
    diffs, centered = np.diff(x), x - x.mean()
    decorrelation_lags = (
        k
        for k in range(1, 12)
        if centered[:-k] @ centered[k:] / (centered @ centered) < 1 / math.e - EPS
    )
    return {
        "mean_diff": diffs.mean(),
        "median_diff": np.median(diffs),
        "mean_abs_diff": abs(diffs).mean(),
        "median_abs_diff": np.median(abs(diffs)),
        "sum_abs_diff": abs(diffs).sum(),
        "area_under_curve": abs(x[1:] + x[:-1]).sum() / 2,
        "signal_distance": np.hypot(1, diffs).sum(),
        "slope": _fit_linear_trend(x)["slope"],
        "centroid": 0 if abs(x).max() <= EPS else np.average(range(12), weights=x * x),
        "positive_turns": _count_peaks(x, 1),
        "negative_turns": _count_peaks(-x, 1),
        "zero_crossings": np.count_nonzero(np.diff(np.sign(x) * (abs(x) > EPS))),
        "autocorrelation_lag": None if _is_constant(x) else next(decorrelation_lags),
    }
