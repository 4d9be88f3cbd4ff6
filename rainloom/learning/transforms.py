"""Transforms that are fitted on the finite training values of each feature and applied to all rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from rainloom.columns import SPLIT, TRAIN
from rainloom.functions.sql import aggregate, select
from rainloom.functions.values import is_finite
from rainloom.learning.slices import slice_columns, values_at_ranks
from rainloom.matrix import FEATURES, FeatureMatrix
from rainloom.operators.scaling import exact_mean, scale


class ImputationValues(NamedTuple):
    low: float
    high: float
    median: float


def compute_feature_statistics(matrix: FeatureMatrix) -> DataFrame:
    """Compute per-feature statistics in one pass. `has_gaps` covers all rows; the rest use only training rows."""
    df = matrix.rows.selectExpr(
        f"{SPLIT} = '{TRAIN}' AS in_train", f"posexplode({FEATURES}) AS (position, raw)"
    )
    df = select(
        df,
        ["position", "raw", "in_train"],
        {"x": f"IF(in_train AND {is_finite('raw')}, raw, NULL)"},
    )
    agg_exprs = {
        "feature": matrix.name_at("position"),
        "n_rows": "count_if(in_train)",
        "n_values": "count(x)",
        "minimum": "min(x)",
        "maximum": "max(x)",
        "varies": "coalesce(max(x) > min(x), false)",
        "mean": exact_mean("x"),
        "scale": scale("x"),
        "has_gaps": f"bool_or(NOT {is_finite('raw')})",
    }
    return aggregate(df, ["position"], agg_exprs)


def _fit(matrix: FeatureMatrix) -> list[Row]:
    return sorted(compute_feature_statistics(matrix).collect())


def _compute_medians(
    matrix: FeatureMatrix, statistics: Sequence[Row], all_features: bool = False
) -> list[float]:
    """Compute exact training medians for features needing imputation, or `all_features`; 0 if skipped or empty."""
    targets = [
        row for row in statistics if (all_features or row.has_gaps) and row.n_values
    ]
    medians = {}
    if targets:
        # Map null and non-finite values to infinity so they sort last and don't shift the ranks of finite values.
        subset = matrix.keep([row.feature for row in targets]).map_values(
            f"IF({is_finite('x')}, x, double('inf'))"
        )
        columns = slice_columns(subset.train, targets[0].n_rows, len(targets))
        middle_values_df = values_at_ranks(
            columns, [((row.n_values - 1) // 2, row.n_values // 2) for row in targets]
        )
        median_rows = aggregate(
            middle_values_df, ["position"], {"median": "avg(value)"}
        ).collect()
        medians = {
            targets[position].feature: median for position, median in median_rows
        }
    return [medians.get(row.feature, 0.0) for row in statistics]


def impute_median(matrix: FeatureMatrix, unfitted: str = "null") -> FeatureMatrix:
    """Replace null and non-finite values with the training median.

    `unfitted` controls how a feature with no finite training value is handled: 'null' sets it to null in every
    row, 'zero' imputes 0, and 'dropped' removes the feature.
    """
    if unfitted not in ("null", "zero", "dropped"):
        raise ValueError(
            f"unfitted must be 'null', 'zero' or 'dropped', not {unfitted!r}"
        )
    statistics = _fit(matrix)
    medians = _compute_medians(matrix, statistics)
    if unfitted == "null":
        medians = [
            median if row.n_values else None for median, row in zip(medians, statistics)
        ]
    imputed = matrix.map_values(
        f"IF({is_finite('x')} AND {{median}} IS NOT NULL, x, {{median}})",
        median=medians,
    )
    return (
        imputed.keep([row.feature for row in statistics if row.n_values])
        if unfitted == "dropped"
        else imputed
    )


def fit_extremes(
    matrix: FeatureMatrix, all_medians: bool = False
) -> dict[str, ImputationValues]:
    """Return each feature's training minimum, maximum and median, or zeros if it has no finite training value.

    By default, medians are computed only for features needing imputation. Set `all_medians` to impute other data too.
    """
    statistics = _fit(matrix)
    medians = _compute_medians(matrix, statistics, all_medians)
    return {
        row.feature: ImputationValues(row.minimum or 0.0, row.maximum or 0.0, median)
        for row, median in zip(statistics, medians)
    }


def impute_extremes(
    matrix: FeatureMatrix, fill_values: Mapping[str, ImputationValues] | None = None
) -> FeatureMatrix:
    """Replace infinities with the training min/max and null or NaN with the median, using `fill_values` if given."""
    fill_values = fit_extremes(matrix) if fill_values is None else fill_values
    return matrix.map_values(
        f"CASE WHEN {is_finite('x')} THEN x WHEN x < 0 THEN {{low}} WHEN NOT isnan(x) AND x > 0 THEN {{high}} "
        "ELSE {median} END",
        **{
            field: [getattr(fill_values[name], field) for name in matrix.names]
            for field in ImputationValues._fields
        },
    )


def impute_counted_extremes(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ImputationValues]:
    """Like `impute_extremes`, for one feature's sorted distinct `values` and `counts`. Also return the fill values."""
    finite_mask = np.isfinite(values)
    fill_values = ImputationValues(0.0, 0.0, 0.0)
    if finite_mask.any():
        finite_values = values[finite_mask] + 0.0
        ranks = counts[finite_mask].cumsum()
        middle_values = finite_values[
            ranks.searchsorted([(ranks[-1] - 1) // 2, ranks[-1] // 2], "right")
        ]
        fill_values = ImputationValues(
            float(finite_values[0]),
            float(finite_values[-1]),
            float(middle_values.mean()),
        )
    return (
        np.nan_to_num(
            values,
            nan=fill_values.median,
            neginf=fill_values.low,
            posinf=fill_values.high,
        ),
        fill_values,
    )


def drop_constant(matrix: FeatureMatrix) -> FeatureMatrix:
    """Keep only the features whose training values vary. No tolerance is applied."""
    return matrix.keep([row.feature for row in _fit(matrix) if row.varies])


def standardize(matrix: FeatureMatrix, keep_constant: bool = True) -> FeatureMatrix:
    """Scale to zero mean and unit population standard deviation. Non-finite values become null.

    Features that are constant in the training rows are only centred, or dropped if `keep_constant` is false.
    """
    statistics = _fit(matrix)
    scaled = matrix.map_values(
        f"IF({is_finite('x')}, (x - {{mean}}) / {{scale}}, NULL)",
        mean=[row.mean for row in statistics],
        scale=[row.scale or 1.0 for row in statistics],
    )
    return (
        scaled
        if keep_constant
        else scaled.keep([row.feature for row in statistics if row.varies])
    )
