"""Feature selection by top-k score or by greedy minimum redundancy, maximum relevance (mRMR)."""

import numpy as np
from pyspark.sql import DataFrame

from rainloom.functions.sql import add_columns, aggregate, over
from rainloom.functions.values import TOLERANCE, is_finite
from rainloom.matrix import FEATURES, LABEL, FeatureMatrix
from rainloom.operators.correlation import pairwise_correlations
from rainloom.operators.scaling import exact_mean
from rainloom.sources.tables import create_local_dataframe

# Absolute correlations are clipped to this lower bound to keep scores finite.
REDUNDANCY_FLOOR = 0.001

# Greedy selection collects the full pairwise correlation matrix to the driver.
MAX_MRMR_FEATURES = 4000


def mark_top_k(scores_df: DataFrame, score: str, k: int) -> DataFrame:
    """Flag the top `k` rows of a per-`feature` table as `selected`, breaking ties by descending feature name."""
    return add_columns(
        scores_df,
        {"selected": f"row_number() {over([], f'{score} DESC, feature DESC')} <= {k}"},
    )


def keep_selected(matrix: FeatureMatrix, selection_df: DataFrame) -> FeatureMatrix:
    """Keep the features flagged as `selected` in a per-`feature` table, preserving their order in the matrix."""
    selected = {
        row.feature
        for row in selection_df.filter("selected").select("feature").collect()
    }
    return matrix.keep([name for name in matrix.names if name in selected])


def compute_class_moments(matrix: FeatureMatrix) -> DataFrame:
    """Compute `n`, `mean` and population `variance` per feature `position` and class on the training rows."""
    values_df = matrix.train.selectExpr(
        LABEL, f"posexplode({FEATURES}) AS (position, x)"
    )
    agg_exprs = {
        "n": "count(x)",
        "mean": exact_mean("x"),
        "variance": "IF(min(x) = max(x), 0D, var_pop(x))",
    }
    return aggregate(values_df, ["position", LABEL], agg_exprs)


def compute_f_statistics(matrix: FeatureMatrix) -> DataFrame:
    """Compute each feature's one-way ANOVA F-statistic on the training rows; null if within-class variance is zero."""
    ss_between = "pow(max(mean) - min(mean), 2) * min(n) / sum(n) * max(n)"
    agg_exprs = {
        "feature": matrix.name_at("position"),
        "f_statistic": f"try_divide({ss_between} * (sum(n) - 2), sum(n * variance))",
    }
    return aggregate(compute_class_moments(matrix), ["position"], agg_exprs).drop(
        "position"
    )


def select_mrmr(matrix: FeatureMatrix, k: int) -> DataFrame:
    """Select up to `k` finite features by minimum redundancy and maximum relevance (Ding and Peng, 2005).

    Each step selects the feature with the highest ratio of F-statistic to mean absolute correlation with those
    already selected, breaking ties by ascending name. Only features with a finite, positive F-statistic are eligible.
    """
    if len(matrix.names) > MAX_MRMR_FEATURES:
        raise ValueError(
            f"Cannot weigh more than {MAX_MRMR_FEATURES} features against each other"
        )
    candidates = sorted(
        compute_f_statistics(matrix)
        .filter(f"{is_finite('f_statistic')} AND f_statistic > 0")
        .collect()
    )
    positions = [matrix.names.index(row.feature) for row in candidates]
    relevance = np.array([row.f_statistic for row in candidates])
    correlations = np.maximum(
        _absolute_correlations(matrix)[np.ix_(positions, positions)], REDUNDANCY_FLOOR
    )

    selected, ranking = [], []
    for rank in range(1, min(k, len(candidates)) + 1):
        redundancy = (
            correlations[selected].mean(axis=0)
            if selected
            else np.ones(len(candidates))
        )
        scores = relevance / redundancy
        scores[selected] = 0
        best = int(np.argmax(scores >= scores.max() * (1 - TOLERANCE)))
        ranking.append(
            (
                rank,
                *candidates[best],
                float(redundancy[best]) if selected else None,
                float(scores[best]),
            )
        )
        selected.append(best)
    schema = "rank_no int, feature string, f_statistic double, redundancy double, score double"
    return create_local_dataframe(matrix.rows.sparkSession, ranking, schema)


def _absolute_correlations(matrix: FeatureMatrix) -> np.ndarray:
    pairs = (
        pairwise_correlations(matrix.train, [], FEATURES)
        .filter("r IS NOT NULL")
        .toArrow()
    )
    correlations = np.zeros((len(matrix.names),) * 2)
    correlations[pairs["a"].to_numpy(), pairs["b"].to_numpy()] = np.abs(
        pairs["r"].to_numpy()
    )
    return correlations + correlations.T
