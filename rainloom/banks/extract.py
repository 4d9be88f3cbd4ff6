"""Feature extraction over the sliding windows of each series."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from rainloom.banks import complexity, distribution, dynamics, frequency, trend
from rainloom.banks.formulas import Listed, FeatureExpressions, Window
from rainloom.banks.windows import (
    MEASURE,
    WINDOW_BLOCK,
    WINDOW_SIZE,
    build_measure_windows,
)
from rainloom.functions.names import safe_names
from rainloom.functions.sql import aggregate, array, case_when, select
from rainloom.operators.series import Series

FeatureFamily = Callable[[Window], FeatureExpressions]

FULL_BANK: tuple[FeatureFamily, ...] = (
    distribution.moments,
    distribution.shape,
    distribution.repeats,
    dynamics.changes,
    dynamics.positions,
    trend.autocorrelation,
    trend.trend,
    frequency.spectrum,
    frequency.power_wavelets,
    complexity.entropy,
    complexity.patterns,
)
COMPACT_BANK: tuple[FeatureFamily, ...] = (distribution.statistical, dynamics.temporal)


def _build_formulas(
    families: Sequence[FeatureFamily], size: int
) -> tuple[Window, FeatureExpressions]:
    window = Window(size)
    return window, {
        name: feature for family in families for name, feature in family(window).items()
    }


def extract_feature_table(
    df: DataFrame,
    series: Series,
    measures: Sequence[str],
    families: Sequence[FeatureFamily],
    size: int = WINDOW_SIZE,
) -> DataFrame:
    """Return one row per window and measure, with the non-measure columns of `df`, `measure_name` and the features."""
    window, features = _build_formulas(families, size)
    feature_exprs = {
        name: (
            f"IF({feature.defined}, {array(feature.entries)}, NULL)"
            if isinstance(feature, Listed)
            else feature
        )
        for name, feature in features.items()
    }
    passthrough_cols = [name for name in df.columns if name not in measures]
    return select(
        window.with_helpers(build_measure_windows(df, series, measures, size)),
        [*passthrough_cols, MEASURE],
        feature_exprs,
    )


def _flatten_formulas(
    families: Sequence[FeatureFamily], size: int
) -> tuple[Window, dict[str, str]]:
    """Return the window and one SQL expression per scalar feature, expanding array features into their elements."""
    window, features = _build_formulas(families, size)
    feature_exprs: dict[str, str] = {}
    for name, feature in features.items():
        if isinstance(feature, Listed):
            feature_exprs |= {
                f"{name}_{i}": f"IF({feature.defined}, {sql}, NULL)"
                for i, sql in enumerate(feature.entries)
            }
        else:
            feature_exprs[name] = feature
    return window, {name: f"double({sql})" for name, sql in feature_exprs.items()}


def _feature_names(measure: str, features: Collection[str]) -> list[str]:
    return safe_names(f"{measure}__{name}" for name in features)


def get_bank_feature_names(
    measures: Sequence[str], families: Sequence[FeatureFamily], size: int = WINDOW_SIZE
) -> list[str]:
    _, feature_exprs = _flatten_formulas(families, size)
    return [
        name for measure in measures for name in _feature_names(measure, feature_exprs)
    ]


def extract_measure_vectors(
    df: DataFrame,
    series: Series,
    measures: Sequence[str],
    families: Sequence[FeatureFamily],
    size: int = WINDOW_SIZE,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return one row per complete window and measure with a `features` array, and the feature names by measure."""
    window, feature_exprs = _flatten_formulas(families, size)
    passthrough_cols = [name for name in df.columns if name not in measures]
    windows_df = window.with_helpers(
        build_measure_windows(df, series, measures, size, complete_only=True)
    )
    vectors_df = select(
        windows_df,
        [*passthrough_cols, MEASURE],
        {"features": array(feature_exprs.values())},
    )
    return vectors_df, {
        measure: _feature_names(measure, feature_exprs) for measure in measures
    }


def extract_feature_vectors(
    df: DataFrame,
    series: Series,
    measures: Sequence[str],
    families: Sequence[FeatureFamily],
    size: int = WINDOW_SIZE,
    wanted: Collection[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return one row per complete window with a `features` array, and the feature names.

    If `wanted` is given, only those features are included. Thousands of columns would overwhelm the query
    planner, so the expressions are evaluated on one row per measure and then aggregated into a single array.
    """
    window, feature_exprs = _flatten_formulas(families, size)
    output_names = {
        measure: dict(zip(feature_exprs, _feature_names(measure, feature_exprs)))
        for measure in measures
    }
    measures_by_feature = {
        feature: [
            m for m in measures if wanted is None or output_names[m][feature] in wanted
        ]
        for feature in feature_exprs
    }
    selected_features = [
        feature for feature in feature_exprs if measures_by_feature[feature]
    ]

    def build_feature_expr(feature: str) -> str:
        conditional_expr = f"IF({MEASURE} IN ({', '.join(map(repr, measures_by_feature[feature]))}), {feature_exprs[feature]}, NULL)"
        return (
            feature_exprs[feature]
            if len(measures_by_feature[feature]) == len(measures)
            else conditional_expr
        )

    def build_indices_expr(measure: str) -> str:
        return f"CAST({array(str(i) for i, feature in enumerate(selected_features) if measure in measures_by_feature[feature])} AS ARRAY<INT>)"

    passthrough_cols = [name for name in df.columns if name not in measures]
    windows_df = window.with_helpers(
        build_measure_windows(df, series, measures, size, complete_only=True)
    )
    value_exprs = {
        "_figures": f"explode(array(CAST({array(map(build_feature_expr, selected_features))} AS ARRAY<DOUBLE>)))"
    }
    indices_expr = case_when(
        (f"{MEASURE} = {measure!r}", build_indices_expr(measure))
        for measure in measures
    )
    subvector_exprs = {
        "_place": f"array_position({array(map(repr, measures))}, {MEASURE})",
        "_part": (
            "_figures"
            if wanted is None
            else f"transform({indices_expr}, i -> _figures[i])"
        ),
    }
    subvectors_df = select(
        select(windows_df, [*passthrough_cols, WINDOW_BLOCK, MEASURE], value_exprs),
        [*passthrough_cols, WINDOW_BLOCK],
        subvector_exprs,
    )
    aggregated_df = aggregate(
        subvectors_df,
        [*passthrough_cols, WINDOW_BLOCK],
        {"_parts": "sort_array(collect_list(struct(_place, _part)))"},
    )
    vectors_df = select(
        aggregated_df, passthrough_cols, {"features": "flatten(_parts._part)"}
    )
    return vectors_df, safe_names(
        output_names[m][feature]
        for m in measures
        for feature in selected_features
        if m in measures_by_feature[feature]
    )
