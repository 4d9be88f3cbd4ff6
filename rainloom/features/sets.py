"""Custom and weather-memory feature sets. Train and test are separate series, so test rows never use train history."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rainloom.columns import CORE_MEASURES, RAIN_NEXT, SPLIT, STATION, TIME, TRAIN
from rainloom.features import interactions, lags, rain, rolling, smoothing
from rainloom.features.cross_correlation import TOP_LAGS, cross_correlations, top_lags
from rainloom.functions.sql import array, double, select
from rainloom.matrix import FEATURES, FeatureMatrix
from rainloom.operators.labels import next_hour_targets, with_next_label
from rainloom.operators.series import (
    PREPARED,
    Features,
    Series,
    combine_features,
    derive_features,
)
from rainloom.operators.validation import require_complete, require_time

WET_STREAK = "wet_streak_v2"
DRY_STREAK = "dry_streak_v2"

# Output tables store each large feature group as one array column and all other features as scalar columns.
_TABLE_KEY = (STATION, TIME, SPLIT, RAIN_NEXT)
_ARRAY_GROUPS = (
    "change_features",
    "ewma",
    "rolling_moments",
    "rolling_spread_trend",
    "lags_and_deltas",
    "rolling_summary",
    "weather_interactions",
)
_INTEGER_FEATURE_TYPES = {
    **dict.fromkeys(["rain_now", "rain_prev_1h"], "int"),
    **dict.fromkeys(
        ["wet_streak_hours", "dry_streak_hours", WET_STREAK, DRY_STREAK], "bigint"
    ),
}


def build_custom_groups(
    selected_lags: Mapping[str, Sequence[int]], measures: Sequence[str] = CORE_MEASURES
) -> dict[str, Features]:
    """Return the custom feature groups in column order (235 features for the core measures with three lags each)."""
    return {
        "measures": Features({name: name for name in measures}),
        "change_features": lags.differences(measures)
        + lags.difference_products(measures),
        "cycles": interactions.daily_and_yearly_cycles(TIME),
        "top_lags": lags.selected_lags(
            {name: selected_lags.get(name, ()) for name in measures}
        ),
        "ewma": smoothing.weighted_means(measures, PREPARED),
        "rolling_moments": rolling.rolling_moments(measures),
        "rolling_spread_trend": rolling.spread_and_trend(measures),
        "streaks": (
            rain.wet_dry_streaks() if rain.PRECIPITATION in measures else Features()
        ),
    }


def build_memory_groups(measures: Sequence[str] = CORE_MEASURES) -> dict[str, Features]:
    """Return the weather-memory feature groups in column order (408 features for the core measures)."""
    has_rain = rain.PRECIPITATION in measures
    return {
        "measures": Features({name: name for name in measures}),
        "lags_and_deltas": lags.fixed_lags(measures) + lags.deltas(measures),
        "rolling_summary": rolling.rolling_summary(measures),
        "rain_memory": rain.rain_memory() if has_rain else Features(),
        "streaks": rain.streaks(WET_STREAK, DRY_STREAK) if has_rain else Features(),
        "weather_interactions": interactions.weather_interactions(measures),
        "cycles": interactions.cyclical_time(TIME),
    }


def compute_train_cross_correlations(
    hourly_df: DataFrame, labels_df: DataFrame, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    """Compute the cross-correlations between each measure and next-hour rain on labelled training rows."""
    return cross_correlations(
        with_next_label(hourly_df.filter(f"{SPLIT} = '{TRAIN}'"), labels_df),
        PREPARED,
        measures,
    )


def fit_lags(
    hourly_df: DataFrame, labels_df: DataFrame, measures: Sequence[str] = CORE_MEASURES
) -> dict[str, list[int]]:
    """Validate the input for the custom feature set and select its lags from the training rows."""
    require_time(hourly_df)
    require_complete(hourly_df, measures)
    return top_lags(compute_train_cross_correlations(hourly_df, labels_df, measures))


def build_custom_features(
    hourly_df: DataFrame,
    labels_df: DataFrame,
    selected_lags: Mapping[str, Sequence[int]],
    measures: Sequence[str] = CORE_MEASURES,
    series: Series = PREPARED,
) -> FeatureMatrix:
    """Build the custom feature matrix for labelled rows, dropping rows with missing features."""
    return build_labelled_matrix(
        hourly_df, labels_df, build_custom_groups(selected_lags, measures), series
    ).drop_incomplete()


def memory_features(
    hourly_df: DataFrame,
    labels_df: DataFrame,
    measures: Sequence[str] = CORE_MEASURES,
    series: Series = PREPARED,
    unlabelled_too: bool = False,
) -> FeatureMatrix:
    """Build the weather-memory matrix from the available `measures`, dropping rows with null or non-finite features."""
    require_time(hourly_df)
    groups = build_memory_groups(_get_available_measures(hourly_df, measures))
    return build_labelled_matrix(
        hourly_df, labels_df, groups, series, unlabelled_too
    ).drop_incomplete(infinite_too=True)


def build_custom_table(
    hourly_df: DataFrame, labels_df: DataFrame, series: Series = PREPARED
) -> DataFrame:
    """Build the table of custom feature groups, with lags selected from the training rows.

    `top_lag_<r>` holds each measure at its `r`th strongest lag, or null if that lag is 0.
    """
    selected_lags = fit_lags(hourly_df, labels_df)
    matrix = build_custom_features(hourly_df, labels_df, selected_lags, series=series)
    columns = {}

    def build_top_lag_expr(measure: str, rank: int) -> str:
        lag = selected_lags[measure][rank] if measure in selected_lags else 0
        return matrix.entry(lags.lag_name(measure, lag)) if lag else double(None)

    for name, group in build_custom_groups(selected_lags).items():
        if name == "top_lags":
            columns |= {
                f"top_lag_{r + 1}": array(
                    build_top_lag_expr(c, r) for c in CORE_MEASURES
                )
                for r in range(TOP_LAGS)
            }
        else:
            columns |= _group_columns(matrix, name, group)
    return select(matrix.rows, _TABLE_KEY, columns)


def build_memory_table(
    hourly_df: DataFrame,
    labels_df: DataFrame,
    series: Series = PREPARED,
    unlabelled_too: bool = False,
) -> DataFrame:
    """Build the table of weather-memory feature groups."""
    matrix = memory_features(
        hourly_df, labels_df, CORE_MEASURES, series, unlabelled_too
    )
    columns = {}
    for name, group in build_memory_groups(
        _get_available_measures(hourly_df, CORE_MEASURES)
    ).items():
        columns |= _group_columns(matrix, name, group)
    return select(matrix.rows, _TABLE_KEY, columns)


def _group_columns(matrix: FeatureMatrix, name: str, group: Features) -> dict[str, str]:
    if name in _ARRAY_GROUPS:
        return {name: matrix.entries(group.names)}
    return {
        feature: f"{_INTEGER_FEATURE_TYPES.get(feature, 'double')}({matrix.entry(feature)})"
        for feature in group.names
    }


def _get_available_measures(hourly_df: DataFrame, measures: Sequence[str]) -> list[str]:
    return [name for name in measures if name in hourly_df.columns]


def build_labelled_matrix(
    hourly_df: DataFrame,
    labels_df: DataFrame,
    groups: Mapping[str, Features],
    series: Series,
    unlabelled_too: bool = False,
) -> FeatureMatrix:
    """Build the feature matrix for `groups` with next-hour labels, keeping rows with missing features."""
    features = combine_features(groups.values())
    vector = replace(
        features,
        columns={
            FEATURES: array(f"double({expr})" for expr in features.columns.values())
        },
    )
    # Join labels while the rows are still narrow. Filter unlabelled rows afterwards, as lags and windows need them.
    features_df = derive_features(
        hourly_df,
        series.as_spaced_in(hourly_df),
        vector,
        beside=next_hour_targets(labels_df),
    )
    output_df = (
        features_df
        if unlabelled_too
        else features_df.filter(f"{RAIN_NEXT} IS NOT NULL")
    )
    return FeatureMatrix(output_df.select(*_TABLE_KEY, FEATURES), features.names)
