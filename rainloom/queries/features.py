"""Feature engineering queries. Large feature groups are returned as arrays, in measure order."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from rainloom.columns import (
    BRACKETED_MEASURES,
    CORE_MEASURES,
    MEASURES,
    SPLIT,
    STATION,
    TIME,
)
from rainloom.features import interactions, lags, rain, rolling, sets, smoothing
from rainloom.functions.sql import array, select
from rainloom.functions.times import plus_hours
from rainloom.operators.readings import to_readings
from rainloom.operators.series import GAP_FREE, READINGS, Features, derive_features
from rainloom.plans import refresh
from rainloom.plans.explore import envelope_profile
from rainloom.session import tuned
from rainloom.sources.splits import read_prepared
from rainloom.sources.tables import read_table
from rainloom.workspace import new_scratch_path

_READING_KEY = (STATION, TIME)
_HOUR_KEY = (STATION, TIME, SPLIT)


def _readings(
    spark: SparkSession, folder: str, columns: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    return to_readings(read_table(spark, folder, "observations"), columns)


def _as_columns(features: Features) -> dict[str, str]:
    return {name: name for name in features.names}


def _as_arrays(features: Features) -> dict[str, str]:
    """Group features named `<measure>_<suffix>` into one array expression per suffix."""
    prefix = f"{CORE_MEASURES[0]}_"
    suffixes = [
        name.removeprefix(prefix) for name in features.names if name.startswith(prefix)
    ]
    return {
        suffix: array(f"{measure}_{suffix}" for measure in CORE_MEASURES)
        for suffix in suffixes
    }


def _derive_reading_features(
    spark: SparkSession, folder: str, features: Features, layout=_as_columns
) -> DataFrame:
    return select(
        derive_features(_readings(spark, folder), READINGS, features),
        _READING_KEY,
        layout(features),
    )


def _derive_hourly_features(
    spark: SparkSession, folder: str, features: Features, layout=_as_columns
) -> DataFrame:
    hours = read_table(spark, folder, "prepared_hours")
    return select(
        derive_features(hours, GAP_FREE, features), _HOUR_KEY, layout(features)
    )


@tuned
def change_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first differences of the measures and the pairwise products of those differences."""
    return _derive_reading_features(
        spark,
        folder,
        lags.differences(CORE_MEASURES) + lags.difference_products(CORE_MEASURES),
    )


@tuned
def configured_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lags configured in the settings table. Invalid entries are logged and skipped."""
    lags_by_measure = lags.read_lag_settings(
        read_table(spark, folder, "lag_settings"), CORE_MEASURES
    )
    return lags.build_lag_table(
        _readings(spark, folder, list(lags_by_measure)), READINGS, lags_by_measure
    )


@tuned
def ewma(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponentially weighted moving averages over each station's full history."""
    return smoothing.add_weighted_means(
        _readings(spark, folder), READINGS, CORE_MEASURES
    ).drop(*CORE_MEASURES)


@tuned
def rolling_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, standard deviation, skewness and kurtosis of the previous 3, 6 and 12 readings."""
    return _derive_reading_features(
        spark, folder, rolling.rolling_moments(CORE_MEASURES), _as_arrays
    )


@tuned
def rolling_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported minimum and maximum with rolling statistics, to evaluate those as replacements."""
    columns = [name for name in MEASURES if name.startswith(BRACKETED_MEASURES)]
    return envelope_profile(_readings(spark, folder, columns), READINGS)


@tuned
def pairwise_products(
    spark: SparkSession,
    folder: str,
    pairs: Iterable[tuple[str, str]] = tuple(combinations(CORE_MEASURES, 2)),
) -> DataFrame:
    """Compute the product of each pair of measures. Defaults to all pairs of core measures."""
    pairs = list(pairs)
    readings = _readings(
        spark,
        folder,
        [name for name in MEASURES if any(name in pair for pair in pairs)],
    )
    return select(
        readings,
        _READING_KEY,
        interactions.pairwise_products(pairs, readings.columns).columns,
    )


@tuned
def cyclical_time(spark: SparkSession, folder: str) -> DataFrame:
    """Encode hour of day, month and day of year as sine/cosine pairs."""
    return select(
        read_table(spark, folder, "prepared_hours"),
        _HOUR_KEY,
        interactions.cyclical_time(TIME).columns,
    )


@tuned
def lags_and_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lags of up to 48 hours and deltas over 1, 3 and 6 hours."""
    return _derive_hourly_features(
        spark,
        folder,
        lags.fixed_lags(CORE_MEASURES) + lags.deltas(CORE_MEASURES),
        _as_arrays,
    )


@tuned
def rolling_spread_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range, interquartile range, z-score and slope over the previous 24 hours."""
    return _derive_hourly_features(
        spark, folder, rolling.spread_and_trend(CORE_MEASURES)
    )


@tuned
def rolling_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling statistics over the previous 3 to 48 hours and the current value's deviation from each mean."""
    return _derive_hourly_features(
        spark, folder, rolling.rolling_summary(CORE_MEASURES), _as_arrays
    )


@tuned
def wet_dry_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wet and dry streak lengths and the rolling fraction of wet hours."""
    return _derive_hourly_features(spark, folder, rain.wet_dry_streaks())


@tuned
def precip_memory(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total, maximum and frequency of precipitation over the previous 3 to 48 hours."""
    return _derive_hourly_features(spark, folder, rain.rain_memory())


@tuned
def weather_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dew-point spread, humidity products, pressure tendency and gustiness from the available measures."""
    hours = read_table(spark, folder, "prepared_hours", declared=False)
    features = interactions.weather_interactions(hours.columns)
    return derive_features(hours, GAP_FREE, features).select(
        *_HOUR_KEY, *features.names
    )


@tuned
def cross_correlation_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-correlate each measure with next-hour rain at lags of 0 to 24 hours and flag its three strongest lags."""
    return sets.compute_train_cross_correlations(*read_prepared(spark, folder))


@tuned
def features_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled custom feature matrix, with lags selected on the training split."""
    return sets.build_custom_table(*read_prepared(spark, folder), GAP_FREE)


@tuned
def features_memory(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled weather-memory feature matrix."""
    return sets.build_memory_table(*read_prepared(spark, folder), GAP_FREE)


@tuned
def refresh_memory_features(
    spark: SparkSession, folder: str, new_hours: int = 24
) -> DataFrame:
    """Write the weather-memory matrix without the last `new_hours` hours, refresh it and return the appended rows."""
    hours, labels = read_prepared(spark, folder)
    cutoff = hours.selectExpr(
        f"string({plus_hours(f'max({TIME})', -new_hours)})"
    ).first()[0]
    cutoff_filter = f"{TIME} <= TIMESTAMP_NTZ'{cutoff}'" if cutoff else "false"
    matrix_path = new_scratch_path(spark, "memory-matrix")
    refresh.refresh_memory_features(
        hours.filter(cutoff_filter),
        labels.filter(cutoff_filter),
        matrix_path,
        series=GAP_FREE,
    )
    return refresh.refresh_memory_features(
        hours, labels, matrix_path, since=cutoff, series=GAP_FREE
    )
