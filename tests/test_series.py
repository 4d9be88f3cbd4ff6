"""Tests for time series operators. A small block size forces every feature to span many block boundaries."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from rainloom.features import interactions, lags, rolling
from rainloom.operators.series import READINGS, derive_features
from tests.helpers import assert_close, timestamp_at, make_series, make_dataframe

SMALL_BLOCK_SERIES = replace(READINGS, block_size=7)


@pytest.fixture(scope="module")
def ragged() -> pd.DataFrame:
    """Return irregular series with bursts, long gaps, long null runs, a stuck sensor and a single-row station."""
    rng, stations = np.random.default_rng(0), []
    for code, length in (("long", 700), ("short", 9), ("single", 1)):
        minutes = rng.choice(
            [1, 10, 60, 600, 20_000], length, p=[0.3, 0.3, 0.3, 0.08, 0.02]
        ).cumsum()
        x = np.where(
            rng.random(length) < 0.2, np.nan, 1000 + rng.normal(size=length).round(1)
        )
        x[:3], x[100:220], x[300:330], x[680:] = np.nan, np.nan, 1000.1, np.nan
        stations.append(
            pd.DataFrame(
                {
                    "station_code": code,
                    "ts": [timestamp_at(m / 60) for m in minutes.tolist()],
                    "x": x,
                }
            )
        )
    return pd.concat(stations, ignore_index=True)


@pytest.fixture(scope="module")
def rows(spark, ragged):
    records = (
        ragged.sample(frac=1, random_state=0).replace({np.nan: None}).to_dict("records")
    )
    return make_dataframe(
        spark, "station_code string, ts timestamp_ntz, x double", records
    )


def _to_sorted_pandas(df) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values(["station_code", "ts"], ignore_index=True)
    )


def _transform_per_station(ragged, func) -> np.ndarray:
    return ragged.set_index("ts").groupby("station_code").x.transform(func).to_numpy()


def test_lags_of_any_length_use_row_offsets(rows, ragged):
    offsets = [1, 40, lags.LONGEST_COPIED_LAG + 30, 999_999_999]
    result = _to_sorted_pandas(
        lags.add_lags(
            rows, SMALL_BLOCK_SERIES, {"x": [0, -2, 1, *offsets], "absent": [3]}
        )
    )
    assert list(result.columns[3:]) == [f"x_lag_{k}" for k in offsets]
    for k in offsets:
        assert_close(result[f"x_lag_{k}"], ragged.groupby("station_code").x.shift(k))


def test_rolling_moments_across_blocks_and_batches(spark, rows, ragged):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        result = _to_sorted_pandas(
            derive_features(
                rows, SMALL_BLOCK_SERIES, rolling.rolling_moments(["x"], [0, 1, 6])
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [name[7:] for name in result.columns[3:]] == [
        "1_mean",
        "6_mean",
        "6_std",
        "6_skew",
        "6_kurt",
    ]

    def compute_expected(agg_func):
        return _transform_per_station(
            ragged,
            lambda x: x.shift()
            .rolling(6, min_periods=1)
            .apply(lambda w: agg_func(w.dropna())),
        )

    assert_close(result.x_roll_6_mean, compute_expected(pd.Series.mean))
    assert_close(result.x_roll_6_std, compute_expected(pd.Series.std))
    assert_close(result.x_roll_6_skew, compute_expected(lambda w: (w - w.min()).skew()))
    assert_close(
        result.x_roll_6_kurt,
        compute_expected(lambda w: -3 if len(w) > 3 and w.nunique() == 1 else w.kurt()),
    )


@pytest.mark.parametrize(
    ("hours", "is_hourly"),
    [([0.5, 1.5, 2.5], True), ([0, 1, 3], False), ([0, 0.5, 2], False), ([7], True)],
)
def test_detects_hourly_frequency(spark, hours, is_hourly):
    inferred_series = READINGS.as_spaced_in(
        make_series(spark, [1.0] * len(hours), hours)
    )
    assert inferred_series == (READINGS.hourly() if is_hourly else READINGS)


def test_skips_features_for_missing_measures():
    assert interactions.weather_interactions(["humidity", "pressure"]).names == [
        "humidity_pressure_interaction",
        "pressure_tendency_3h",
        "pressure_tendency_6h",
        "pressure_tendency_ratio_6_24h",
    ]
    assert interactions.pairwise_products(
        [("a", "b"), ("a", "c")], ["a", "c"]
    ).names == ["a_x_c"]
    assert lags.difference_products(["a"]).names == []


def test_logs_invalid_lag_settings(spark, caplog):
    entries = [
        ("x", "3"),
        ("x", " 03 "),
        ("x", "0"),
        ("x", "2.5"),
        ("x", "1234567890"),
        ("X", "1"),
        (None, None),
    ]
    settings_df = make_dataframe(
        spark,
        "lag_settings",
        [{"measure_name": m, "lag_text": text} for m, text in entries],
    )
    assert lags.read_lag_settings(settings_df, ["x"]) == {"x": [3]}
    reasons = sorted(
        record.args[-1] for record in caplog.records if record.name == lags.__name__
    )
    assert reasons == ["malformed_lag"] * 2 + ["unknown_measure"] * 2 + ["zero_lag"]
    assert lags.build_lag_table(make_series(spark, [1.0]), READINGS, {}).isEmpty()


def test_side_input_matches_left_join_with_duplicate_and_null_keys(spark):
    df = make_series(spark, list(map(float, range(20))))
    df = df.union(df.where("x = 19")).union(
        df.where("x = 3").selectExpr("string(NULL)", "ts", "x")
    )
    labels = [
        ("A", 2, 1),
        ("A", 6, 0),
        ("A", 6, 0),
        ("A", 7, None),
        ("A", 19, 1),
        ("A", 30, 1),
        (None, 3, 1),
    ]
    labels = [
        {"station_code": code, "ts": timestamp_at(hour), "rain": rain}
        for code, hour, rain in labels
    ]
    labels_df = make_dataframe(
        spark, "station_code string, ts timestamp_ntz, rain int", labels
    )
    series = SMALL_BLOCK_SERIES.hourly()
    features = lags.differences(["x"])
    expected_df = derive_features(
        df.join(labels_df, series.row_key, "left"), series, features
    )
    actual_df = derive_features(df, series, features, labels_df)
    assert actual_df.dtypes == expected_df.dtypes and Counter(
        actual_df.collect()
    ) == Counter(expected_df.collect())
