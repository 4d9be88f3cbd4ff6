"""Tests that each built-in experiment and its seven learners satisfy invariants and minimum quality thresholds.

A boosted model runs six Spark jobs per round regardless of row count, so only the custom experiment runs all 100
rounds. The others run concurrently on one small station with 10 rounds.
"""

import duckdb
import numpy as np
import pandas as pd
import pytest
from rainloom.columns import CORE_MEASURES
from rainloom.learning import trees
from rainloom.learning.learners import LEARNERS
from rainloom.learning.transforms import impute_extremes
from rainloom.operators.labels import with_label
from rainloom.plans.feature_sets import full_bank_matrix
from rainloom.sources.splits import read_prepared
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_observation,
    make_dataframe,
)
from tests.learning_data import assert_results_consistent, class_sizes

HOURS = 600
# Per feature set: the unusable warm-up hours at the start of a series, and whether its classes are rebalanced.
FEATURE_SETS = {
    "custom": (26, False),
    "memory": (49, True),
    "compact_bank": (12, True),
    "full_bank": (12, True),
}


def _make_weather_data() -> pd.DataFrame:
    """Generate synthetic data for one rainy station where high humidity predicts rain in the next hour."""
    rng = np.random.default_rng(11)
    weather = pd.DataFrame(
        rng.normal(size=(HOURS + 1, len(CORE_MEASURES))).round(2), columns=CORE_MEASURES
    )
    weather["rain"] = (
        weather.humidity.shift() + rng.normal(size=HOURS + 1) / 3 > 0.15
    ).astype(int)
    return weather.assign(
        precipitation=weather.rain * (0.2 + weather.precipitation.abs())
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write the synthetic station's raw observations and prepared tables covering the latest 20% of them."""
    path = tmp_path_factory.mktemp("station")
    weather = _make_weather_data().to_dict("records")
    splits = ["train"] * (HOURS * 4 // 5) + ["test"] * (HOURS // 5)
    hourly_rows = [
        {"station_code": "A", "ts": timestamp_at(h), "split": split} | weather[h]
        for h, split in enumerate(splits)
    ]
    observations = [
        make_observation(h, "A", h, **weather[h % len(weather)])
        for h in range(-4 * len(weather), len(weather))
    ]
    for name, rows in (
        ("prepared_hours", hourly_rows),
        ("rain_labels", hourly_rows),
        ("observations", observations),
    ):
        make_dataframe(spark, name, rows).coalesce(1).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def _get_validated_rows(
    rows: list, feature_set: str, models: tuple, folder: str
) -> list:
    """Return one feature set's result rows after checking the invariants shared by all feature sets."""
    feature_set_rows, (warmup_hours, rebalanced) = [
        row for row in rows if row.feature_set == feature_set
    ], FEATURE_SETS[feature_set]
    assert sorted((row.model_name, row.learner) for row in feature_set_rows) == sorted(
        (m, LEARNERS[m].method) for m in models
    )
    with duckdb.connect() as conn:
        conn.register("rain_labels", pd.read_parquet(f"{folder}/rain_labels.parquet"))
        assert_results_consistent(
            feature_set_rows, class_sizes(conn, warmup_hours), rebalanced
        )
    return feature_set_rows


def test_feature_selection_and_imputation_ignore_test_rows(spark, folder):
    hours_df, labels_df = read_prepared(spark, folder)
    perturbed_df = hours_df.selectExpr(
        "station_code", "ts", "split", "IF(split = 'test', 1e6, humidity) AS humidity"
    )
    baseline, perturbed = (
        full_bank_matrix(df, labels_df, measures=["humidity"])
        for df in (hours_df, perturbed_df)
    )
    assert baseline.names == perturbed.names and baseline.names
    assert_same_rows(baseline.train.toArrow(), perturbed.train.toArrow())
