"""End-to-end tests for preprocessing, incremental refresh, experiments and studies."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rainloom.columns import CORE_MEASURES
from rainloom.features import sets
from rainloom.matrix import FeatureMatrix
from rainloom.operators.series import GAP_FREE
from rainloom.plans.explore import explore
from rainloom.plans.refresh import refresh_memory_features
from rainloom.sources.splits import read_prepared, write_splits
from rainloom.sources.store import StoredTable
from rainloom.sources.tables import read_table
from tests.helpers import assert_same_rows, timestamp_at, make_dataframe
from tests.learning_data import class_sizes


def _read_csv_folder(folder: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))), ignore_index=True)


def test_feature_matrix_round_trip_preserves_feature_names(
    spark, small_tables, tmp_path
):
    features_df = spark.read.parquet(f"{small_tables}/feature_rows.parquet")
    FeatureMatrix.from_columns(features_df).keep(["f09", "f02"]).save(str(tmp_path))
    loaded_df = FeatureMatrix.load(spark, str(tmp_path)).to_columns()
    assert_same_rows(
        loaded_df.toArrow(),
        features_df.select("row_id", "split", "rain_next", "f09", "f02").toArrow(),
    )


def test_explore_writes_chart_data_per_station(spark, small_tables, tmp_path):
    overview = (
        explore(read_table(spark, small_tables, "observations"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    hours_by_station = overview.groupby("station_code").n_hours.first().to_dict()
    outputs = {folder.name: pd.read_parquet(folder) for folder in tmp_path.iterdir()}
    assert len(outputs) == 10 and all(len(table) for table in outputs.values())

    def sum_by_station(table_name: str, count_col: str) -> pd.Series:
        return outputs[table_name].groupby("station_code")[count_col].sum()

    assert sum_by_station("class_counts", "n_hours").to_dict() == hours_by_station
    assert (sum_by_station("histograms", "n_values") / 9).to_dict() == hours_by_station
    assert (sum_by_station("box_stats", "n_values") / 9).to_dict() == hours_by_station
    assert (
        sum_by_station("correlations", "n_pairs") / 190
    ).to_dict() == hours_by_station
    assert (
        len(outputs["collinear_pairs"]) == (outputs["correlations"].r.abs() > 0.9).sum()
    )


@pytest.fixture
def four_stations(spark):
    def make_hourly_row(station, h):
        is_raining = station == "wet" or h == 203
        values = {name: (h * (i + 3)) % 17 / 4 for i, name in enumerate(CORE_MEASURES)}
        values |= {"precipitation": float(is_raining), "rain": int(is_raining)}
        return {
            "station_code": station,
            "ts": timestamp_at(h),
            "split": "train",
        } | values

    hour_ranges = {
        "wet": range(210),
        "dry": range(210),
        "ended": range(100),
        "new": range(158, 210),
    }
    rows = [
        make_hourly_row(station, h)
        for station, hour_range in hour_ranges.items()
        for h in hour_range
    ]
    return [
        make_dataframe(spark, table, rows)
        for table in ("prepared_hours", "rain_labels")
    ]


def test_refresh_backfills_late_labels_after_interrupted_run(
    spark, tmp_path, monkeypatch, four_stations
):
    hourly_df, labels_df = four_stations
    refresh_memory_features(hourly_df, labels_df.where("hour(ts) != 5"), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", Mock(side_effect=InterruptedError))
        refresh_memory_features(hourly_df, labels_df, str(tmp_path))
    assert {
        row.ts.hour
        for row in refresh_memory_features(
            hourly_df, labels_df, str(tmp_path)
        ).collect()
    } == {4}
    assert_same_rows(
        StoredTable(spark, str(tmp_path)).read().toArrow(),
        sets.build_memory_table(hourly_df, labels_df).toArrow(),
    )


def test_initial_refresh_writes_features_once_and_can_be_retried(
    spark, tmp_path, four_stations, stored_plans
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_publish", Mock(side_effect=InterruptedError))
        refresh_memory_features(*four_stations, str(tmp_path))
    assert not StoredTable(spark, str(tmp_path)).exists()
    appended_df = refresh_memory_features(*four_stations, str(tmp_path))
    assert not any("MapInArrow" in plan for plan in stored_plans)
    assert_same_rows(
        appended_df.toArrow(), sets.build_memory_table(*four_stations).toArrow()
    )


def test_incremental_refresh_reads_only_recent_rows_and_matches_full_rebuild(
    spark, tmp_path, four_stations
):
    hourly_df, labels_df = four_stations
    recent_humidity = F.when(
        F.col("ts") >= F.lit(str(timestamp_at(152))).cast("timestamp_ntz"),
        F.col("humidity"),
    )
    guarded_df = hourly_df.checkpoint().withColumn(
        "humidity", recent_humidity.otherwise(F.raise_error("an old hour was read"))
    )
    initial_load_filter = f"ts <= TIMESTAMP_NTZ'{timestamp_at(200)}'"
    refresh_memory_features(
        hourly_df.where(initial_load_filter),
        labels_df.where(initial_load_filter),
        str(tmp_path),
    )
    assert (
        refresh_memory_features(
            guarded_df, labels_df, str(tmp_path), timestamp_at(200), GAP_FREE
        ).count()
        == 9 + 9 + 3
    )
    assert refresh_memory_features(hourly_df, labels_df, str(tmp_path)).isEmpty()
    assert_same_rows(
        StoredTable(spark, str(tmp_path)).read().toArrow(),
        sets.build_memory_table(hourly_df, labels_df).toArrow(),
    )
