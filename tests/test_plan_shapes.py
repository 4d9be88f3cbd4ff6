"""Tests for the physical plan properties that the operators rely on at scale."""

import re
from unittest.mock import Mock

import pytest

from rainloom.banks.extract import FULL_BANK, extract_feature_vectors
from rainloom.columns import CORE_MEASURES
from rainloom.features import sets
from rainloom.operators.groups import attach
from rainloom.operators.series import (
    GAP_FREE,
    PREPARED,
    combine_features,
    derive_features,
)
from rainloom.plans.feature_sets import full_bank_matrix
from rainloom.queries import cleaning, features
from rainloom.sources.splits import read_prepared
from rainloom.sources.tables import read_table


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count_row_shuffles(plan: str) -> int:
    """Count full-row shuffles, ignoring exchanges that only move one summary per block."""
    return len(re.findall(r"Exchange hashpartitioning.*REPARTITION_BY_COL", plan))


@pytest.mark.parametrize(
    "groups", [sets.build_memory_groups(), sets.build_custom_groups({"pressure": [3]})]
)
def test_feature_set_shuffles_rows_once(spark, small_tables, groups):
    hours_df = read_table(spark, small_tables, "prepared_hours")
    plan = _get_executed_plan(
        derive_features(
            hours_df, PREPARED.as_spaced_in(hours_df), combine_features(groups.values())
        )
    )
    assert _count_row_shuffles(plan) == 1
    assert re.search(
        r"Exchange hashpartitioning\(station_code#\d+, split#\d+, _block#\d+L, \d+\), REPARTITION",
        plan,
    )


def test_scans_prune_unused_columns(spark, small_tables, stored_plans):
    cleaning.rain_chance_by_spell(spark, small_tables).checkpoint()
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(stored_plans))
    scanned_columns = {
        column.split("#")[0] for scan in scans for column in scan.split(",")
    }
    assert scanned_columns == {
        "obs_id",
        "obs_date",
        "obs_time",
        "precipitation",
        "station_code",
    }


def test_deduplication_partially_aggregates_before_shuffle(spark, small_tables):
    plan = _get_executed_plan(features.pairwise_products(spark, small_tables))
    assert plan.index("Exchange") < plan.index("partial_max_by")


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
@pytest.mark.parametrize("hot", [True, False])
def test_group_table_is_broadcast_only_when_small(spark, limit, join, hot):
    df = spark.range(300).selectExpr("id", "least(id, 3) AS key")
    joined_df = attach(
        df,
        spark.range(1, 4).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "left",
        limit,
        hot,
    )
    assert join in _get_executed_plan(joined_df)
    assert [row.value for row in joined_df.sort("id").collect()] == [None, -1, -2] + [
        -3
    ] * 297


def test_memory_features_scan_labels_once_without_eager_count(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "count", Mock(side_effect=AssertionError("an eager pass"))
    )
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        _get_executed_plan(features.features_memory(spark, small_tables)),
    )
    # Expect three scans: full hourly rows, labels, and the four columns needed for per-block streak totals.
    assert sorted(len(scan.split(",")) for scan in scans) == [4, 4, 12]


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        ("resample_hourly", 1),
        ("head_tail", 1),
        ("rain_chance_by_spell", 1),
        ("preprocess_stations", 2),
    ],
)
def test_queries_avoid_redundant_observation_scans(
    spark, small_tables, stored_plans, query, scans
):
    getattr(cleaning, query)(spark, small_tables).checkpoint()
    assert (
        sum(
            len(re.findall(r"FileScan parquet \[[^]]*obs_date", plan))
            for plan in stored_plans
        )
        == scans
    )


def test_vector_assembly_adds_no_shuffle_and_computes_only_requested_features(
    spark, small_tables
):
    hours_df = read_table(spark, small_tables, "prepared_hours")
    requested_names = ["pressure__mean", "humidity__maximum"]
    vectors_df, names = extract_feature_vectors(
        hours_df, GAP_FREE, CORE_MEASURES, FULL_BANK, wanted=requested_names
    )
    assert (
        names == requested_names
        and _get_executed_plan(vectors_df).count("Exchange") == 1
        and "Python" not in _get_executed_plan(vectors_df)
    )


def test_feature_selection_does_not_materialize_full_bank(
    spark, small_tables, stored_plans, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0).write),
        "parquet",
        Mock(side_effect=AssertionError("a stored bank")),
    )
    assert full_bank_matrix(
        *read_prepared(spark, small_tables), measures=["precipitation", "humidity"]
    ).names
    assert not any("features" in plan for plan in stored_plans)


def test_label_join_reuses_single_row_shuffle(spark, small_tables):
    plan = _get_executed_plan(features.features_memory(spark, small_tables))
    assert _count_row_shuffles(plan) == 1 and not re.search(
        r"Exchange hashpartitioning\([^)]*\bts#", plan
    )
