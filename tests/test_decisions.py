"""Tests for threshold selection and paired model comparison against pandas, plus feature storage and split schemas."""

import math
import time
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from rainloom.plans.feature_sets import custom_matrix
from rainloom.queries import scores
from rainloom.sources.csv import write_csv
from rainloom.sources.files import Location
from rainloom.sources.splits import read_prepared, read_measure_names
from rainloom.workspace import get_shared_folder
from tests.helpers import assert_close, timestamp_at, make_dataframe

MODEL_KEY_COLUMNS = ["run_id", "feature_set", "model_name"]


@pytest.fixture(scope="module")
def logged(tables) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{tables}/predictions.parquet")
        .drop_duplicates("prediction_id")
        .dropna(subset="actual")
    )


def test_chosen_thresholds_match_exhaustive_search(spark, tables, logged):
    expected = {}
    for model_key, model_pdf in logged[np.isfinite(logged.score)].groupby(
        MODEL_KEY_COLUMNS
    ):
        if model_pdf.actual.nunique() == 2:
            thresholds, is_positive = (
                np.unique(model_pdf.score),
                model_pdf.actual.to_numpy() == 1,
            )
            predicted_positive = model_pdf.score.to_numpy() >= thresholds[:, None]
            tp, fp = predicted_positive[:, is_positive].sum(axis=1), predicted_positive[
                :, ~is_positive
            ].sum(axis=1)
            fn, tn = is_positive.sum() - tp, (~is_positive).sum() - fp
            f1, recall = (
                tp / (2 * tp + fp + fn) + tn / (2 * tn + fp + fn),
                (tp / (tp + fn) + tn / (tn + fp)) / 2,
            )
            for criterion, metric in (("f1", f1), ("balanced_accuracy", recall)):
                best_idx = np.flatnonzero(metric >= metric.max() - 1e-12)[-1]
                expected[*model_key, criterion] = [
                    values[best_idx]
                    for values in (thresholds, tp, fp, fn, tn, f1, recall)
                ]
    actual = sorted(scores.choose_thresholds(spark, tables).collect())
    assert actual and [row[:4] for row in actual] == sorted(expected)
    assert_close([row[4:] for row in actual], [expected[row[:4]] for row in actual])


def test_paired_model_comparison_matches_mcnemar_reference(spark, tables, logged):
    latest_pdf, expected = (
        logged.sort_values("prediction_id")
        .groupby([*MODEL_KEY_COLUMNS, "station_code", "ts"])
        .tail(1),
        [],
    )
    for run_id, run_pdf in latest_pdf.assign(
        hit=(latest_pdf.actual == latest_pdf.predicted) * 1.0
    ).groupby("run_id"):
        hits, results = (
            run_pdf.pivot(
                index=["station_code", "ts"],
                columns=MODEL_KEY_COLUMNS[1:],
                values="hit",
            ),
            [],
        )
        for a, b in combinations(sorted(hits.columns), 2):
            both, only_a, only_b, neither = (
                (2 * hits[a] + hits[b] == outcome).sum() for outcome in (3, 2, 1, 0)
            )
            if n_pairs := both + only_a + only_b + neither:
                p_value = math.erfc(
                    max(abs(only_a - only_b) - 1, 0)
                    / math.sqrt(2 * max(only_a + only_b, 1))
                )
                results.append(
                    (
                        run_id,
                        *a,
                        *b,
                        n_pairs,
                        both,
                        only_a,
                        only_b,
                        neither,
                        (only_a - only_b) / n_pairs,
                        p_value,
                    )
                )
        ranked_p_values = list(enumerate(sorted(result[-1] for result in results), 1))
        significant = [
            p
            for i, p in ranked_p_values
            if p <= 0.05 * i / len(results) / sum(1 / j for j, _ in ranked_p_values)
        ]
        expected += [
            (*result, result[-1] <= max(significant, default=-1)) for result in results
        ]
    actual = sorted(scores.compare_models_paired(spark, tables).collect())
    assert actual and [row[:10] for row in actual] == [row[:10] for row in expected]
    assert_close([row[10:] for row in actual], [row[10:] for row in expected])


def test_custom_matrix_persists_only_selected_features(
    spark, small_tables, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    measures = ["precipitation", "humidity"]
    matrix = custom_matrix(
        *read_prepared(spark, small_tables), 3, measures, dict.fromkeys(measures, [1])
    )
    assert (
        [
            len(df.first().features)
            for df in checkpointed_dfs
            if "features" in df.columns
        ]
        == [len(matrix.names)]
        == [3]
    )
    assert not [
        name
        for name in Location(spark, get_shared_folder(spark)).names()
        if name.startswith("custom-features")
    ]


def test_rejects_mismatched_train_and_test_measures(spark, tmp_path):
    for split, measure in (("train", "humidity"), ("test", "pressure")):
        write_csv(
            make_dataframe(spark, f"ts string, {measure} double", []),
            str(tmp_path / f"{split}_features"),
        )
    with pytest.raises(
        ValueError, match=r"different measures: \['humidity'\] and \['pressure'\]"
    ):
        read_measure_names(spark, str(tmp_path))
