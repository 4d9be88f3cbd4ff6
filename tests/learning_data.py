"""In-memory feature data and NumPy reference implementations for testing the models."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from rainloom.matrix import FeatureMatrix
from rainloom.sources.tables import create_local_dataframe


@dataclass
class FeatureTable:
    """`filled` holds median-imputed features; `scaled` holds them standardised, with constant features dropped."""

    filled: pd.DataFrame
    scaled: pd.DataFrame
    labels: pd.Series
    in_train: pd.Series

    @classmethod
    def read(cls, folder: str) -> "FeatureTable":
        df = (
            pd.read_parquet(f"{folder}/feature_rows.parquet")
            .set_index("row_id")
            .sort_index()
        )
        in_train = df.split == "train"
        features = df.iloc[:, 2:].replace([np.inf, -np.inf], np.nan)
        imputed = features.fillna(
            features[in_train].dropna(axis=1, how="all").median()
        ).fillna(0)
        train = imputed[in_train].loc[:, imputed[in_train].nunique() > 1]
        return cls(
            imputed,
            (imputed[train.columns] - train.mean()) / train.std(ddof=0),
            df.rain_next,
            in_train,
        )


def make_feature_matrix(spark, features, labels, splits=None) -> FeatureMatrix:
    """Build a matrix with row IDs from 1 and features named a, b, c, etc. Rows default to the train split."""
    rows = zip(
        range(1, len(features) + 1),
        splits or ["train"] * len(features),
        labels,
        features,
    )
    df = create_local_dataframe(
        spark,
        rows,
        "row_id bigint, split string, rain_next int, features array<double>",
    )
    return FeatureMatrix(df, list("abcdefgh"[: len(features[0])]))


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def logistic_scores(train_x, train_y, test_x) -> np.ndarray:
    """Fit a logistic regression minimising |w|^2 / 2 plus the summed log loss, and return `test_x` probabilities."""
    x = np.column_stack([np.ones(len(train_x)), train_x])
    y = np.asarray(train_y)
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(200):
        probabilities = (1 + np.tanh(x @ weights / 2)) / 2
        gradient = x.T @ (probabilities - y) + penalty @ weights
        weights -= (
            np.linalg.solve(
                x.T * (probabilities * (1 - probabilities)) @ x + penalty, gradient
            )
            / 2
        )
    assert np.abs(gradient).max() < 1e-8
    return (1 + np.tanh((weights[0] + np.asarray(test_x) @ weights[1:]) / 2)) / 2


def class_sizes(duck, warmup_hours: int) -> dict[tuple[str, int], int]:
    """Count labels by split and class, excluding the first `warmup_hours` hours of each series."""
    subquery = f"FROM rain_labels QUALIFY row_number() OVER (PARTITION BY station_code, split ORDER BY ts) > {warmup_hours}"
    return {
        row[:2]: row[2]
        for row in duck.sql(
            f"SELECT split, rain, count(*) FROM ({subquery}) GROUP BY ALL"
        ).fetchall()
    }


def assert_results_consistent(rows, class_counts, rebalanced: bool) -> None:
    """Assert that result rows match the counts from `class_sizes` and are internally consistent."""
    expected_train_rows = (
        2 * class_counts["train", 0]
        if rebalanced
        else class_counts["train", 0] + class_counts["train", 1]
    )
    assert rows
    for row in rows:
        assert (row.train_rows, row.test_rain, row.fp + row.tn) == (
            expected_train_rows,
            class_counts["test", 1],
            class_counts["test", 0],
        )
        assert (row.tp + row.fn, row.tp + row.fp + row.fn + row.tn) == (
            row.test_rain,
            row.test_rows,
        )
        assert row.accuracy == pytest.approx(
            (row.tp + row.tn) / row.test_rows, abs=5e-5
        )
