"""Tests for profiles and metrics, covering edge cases and approximation error bounds."""

import math

import numpy as np
import pandas as pd

from rainloom.columns import CORE_MEASURES
from rainloom.operators import distributions, metrics, reports
from rainloom.queries import profiles, scores, scores_sql
from rainloom.queries.common_sql import READINGS
from rainloom.sources.results import read_result_files, write_result_files
from rainloom.sources.tables import create_local_dataframe
from tests.helpers import INF, NAN, assert_close, make_dataframe

OUTCOME_SCHEMA = "model string, actual int, predicted int, score double"


def test_quartiles_are_exact_across_many_range_partitions(spark):
    x = np.concatenate([np.random.default_rng(7).standard_cauchy(3001), np.zeros(1000)])
    df = create_local_dataframe(
        spark,
        [(value, 0.1, NAN) for value in [*x, INF, None]],
        "x double, flat double, dead double",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        summary = {
            row[0]: row[1:] for row in distributions.describe(df, df.columns).collect()
        }
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_close(summary["x"], pd.Series(x).describe())
    assert_close(summary["flat"], [4003, 0.1, 0, *[0.1] * 5])
    assert summary["dead"] == (0, *[None] * 7)


def test_histograms_and_densities_are_computed_per_group(spark):
    rows = [("flat", 2.0, 0)] * 3 + [
        ("wide", float(x), int(x > 6)) for x in (0, 1, 2, 3, 4, 5, 6, 40)
    ]
    df = create_local_dataframe(spark, rows, "key string, x double, rain_next int")
    bins = sorted(distributions.histogram(df, ["key"], ["x"]).collect())
    counts, edges = np.histogram([0, 1, 2, 3, 4, 5, 6, 40], "auto")
    assert bins[0] == ("flat", "x", 0, 1.5, 2.5, 3)
    assert_close(
        [row[3:] for row in bins[1:]], np.column_stack([edges[:-1], edges[1:], counts])
    )
    point_counts_df = (
        distributions.class_density(df, ["key"], ["x"])
        .groupBy("key", "population")
        .count()
    )
    assert sorted(point_counts_df.collect()) == [
        ("wide", "all", 200),
        ("wide", "dry", 200),
    ]


def test_approximate_quartiles_have_rank_error_within_one_percent(spark, tables, duck):
    readings = (
        duck.sql(f"WITH {READINGS} FROM readings")
        .df()
        .melt("station_code", list(CORE_MEASURES))
        .dropna()
    )
    groups = {
        key: np.sort(values)
        for key, values in readings.groupby(["station_code", "variable"]).value
    }
    summaries = profiles.describe_stations_approx(spark, tables).collect()
    assert len(summaries) == len(groups)
    for row in summaries:
        x = groups[row.station_code, row.measure_name]
        assert_close(
            [row.n_values, row.mean, row.minimum, row.maximum],
            [len(x), x.mean(), x[0], x[-1]],
        )
        for q, estimate in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
            rank_bounds = np.clip(
                [math.floor((q - 0.01) * len(x)), math.ceil((q + 0.01) * len(x)) + 1],
                1,
                len(x),
            )
            assert x[rank_bounds[0] - 1] <= estimate <= x[rank_bounds[1] - 1]


def test_classification_metrics_for_typical_and_degenerate_models(spark):
    rows = [
        ("usual", label, int(score > 0.5), score)
        for label, score in zip([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ]
    rows += [
        ("one_class", 0, 0, 0.2),
        ("one_class", 0, 0, 0.3),
        ("unscored", 1, 0, NAN),
        ("unscored", 0, 0, None),
    ]
    predictions_df = create_local_dataframe(spark, rows, OUTCOME_SCHEMA)
    assert_close(
        [
            row[5:]
            for row in sorted(
                metrics.confusion_metrics(predictions_df, ["model"]).collect()
            )
        ],
        [[1, 1, 0], [0.5, 0.5, 0], [0.75, 0.75, 1 / math.sqrt(3)]],
    )
    macro_averages = sorted(
        metrics.precision_recall_f1(predictions_df, ["model"])
        .where("averaging = 'macro'")
        .collect()
    )
    assert_close(
        [row[2:] for row in macro_averages],
        [[1, 1, 1], [0.25, 0.5, 1 / 3], [5 / 6, 0.75, 11 / 15]],
    )
    for metric_func in (metrics.ranking_metrics, metrics.ranking_metrics_approx):
        auc_rows = [
            row[1:] for row in sorted(metric_func(predictions_df, ["model"]).collect())
        ]
        assert_close(
            auc_rows, [[0, 2, None, None], [0, 0, None, None], [2, 2, 0.75, 5 / 6]]
        )


def test_matthews_correlation_does_not_overflow_for_billions_of_rows(spark):
    counts_df = create_local_dataframe(
        spark,
        [(8 * 10**9, 2 * 10**9, 2 * 10**9, 8 * 10**9)],
        "tp long, fp long, fn long, tn long",
    )
    assert_close(counts_df.selectExpr(metrics.MCC).first()[0], 0.6)


def test_approximate_auc_is_within_tolerance_for_logged_models(spark, tables, duck):
    exact = sorted(duck.sql(scores_sql.RANKING_METRICS).fetchall())
    estimated = sorted(scores.ranking_metrics_approx(spark, tables).collect())
    assert [row[:5] for row in estimated] == [row[:5] for row in exact]
    assert_close([row[5:] for row in estimated], [row[5:] for row in exact], 0.001)


def test_approximate_auc_with_more_positives_than_thresholds(spark):
    scenarios = {
        "common": ("0.4", "randn(2) + actual"),
        "rare": ("0.01", "exp(5 * (randn(2) + 3 * actual))"),
        "tied": ("0.3", "greatest(0.5, randn(2) + actual)"),
    }
    first_df, *other_dfs = (
        spark.range(0, 80_000, 1, 4)
        .selectExpr(f"'{name}' AS model", f"int(rand(1) < {positive_rate}) AS actual")
        .selectExpr("*", f"{score_expr} AS score")
        for name, (positive_rate, score_expr) in scenarios.items()
    )
    predictions_df = first_df.union(other_dfs[0]).union(other_dfs[1])
    exact, estimated = (
        [row[1:] for row in sorted(metric_func(predictions_df, ["model"]).collect())]
        for metric_func in (metrics.ranking_metrics, metrics.ranking_metrics_approx)
    )
    assert np.abs(np.array(estimated) - exact).max() < 0.002


def test_reports_handle_reruns_missing_results_and_special_characters(spark, tmp_path):
    rows = [
        (1, "a/b", "knn", 0.9, NAN),
        (2, "a/b", "knn", NAN, 4.0),
        (3, "a/b", "mlp", 0.5, 7.0),
        (4, "a b", "svm", 0.5, None),
        (5, "a b", "mlp", 0.5, None),
    ]
    columns = (
        "result_id",
        "feature_set",
        "model_name",
        "mean_f1",
        "extraction_seconds",
    )
    logged_df = make_dataframe(
        spark, "run_results", [dict(zip(columns, values), run_id=1) for values in rows]
    )
    write_result_files(logged_df, str(tmp_path))
    assert len(list(tmp_path.glob("result_lines/output=*"))) == 2
    results_df = read_result_files(spark, str(tmp_path))
    assert sorted(
        reports.comparison_table(results_df).select(*columns[1:], "present").collect()
    ) == [
        ("a b", "knn", 0.0, None, False),
        ("a b", "mlp", 0.5, None, True),
        ("a b", "svm", 0.5, None, True),
        ("a/b", "knn", 0.0, 4.0, True),
        ("a/b", "mlp", 0.5, 4.0, True),
        ("a/b", "svm", 0.0, 4.0, False),
    ]
    best_models = sorted(row[1:4] for row in reports.best_results(results_df).collect())
    assert best_models == [("f1", "a b", "mlp"), ("f1", "a/b", "mlp")]
