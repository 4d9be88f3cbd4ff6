"""Decision threshold selection and pairwise model comparison from logged predictions."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.columns import STATION, TIME
from rainloom.functions.sql import add_columns, aggregate, double, stack
from rainloom.functions.statistics import normal_tail
from rainloom.functions.values import is_finite
from rainloom.learning.significance import (
    FALSE_DISCOVERY_RATE,
    SMALLEST_P,
    control_false_discoveries,
)
from rainloom.operators.groups import attach, latest_per_key
from rainloom.operators.metrics import (
    BALANCED_ACCURACY,
    CONFUSION_CELLS,
    MODEL_KEY,
    averaged_scores,
)
from rainloom.operators.ranks import running_totals

# The metric that each criterion maximises.
CRITERIA = {"f1": "mean_f1", "balanced_accuracy": "balanced_accuracy"}

_TIE_TOLERANCE = 1e-12


def choose_thresholds(outcomes: DataFrame) -> DataFrame:
    """Select the best decision threshold under each of `CRITERIA` for each model with both classes.

    Scores at or above the threshold predict rain. Every distinct finite score is tried, and ties go to the highest.
    """
    scored = add_columns(outcomes.where(is_finite("score")), {"level": "-score"})
    levels = aggregate(
        scored,
        [*MODEL_KEY, "level"],
        {"pos": "count_if(actual = 1)", "neg": "count_if(actual = 0)"},
    )
    ranked = running_totals(levels, MODEL_KEY, "level", ["pos", "neg"]).where(
        "pos_total > 0 AND neg_total > 0"
    )
    thresholds = add_columns(
        ranked,
        {"threshold": "0D - level", "tp": "pos_before + pos", "fp": "neg_before + neg"},
    )
    counts = add_columns(thresholds, {"fn": "pos_total - tp", "tn": "neg_total - fp"})
    metric_exprs = {
        "mean_f1": averaged_scores("macro")["mean_f1"],
        "balanced_accuracy": BALANCED_ACCURACY,
    }
    output_cols = ["threshold", *CONFUSION_CELLS, *metric_exprs]
    keys = [*MODEL_KEY, "criterion"]
    objectives = {
        criterion: {"merit": metric} for criterion, metric in CRITERIA.items()
    }
    candidates = stack(
        add_columns(counts, metric_exprs),
        [*MODEL_KEY, *output_cols],
        "criterion",
        objectives,
    )
    with_best = attach(
        candidates, aggregate(candidates, keys, {"best": "max(merit)"}), keys
    )
    best_candidates = with_best.where(f"merit >= best - {double(_TIE_TOLERANCE)}")
    return latest_per_key(
        best_candidates.select(*keys, *output_cols), keys, "threshold"
    )


def compare_paired(
    predictions: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Run McNemar's test for each pair of models in a run, on the labelled hours that both scored.

    Only a model's latest prediction for each hour is used. Hours with the same per-model results are aggregated
    before the models are paired. `significant` controls the false discovery `rate` within each run.
    """
    labelled = predictions.dropna(subset=["actual", STATION, TIME])
    latest = aggregate(
        labelled,
        [*MODEL_KEY, STATION, TIME],
        {"hit": "max_by(predicted = actual, prediction_id)"},
    )
    agg_exprs = {
        "verdicts": "sort_array(collect_list(struct(feature_set, model_name, hit)))"
    }
    hourly_results = aggregate(latest, ["run_id", STATION, TIME], agg_exprs)
    pattern_counts = aggregate(
        hourly_results, ["run_id", "verdicts"], {"n": "count(*)"}
    )
    exploded = pattern_counts.selectExpr("*", "posexplode(verdicts) AS (place, a)")
    pairs = exploded.selectExpr(
        "run_id", "n", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b"
    )
    model_cols = {
        f"{name}_{side}": f"{side}.{name}" for side in "ab" for name in MODEL_KEY[1:]
    }
    conditions = {
        "shared_hours": "true",
        "both_right": "a.hit AND b.hit",
        "only_a_right": "a.hit AND NOT b.hit",
        "only_b_right": "NOT a.hit AND b.hit",
        "both_wrong": "NOT a.hit AND NOT b.hit",
    }
    count_exprs = {
        name: f"sum(IF({condition}, n, 0))" for name, condition in conditions.items()
    }
    contingency_tables = aggregate(
        add_columns(pairs, model_cols), ["run_id", *model_cols], count_exprs
    )
    z = "coalesce(try_divide(greatest(abs(only_a_right - only_b_right) - 1, 0), sqrt(only_a_right + only_b_right)), 0)"
    comparisons = add_columns(
        contingency_tables,
        {"accuracy_gap": "(only_a_right - only_b_right) / shared_hours"},
    )
    test_results = comparisons.withColumn(
        "p_value", F.pandas_udf(_two_sided_p_value, "double")(F.expr(z))
    )
    return control_false_discoveries(test_results, rate, ["run_id"]).withColumnRenamed(
        "selected", "significant"
    )


def _two_sided_p_value(z: pd.Series) -> pd.Series:
    p_values = pd.Series(2 * normal_tail(z.to_numpy()))
    return p_values.where(p_values >= SMALLEST_P, 0.0)
