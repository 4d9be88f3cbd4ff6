"""Reports on model results across runs."""

from pyspark.sql import DataFrame

from rainloom.functions.sql import add_columns, aggregate, select
from rainloom.operators.groups import latest_per_key
from rainloom.operators.metrics import MODEL_KEY

COMPARISON_METRICS = ("mean_precision", "mean_recall", "mean_f1", "model_seconds")
BEST_MODEL_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "mean_f1",
    "mcc",
    "roc_auc",
    "pr_auc",
)


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result for each run, feature set and model."""
    return latest_per_key(results, MODEL_KEY, "result_id")


def comparison_table(results: DataFrame) -> DataFrame:
    """Return metrics for every combination of feature set and model in each run.

    Combinations without a result have `present` set to false and zero-filled metrics.
    `extraction_seconds` is the first duration recorded for the feature set in that run.
    """
    first_duration_expr = "min_by(extraction_seconds, IF(nanvl(extraction_seconds, NULL) IS NULL, NULL, result_id))"
    feature_sets_df = aggregate(
        results, ["run_id", "feature_set"], {"extraction_seconds": first_duration_expr}
    )
    grid_df = feature_sets_df.join(
        results.select("run_id", "model_name").distinct(), "run_id"
    )
    latest_df = get_latest_results(
        results.select(*MODEL_KEY, "result_id", *COMPARISON_METRICS)
    )
    metric_exprs = {
        "present": "result_id IS NOT NULL",
        **{name: f"coalesce(nanvl({name}, NULL), 0D)" for name in COMPARISON_METRICS},
        "extraction_seconds": "extraction_seconds",
    }
    return select(
        grid_df.join(latest_df, list(MODEL_KEY), "left"), MODEL_KEY, metric_exprs
    )


def best_results(results: DataFrame) -> DataFrame:
    """Return each run's best model per feature set by F1, and its best overall model by balanced accuracy."""
    latest_df = get_latest_results(
        results.select(*MODEL_KEY, "result_id", *BEST_MODEL_METRICS)
    )
    result_struct = f"struct(feature_set, model_name, {', '.join(BEST_MODEL_METRICS)})"

    def select_best(criterion: str, metric: str, keys: list[str]) -> DataFrame:
        candidates_df = latest_df.filter(f"nanvl({metric}, NULL) IS NOT NULL")
        candidates_df = add_columns(
            candidates_df, {"place": f"struct(-{metric}, model_name, feature_set)"}
        )
        best_df = aggregate(
            candidates_df, keys, {"line": f"min_by({result_struct}, place)"}
        )
        return best_df.selectExpr("run_id", f"'{criterion}' AS criterion", "line.*")

    best_f1_df = select_best("f1", "mean_f1", ["run_id", "feature_set"])
    return best_f1_df.unionByName(
        select_best("balanced_accuracy", "balanced_accuracy", ["run_id"])
    )
