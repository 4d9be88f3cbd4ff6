"""Classification metrics, computed for all models at once from the `actual`, `predicted` and `score` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rainloom.functions.sql import (
    add_columns,
    aggregate,
    array,
    double,
    over,
    select,
    stack,
)
from rainloom.functions.values import finite_or_null, ratio_or_zero
from rainloom.operators.groups import attach
from rainloom.operators.ranks import running_totals
from rainloom.operators.series import ALL_PRECEDING_FRAME
from rainloom.workspace import materialize

MODEL_KEY = ("run_id", "feature_set", "model_name")
AVERAGINGS = ("macro", "weighted", "binary", "micro")

# The (actual, predicted) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

ACCURACY = "(tp + tn) / (tp + fp + fn + tn)"
BALANCED_ACCURACY = f"({ratio_or_zero('tp', 'tp + fn')} + {ratio_or_zero('tn', 'tn + fp')}) / (sign(tp + fn) + sign(tn + fp))"
# Cast to double, as the products overflow a bigint with billions of rows.
MCC = ratio_or_zero(
    "double(tp) * tn - double(fp) * fn",
    "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
)

# Number of positive-class score quantiles used as bin edges for the approximate curves; one less than a power of 2.
_N_QUANTILES = 511
_QUANTILE_ACCURACY = 4000


def known_outcomes(predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the deduplicated `prediction_id`, `actual` and `columns` of predictions with a known outcome."""
    return (
        predictions.filter("actual IS NOT NULL")
        .select("prediction_id", "actual", *columns)
        .distinct()
    )


def confusion_counts(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_exprs = {
        name: f"count_if(actual = {a} AND predicted = {p})"
        for name, (a, p) in CONFUSION_CELLS.items()
    }
    return aggregate(outcomes, keys, count_exprs)


def confusion_metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, balanced accuracy over the classes present, and Matthews correlation."""
    metric_exprs = {
        "accuracy": ACCURACY,
        "balanced_accuracy": BALANCED_ACCURACY,
        "mcc": MCC,
    }
    return add_columns(confusion_counts(outcomes, keys), metric_exprs)


def averaged_scores(averaging: str) -> dict[str, str]:
    """Build SQL for `mean_precision`, `mean_recall` and `mean_f1` from confusion counts, for one of `AVERAGINGS`."""

    def build_class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
        return {
            "mean_precision": ratio_or_zero(tp, f"{tp} + {fp}"),
            "mean_recall": ratio_or_zero(tp, f"{tp} + {fn}"),
            "mean_f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        }

    templates = {
        "macro": "({rain} + {dry}) / (sign(tp + fp + fn) + sign(tn + fp + fn))",
        "weighted": "({rain} * (tp + fn) + {dry} * (tn + fp)) / (tp + fp + fn + tn)",
        "binary": "{rain}",
        "micro": ACCURACY,
    }
    if averaging not in templates:
        raise ValueError(
            f"The averaging must be one of {AVERAGINGS}, not {averaging!r}"
        )
    rain_metrics = build_class_metrics("tp", "fp", "fn")
    dry_metrics = build_class_metrics("tn", "fn", "fp")
    return {
        name: templates[averaging].format(
            rain=rain_metrics[name], dry=dry_metrics[name]
        )
        for name in rain_metrics
    }


def precision_recall_f1(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1, with one row per model and averaging method."""
    metric_exprs = {averaging: averaged_scores(averaging) for averaging in AVERAGINGS}
    return stack(confusion_counts(outcomes, keys), keys, "averaging", metric_exprs)


def ranking_metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC and average precision over finite scores. Both are null if either class has none."""
    levels = _count_classes(
        add_columns(outcomes, {"level": f"-{finite_or_null('score')}"}), keys
    )
    ranked = running_totals(levels, keys, "level", ["pos", "neg"])
    return _compute_auc(
        ranked,
        keys,
        precision="(pos_before + pos) / (pos_before + pos + neg_before + neg)",
    )


def ranking_metrics_approx(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate `ranking_metrics` without sorting the scores: ROC AUC within 0.002, average precision within 0.01.

    Scores are binned at and between quantiles of each model's positive-class scores. Only the order between two
    adjacent bin edges is unknown, and each such bin holds at most 0.25% of the positives.
    """
    scored = materialize(
        select(outcomes, [*keys, "actual"], {"score": finite_or_null("score")})
    )
    probabilities = array(double(i / (_N_QUANTILES - 1)) for i in range(_N_QUANTILES))
    quantiles = f"array_distinct(approx_percentile(score, {probabilities}, {_QUANTILE_ACCURACY}))"
    df = attach(
        scored,
        aggregate(scored.filter("actual = 1"), keys, {"cuts": quantiles}),
        keys,
        "left",
    )

    # Unrolled binary search for the number of bin edges at or below each score.
    df = add_columns(df, {"passed": "0"})
    for step in (1 << bit for bit in reversed(range(_N_QUANTILES.bit_length()))):
        df = add_columns(
            df,
            {
                "passed": f"passed + IF(get(cuts, passed + {step - 1}) <= score, {step}, 0)"
            },
        )
    level = "IF(score IS NULL, NULL, int(score <=> get(cuts, passed - 1)) - 2 * passed)"
    levels = _count_classes(add_columns(df, {"level": level}), keys)
    window = over(keys, f"level {ALL_PRECEDING_FRAME}")
    ranked = add_columns(
        levels,
        {f"{c}_before": f"coalesce(sum({c}) {window}, 0)" for c in ("pos", "neg")},
    )

    # Odd levels hold scores tied at a bin edge. Between edges, assume each positive ranks in the middle of its bin.
    tp = "(pos_before + IF(level % 2 = 0, (pos + 1) / 2, pos))"
    return _compute_auc(
        ranked,
        keys,
        precision=f"{tp} / ({tp} + neg_before + IF(level % 2 = 0, neg / 2, neg))",
    )


def _count_classes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positives and negatives per `level`, which increases as scores decrease. Null levels get zero counts."""
    count_exprs = {
        name: f"count_if(level IS NOT NULL AND actual = {a})"
        for name, a in (("pos", 1), ("neg", 0))
    }
    return aggregate(df, [*keys, "level"], count_exprs)


def _compute_auc(ranked: DataFrame, keys: Sequence[str], precision: str) -> DataFrame:
    has_both_classes = "sum(pos) > 0 AND sum(neg) > 0"
    metric_exprs = {
        "positives": "sum(pos)",
        "negatives": "sum(neg)",
        "roc_auc": f"IF({has_both_classes}, sum(neg * (pos_before + pos / 2)) / sum(pos) / sum(neg), NULL)",
        "pr_auc": f"IF({has_both_classes}, sum(IF(pos > 0, pos * ({precision}), 0D)) / sum(pos), NULL)",
    }
    return aggregate(ranked, keys, metric_exprs)
