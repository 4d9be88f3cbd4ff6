"""Queries that evaluate logged predictions and compare run results."""

from pyspark.sql import DataFrame, SparkSession

from rainloom.operators import decisions, metrics, reports
from rainloom.operators.metrics import MODEL_KEY
from rainloom.session import tuned
from rainloom.sources.csv import write_csv
from rainloom.sources.results import read_result_files, write_result_files
from rainloom.sources.tables import read_table
from rainloom.workspace import materialize, new_scratch_path


def _read_known_outcomes(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return metrics.known_outcomes(
        read_table(spark, folder, "predictions"), [*MODEL_KEY, column]
    )


@tuned
def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each logged model's confusion matrix, accuracy, balanced accuracy and Matthews correlation."""
    return metrics.confusion_metrics(
        _read_known_outcomes(spark, folder, "predicted"), MODEL_KEY
    )


@tuned
def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each logged model's precision, recall and F1 with binary, micro, macro and weighted averaging."""
    return metrics.precision_recall_f1(
        _read_known_outcomes(spark, folder, "predicted"), MODEL_KEY
    )


@tuned
def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each logged model."""
    return metrics.ranking_metrics(
        _read_known_outcomes(spark, folder, "score"), MODEL_KEY
    )


@tuned
def ranking_metrics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ROC AUC and average precision without sorting the scores."""
    return metrics.ranking_metrics_approx(
        _read_known_outcomes(spark, folder, "score"), MODEL_KEY
    )


@tuned
def choose_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the decision thresholds that maximise F1 and balanced accuracy for each logged model."""
    return decisions.choose_thresholds(_read_known_outcomes(spark, folder, "score"))


@tuned
def compare_models_paired(spark: SparkSession, folder: str) -> DataFrame:
    """Run paired significance tests between logged models of the same run, on the hours that both scored."""
    return decisions.compare_paired(read_table(spark, folder, "predictions"))


@tuned
def best_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's best model per feature set by F1, and its best overall by balanced accuracy."""
    return reports.best_results(read_table(spark, folder, "run_results"))


@tuned
def report_results(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the feature sets' result files into each run's comparison table and write it as CSV."""
    output_path = new_scratch_path(spark, "report")
    write_result_files(read_table(spark, folder, "run_results"), output_path)
    comparison_df = materialize(
        reports.comparison_table(read_result_files(spark, output_path))
    )
    write_csv(comparison_df, f"{output_path}/comparison")
    return comparison_df
