"""Data profiling queries: summary statistics, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from rainloom.columns import CORE_MEASURES, NUMERIC_COLUMNS, SPLIT, STATION
from rainloom.operators import correlation, distributions, labels
from rainloom.operators.readings import to_readings
from rainloom.plans.explore import explore
from rainloom.session import tuned
from rainloom.sources.splits import read_prepared
from rainloom.sources.tables import read_table
from rainloom.workspace import new_scratch_path


def _read_labelled_hours(spark: SparkSession, folder: str) -> DataFrame:
    return labels.with_next_label(*read_prepared(spark, folder))


@tuned
def explore_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploratory analysis and return a summary of each station's numeric columns."""
    return explore(
        read_table(spark, folder, "observations"),
        new_scratch_path(spark, "exploration"),
    )


@tuned
def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each numeric column before cleaning, so that the missing-value sentinel is visible."""
    return distributions.describe(
        read_table(spark, folder, "observations"), NUMERIC_COLUMNS
    )


@tuned
def describe_stations_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each station's cleaned measures using approximate quartiles."""
    readings = to_readings(read_table(spark, folder, "observations"), CORE_MEASURES)
    return distributions.describe_approx(readings, [STATION], CORE_MEASURES)


@tuned
def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class distribution of the next-hour rain label per station and split."""
    return labels.class_balance(_read_labelled_hours(spark, folder), [STATION, SPLIT])


@tuned
def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-width histogram of each core measure, deriving the bin count from the data."""
    return distributions.histogram(
        read_table(spark, folder, "prepared_hours"), [], CORE_MEASURES
    )


@tuned
def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each core measure, grouped by next-hour rain label."""
    return distributions.box_stats(
        _read_labelled_hours(spark, folder), [], CORE_MEASURES
    )


@tuned
def class_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of each core measure, overall and by next-hour rain label."""
    return distributions.class_density(
        _read_labelled_hours(spark, folder), [], CORE_MEASURES
    )


@tuned
def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each core measure's correlation with next-hour rain per split, to check it holds in the test set."""
    return correlation.label_correlations(
        _read_labelled_hours(spark, folder), [SPLIT], CORE_MEASURES
    )


@tuned
def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns over all readings, to find redundant sensors."""
    readings = to_readings(read_table(spark, folder, "observations"), NUMERIC_COLUMNS)
    return correlation.correlation_matrix(readings, [], NUMERIC_COLUMNS)
