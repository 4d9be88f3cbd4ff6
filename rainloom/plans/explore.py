"""Exploratory data analysis: builds the source tables for every chart, for all stations at once."""

from pyspark.sql import DataFrame

from rainloom.columns import BRACKETED_MEASURES, CORE_MEASURES, NUMERIC_COLUMNS, STATION
from rainloom.concurrency import run_together
from rainloom.features.rolling import rolling_profile
from rainloom.operators import correlation, distributions
from rainloom.operators.labels import class_balance, with_next_label, with_rain
from rainloom.operators.ordering import drop_newest_row
from rainloom.operators.series import READINGS, Series, derive_features
from rainloom.operators.validation import null_counts
from rainloom.plans.preprocess import Preprocessing, complete_hours, recent_readings
from rainloom.sources.tables import write_parquet
from rainloom.workspace import materialize

PROFILE_ROWS = 12


def envelope_profile(
    df: DataFrame, series: Series, size: int = PROFILE_ROWS
) -> DataFrame:
    """Return each bracketed measure with its reported min and max, and its rolling mean and standard deviation."""
    suffixes = ("", "_min", "_max", f"_mean_{size}", f"_std_{size}")
    profile_df = derive_features(df, series, rolling_profile(BRACKETED_MEASURES, size))
    return profile_df.select(
        *series.row_key,
        *(name + suffix for name in BRACKETED_MEASURES for suffix in suffixes),
    )


def explore(
    observations: DataFrame,
    output_folder: str,
    settings: Preprocessing = Preprocessing(),
) -> DataFrame:
    """Write the analysis tables to `output_folder` as Parquet and return the `overview` table.

    The overview has one row per station and numeric column: missing readings, hours, rainy hours, mean and
    correlation with next-hour rain.
    """
    spark = observations.sparkSession
    group_keys = [STATION]
    columns = NUMERIC_COLUMNS
    recent_df = materialize(
        recent_readings(
            observations, columns, settings.stations, settings.keep_fraction
        )
    )
    complete_df = drop_newest_row(complete_hours(recent_df, settings), READINGS)
    labelled_df = materialize(
        with_next_label(complete_df, with_rain(complete_df), READINGS)
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{output_folder}/{name}")

    def build_overview() -> DataFrame:
        missing_df = null_counts(recent_df, group_keys, columns).withColumnRenamed(
            "missing", "missing_readings"
        )
        return missing_df.join(
            correlation.label_correlations(labelled_df, group_keys, columns),
            [STATION, "column_name"],
        )

    def find_collinear_pairs() -> DataFrame:
        correlations_df = write_table(
            "correlations",
            correlation.correlation_matrix(labelled_df, group_keys, columns),
        )
        return correlation.collinear_pairs(correlations_df, group_keys)

    table_builders = {
        "raw_summary": lambda: distributions.describe(observations, columns),
        "raw_missing": lambda: null_counts(observations, [], columns).filter(
            "missing > 0"
        ),
        "class_counts": lambda: class_balance(labelled_df, group_keys),
        "histograms": lambda: distributions.histogram(
            labelled_df, group_keys, CORE_MEASURES
        ),
        "box_stats": lambda: distributions.box_stats(
            labelled_df, group_keys, CORE_MEASURES
        ),
        "densities": lambda: distributions.class_density(
            labelled_df, group_keys, CORE_MEASURES
        ),
        "collinear_pairs": find_collinear_pairs,
        "rolling_profiles": lambda: envelope_profile(labelled_df, READINGS.hourly()),
        "overview": build_overview,
    }
    return run_together(
        spark, table_builders, lambda name: write_table(name, table_builders[name]())
    )["overview"]
