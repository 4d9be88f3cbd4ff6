"""Queries that ingest, validate, resample and split raw station data."""

from pyspark.sql import DataFrame, SparkSession

from rainloom.columns import CORE_MEASURES, MEASURES, REPORTED_COLUMNS, SPLIT, STATION
from rainloom.operators import gaps, labels, ordering, validation
from rainloom.operators.readings import to_readings
from rainloom.operators.series import N_ROWS, READINGS
from rainloom.plans.ingest import ReadingArchive, ingest_files
from rainloom.plans.preprocess import recent_readings, run_preprocessing
from rainloom.session import tuned
from rainloom.sources.deliveries import read_deliveries, rejected_lines, store_files
from rainloom.sources.splits import read_prepared, read_splits, write_splits
from rainloom.sources.tables import read_table, table_path
from rainloom.workspace import materialize, new_scratch_path


def _readings(spark: SparkSession, folder: str, columns=MEASURES) -> DataFrame:
    return to_readings(read_table(spark, folder, "observations"), columns)


def _prepare_input_files(spark: SparkSession, folder: str) -> str:
    staging_path = new_scratch_path(spark, "deliveries")
    store_files(read_table(spark, folder, "raw_files"), staging_path)
    return staging_path


@tuned
def ingest_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted lines of all delivered CSV files as one typed table."""
    return ingest_files(
        spark, _prepare_input_files(spark, folder), new_scratch_path(spark, "ingested")
    )


@tuned
def rejected_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected lines with their source file and rejection reason, for reporting back to the stations."""
    return rejected_lines(
        read_deliveries(spark, _prepare_input_files(spark, folder))
    ).drop("file_name")


@tuned
def merge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered files into the stored readings and return the result."""
    archive = ReadingArchive(spark, new_scratch_path(spark, "archive"))
    archive.initialize(_readings(spark, folder))
    archive.merge(_prepare_input_files(spark, folder))
    return archive.read()


@tuned
def load_station_history(
    spark: SparkSession,
    folder: str,
    station: str = "Z00001",
    keep_fraction: float = 0.2,
) -> DataFrame:
    """Load one station's most recent readings, with typed columns and nulls for missing values."""
    return recent_readings(
        read_table(spark, folder, "observations"),
        REPORTED_COLUMNS,
        [station],
        keep_fraction,
    )


@tuned
def preprocess_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Build gap-free, labelled and scaled hourly train and test sets for each station."""
    return run_preprocessing(
        spark, table_path(folder, "observations"), new_scratch_path(spark, "prepared")
    )


@tuned
def load_prepared_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the prepared data through the four CSV outputs and join each row to its same-hour label."""
    splits_path = new_scratch_path(spark, "splits")
    write_splits(*read_prepared(spark, folder), splits_path)
    return labels.with_label(*read_splits(spark, splits_path), how="left")


@tuned
def validate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Report each station's row counts, time range and data quality issues that would break hourly features."""
    return validation.station_defects(
        read_table(spark, folder, "observations", declared=False)
    )


@tuned
def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per station and column, distinguishing empty fields from sentinel values."""
    return validation.missing_counts(read_table(spark, folder, "observations"))


@tuned
def resample_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each station's readings to its hourly grid, with nulls for missing hours."""
    return gaps.resample_hourly(materialize(_readings(spark, folder)), READINGS)


@tuned
def interpolate_time(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values in the readings by linear interpolation over time."""
    return gaps.interpolate(_readings(spark, folder), READINGS, MEASURES)


@tuned
def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill missing values in the readings, using only past values."""
    return gaps.forward_fill(_readings(spark, folder), READINGS, MEASURES)


@tuned
def chronological_split(
    spark: SparkSession, folder: str, test_size: float = 0.2
) -> DataFrame:
    """Write a chronological train/test split per station and return the stored row counts and time ranges."""
    output_path = new_scratch_path(spark, "split-readings")
    split_df = ordering.split_by_time(
        _readings(spark, folder, REPORTED_COLUMNS), READINGS, test_size
    )
    split_df.write.parquet(output_path, partitionBy=SPLIT)
    stored_df = spark.read.schema(split_df.schema).parquet(output_path)
    summary_df = ordering.extent(
        stored_df,
        [STATION, SPLIT],
        extra={"wet_readings": f"count_if({labels.is_wet()})"},
    )
    return summary_df.withColumnRenamed(N_ROWS, "n_readings")


@tuned
def head_tail(
    spark: SparkSession, folder: str, head: int = 200, tail: int = 10
) -> DataFrame:
    """Return the earliest `head` and latest `tail` readings for each station."""
    return ordering.head_and_tail(
        materialize(_readings(spark, folder, CORE_MEASURES)), READINGS, head, tail
    )


@tuned
def next_hour_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label the prepared hours with the prediction target: whether it rains in the next hour."""
    return labels.with_next_label(*read_prepared(spark, folder))


@tuned
def filled_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the wet hours introduced by each imputation method, per station."""
    return labels.audit_filled_labels(
        materialize(_readings(spark, folder, ["precipitation"])), READINGS
    )


@tuned
def rain_chance_by_spell(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability of next-hour rain by station and wet or dry spell length."""
    return labels.rain_chance_by_spell(
        materialize(_readings(spark, folder, ["precipitation"])), READINGS
    )
