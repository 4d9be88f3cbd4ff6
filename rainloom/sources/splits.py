"""Read and write prepared train/test splits as CSV: four feature and label datasets, or two labelled datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rainloom.columns import CORE_MEASURES, RAIN, SPLIT, STATION, TEST, TIME, TRAIN
from rainloom.sources.csv import read_csv, write_csv
from rainloom.sources.files import Location, require_path
from rainloom.sources.tables import read_table, table_path


def _get_column_types(dataset_type: str, measures: Sequence[str]) -> dict[str, str]:
    """Return the names and types of the columns that follow the timestamp and station code in `dataset_type`."""
    measure_types = dict.fromkeys(measures, "double")
    label_types = {RAIN: "int"}
    return {
        "features": measure_types,
        "labels": label_types,
        "labelled": measure_types | label_types,
    }[dataset_type]


def _write(
    df: DataFrame, folder: str, dataset_type: str, measures: Sequence[str]
) -> None:
    for split in (TRAIN, TEST):
        split_df = df.filter(f"{SPLIT} = '{split}'").select(
            TIME, STATION, *_get_column_types(dataset_type, measures)
        )
        write_csv(split_df, f"{folder}/{split}_{dataset_type}")


def _read_train_and_test(
    spark: SparkSession, folder: str, dataset_type: str, measures: Sequence[str]
) -> DataFrame:
    column_types = _get_column_types(dataset_type, measures)
    schema = ", ".join(
        map(
            " ".join,
            ({TIME: "timestamp_ntz", STATION: "string"} | column_types).items(),
        )
    )
    train_df, test_df = (
        read_csv(
            spark,
            f"{folder}/{split}_{dataset_type}",
            schema,
            f"the {split} {dataset_type} file",
        ).selectExpr(STATION, TIME, f"'{split}' AS {SPLIT}", *column_types)
        for split in (TRAIN, TEST)
    )
    return train_df.unionByName(test_df)


def write_splits(
    hourly_df: DataFrame,
    labels_df: DataFrame,
    folder: str,
    measures: Sequence[str] = CORE_MEASURES,
) -> None:
    """Write `train_features`, `test_features`, `train_labels` and `test_labels` into `folder`."""
    _write(hourly_df, folder, "features", measures)
    _write(labels_df, folder, "labels", measures)


def read_splits(
    spark: SparkSession, folder: str, measures: Sequence[str] = CORE_MEASURES
) -> tuple[DataFrame, DataFrame]:
    """Read the hourly records and labels written by `write_splits`."""
    return _read_train_and_test(
        spark, folder, "features", measures
    ), _read_train_and_test(spark, folder, "labels", measures)


def read_measure_names(spark: SparkSession, folder: str) -> list[str]:
    """Read the measure names from the train and test feature headers, which must match."""
    paths = (
        require_path(spark, f"{folder}/{split}_features", f"the {split} features")
        for split in (TRAIN, TEST)
    )
    train_measures, test_measures = (
        spark.read.csv(path, header=True).drop(TIME, STATION).columns for path in paths
    )
    if train_measures != test_measures:
        raise ValueError(
            f"The train and test files hold different measures: {train_measures} and {test_measures}"
        )
    return train_measures


def write_labelled(
    hourly_df: DataFrame, folder: str, measures: Sequence[str] = CORE_MEASURES
) -> None:
    """Write hourly records that include the `rain` label as `train_labelled` and `test_labelled`."""
    _write(hourly_df, folder, "labelled", measures)


def read_labelled(
    spark: SparkSession, folder: str, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    return _read_train_and_test(spark, folder, "labelled", measures)


def read_prepared(
    spark: SparkSession, folder: str, measures: Sequence[str] = CORE_MEASURES
) -> tuple[DataFrame, DataFrame]:
    """Read hourly records and labels from the Parquet tables in `folder`, falling back to its four CSV datasets."""
    if not Location(spark, table_path(folder, "prepared_hours")).exists():
        return read_splits(spark, folder, measures)
    # Use the Parquet file schema, since a declared schema would silently read a missing measure column as nulls.
    return read_table(spark, folder, "prepared_hours", declared=False), read_table(
        spark, folder, "rain_labels"
    )
