"""Parquet I/O helpers and the declared schemas of the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainloom.columns import COORDINATES, CORE_MEASURES, MEASURES
from rainloom.sources.files import require_path, require_overwritable_path

RESULT_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "mean_precision",
    "mean_recall",
    "mean_f1",
    "mcc",
    "roc_auc",
    "pr_auc",
    "model_seconds",
    "extraction_seconds",
)


def build_double_columns_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string declaring each column as a double."""
    return ", ".join(f"{column} double" for column in columns)


SCHEMAS = {
    "observations": (
        f"obs_id bigint, obs_date string, obs_time string, {build_double_columns_ddl(MEASURES)}, region_code string, "
        f"state_code string, station_name string, station_code string, {build_double_columns_ddl(COORDINATES)}"
    ),
    "raw_files": "file_id bigint, file_name string, csv_text string",
    "prepared_hours": f"station_code string, ts timestamp_ntz, split string, {build_double_columns_ddl(CORE_MEASURES)}",
    "rain_labels": "station_code string, ts timestamp_ntz, split string, rain int",
    "feature_catalog": "feature string, raw_name string",
    "lag_settings": "entry_id bigint, measure_name string, lag_text string",
    "predictions": (
        "prediction_id bigint, run_id bigint, feature_set string, model_name string, station_code string, "
        "ts timestamp_ntz, actual int, predicted int, score double"
    ),
    "run_results": (
        f"result_id bigint, run_id bigint, feature_set string, model_name string, {build_double_columns_ddl(RESULT_METRICS)}"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, name: str, declared: bool = True
) -> DataFrame:
    """Read the table `name` from `path`, applying its declared schema if it has one and `declared` is true."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(require_path(spark, path, f"the {name} table"))


def read_table(
    spark: SparkSession, folder: str, name: str, declared: bool = True
) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a folder of part files."""
    return read_parquet(spark, table_path(folder, name), name, declared)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, overwriting any previous output, and return it read back from storage."""
    df.write.parquet(require_overwritable_path(df.sparkSession, path), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the plan, so reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
