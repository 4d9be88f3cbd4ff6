"""Read and write CSV files with a header, using options that round-trip values exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from rainloom.functions.sql import add_columns
from rainloom.sources.files import require_path, require_overwritable_path

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so keep each file small enough for a single task to read.
_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write `df` as a directory of CSV files, overwriting any previous output at `path`."""
    timestamp_casts = {
        name: f"string({name})" for name, dtype in df.dtypes if dtype == "timestamp_ntz"
    }
    writer = add_columns(df, timestamp_casts).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.save(
        require_overwritable_path(df.sparkSession, path),
        format="csv",
        mode="overwrite",
        partitionBy=partition_by,
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, description: str
) -> DataFrame:
    """Read a CSV file or directory, failing if a header or value does not match `schema`.

    Empty string fields are read as empty strings rather than nulls.
    """
    read_options = {
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "multiLine": "true",
        "recursiveFileLookup": "true",
    }
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **read_options)
        .csv(require_path(spark, path, description))
    )
    return df.fillna(
        "",
        [field.name for field in df.schema if isinstance(field.dataType, StringType)],
    )
