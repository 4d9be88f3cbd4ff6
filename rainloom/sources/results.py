"""Read and write run results as CSV, partitioned by feature set."""

from pyspark.sql import DataFrame, SparkSession

from rainloom.functions.names import UNSAFE_RUN
from rainloom.functions.sql import add_columns
from rainloom.sources.csv import read_csv, write_csv
from rainloom.sources.tables import SCHEMAS


def write_result_files(results: DataFrame, folder: str) -> None:
    """Write results to `result_lines` in `folder`, with one partition per feature set."""
    # Feature set names are arbitrary text; the checksum distinguishes names that sanitise to the same directory name.
    partition_expr = f"left(regexp_replace(feature_set, '{UNSAFE_RUN}', '_'), 64) || '-' || hex(crc32(feature_set))"
    write_csv(
        add_columns(results, {"output": partition_expr}),
        f"{folder}/result_lines",
        partition_by="output",
    )


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv(
        spark, f"{folder}/result_lines", SCHEMAS["run_results"], "the result files"
    )
