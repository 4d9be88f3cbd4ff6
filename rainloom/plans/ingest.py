"""Taking in delivered CSV files: as a typed table of their own, or merged into the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from rainloom.columns import MEASURES, STATION, TIME
from rainloom.functions.sql import add_columns, aggregate, select
from rainloom.functions.times import month_number
from rainloom.sources.deliveries import accepted_lines, read_deliveries, rejected_lines
from rainloom.sources.store import UNPARTITIONED, UpsertTable
from rainloom.sources.tables import write_parquet
from rainloom.workspace import materialize


def ingest_files(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write the `accepted` and `quarantine` tables to `output_folder` and return the accepted rows."""
    deliveries = materialize(read_deliveries(spark, input_folder))
    write_parquet(rejected_lines(deliveries), f"{output_folder}/quarantine")
    return write_parquet(accepted_lines(deliveries), f"{output_folder}/accepted")


class ReadingArchive:
    """Cleaned readings, partitioned by month and updated by upserting later deliveries.

    Each row records its source file and line, and deduplication keeps the latest per station and timestamp.
    Merges are therefore idempotent and independent of delivery order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.readings = UpsertTable(
            spark,
            f"{folder}/readings",
            month_number(TIME),
            _deduplicate_deliveries,
            [TIME, STATION],
        )
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", UNPARTITIONED, lambda rows: rows.distinct()
        )

    def initialize(self, readings: DataFrame) -> None:
        """Seed the archive with `readings` if it does not exist yet."""
        if not self.readings.exists():
            lineage_columns = {"original": "true", "delivered": "false"}
            lineage_columns |= {"file_id": "bigint(NULL)", "line_index": "bigint(NULL)"}
            self.readings.append(
                select(readings, [STATION, TIME, *MEASURES], lineage_columns)
            )

    def merge(self, input_folder: str) -> None:
        """Upsert the accepted lines from the files in `input_folder` and quarantine the rejected ones."""
        deliveries = materialize(read_deliveries(self._spark, input_folder))
        self.quarantine.upsert(rejected_lines(deliveries))
        accepted_df = accepted_lines(deliveries).select(
            STATION, TIME, *MEASURES, "file_id", "line_index"
        )
        self.readings.upsert(
            add_columns(accepted_df, {"original": "false", "delivered": "true"})
        )

    def read(self) -> DataFrame:
        """Return the stored readings with their merge `outcome`: 'kept', 'updated' or 'inserted'."""
        outcome = "CASE WHEN NOT original THEN 'inserted' WHEN delivered THEN 'updated' ELSE 'kept' END"
        return select(
            self.readings.read(),
            [STATION, TIME, *MEASURES, "file_id"],
            {"outcome": outcome},
        )


def _deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    # Nulls sort first in a struct. The measures act as a deterministic final tie-breaker.
    latest_record = (
        f"max(struct(delivered, file_id, line_index, {', '.join(MEASURES)}))"
    )
    deduplicated_df = aggregate(
        rows,
        [TIME, STATION],
        {"winner": latest_record, "original": "bool_or(original)"},
    )
    return deduplicated_df.select(STATION, TIME, "winner.*", "original")
