"""Streaming helpers for reading a landing folder, replaying a stored table and running a query to completion."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rainloom.sources.files import Location
from rainloom.sources.tables import read_table, table_path
from rainloom.workspace import new_scratch_path

REPLAY_BATCHES = 3


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession, folder: str, name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the stored table `name` as a stream of about `num_batches` micro-batches, to backfill a job.

    A table with a single file, or too few files, is first copied and split into more, with its rows unchanged.
    """
    df = read_table(spark, folder, name)
    path = table_path(folder, name)
    if len(Location(spark, path).names()) < max(num_batches, 2):
        path = new_scratch_path(spark, "landing")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
    return read_landing_stream(
        spark,
        path,
        df.schema,
        math.ceil(len(Location(spark, path).names()) / num_batches),
    )


def for_each_batch(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to `process_batch`, checkpointing under `folder`.

    After a restart, Spark replays the last batch with the same ID. `StoredTable` skips batches it has
    already committed, which gives exactly-once semantics.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(process_cached_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Call `writer.start()` instead to keep running."""
    writer.trigger(availableNow=True).start().awaitTermination()
