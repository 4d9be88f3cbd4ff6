"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rainloom.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"

_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder, which goes when the session ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _FOLDER_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not current_dir.startswith(Location(spark, configured_dir).uri)
        ):
            sc.setCheckpointDir(configured_dir or _create_local_folder(spark))
        return sc.getCheckpointDir()


def _create_local_folder(spark: SparkSession) -> str:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    folder = Location(spark, "file://" + tempfile.mkdtemp(prefix="rainloom-"))
    folder.delete_on_exit()
    return folder.uri


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` and truncate its lineage, for results reused by several downstream steps.

    Upstream shuffle files are released immediately, and the checkpoint files once no DataFrame references them.
    """
    get_shared_folder(df.sparkSession)
    # Use a separate plan to avoid releasing shuffle files that the caller's `df` may still need.
    isolated_df = df.select("*")
    checkpointed_df = isolated_df.checkpoint()
    isolated_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    _register_checkpoint_cleanup(checkpointed_df)
    return checkpointed_df


@contextmanager
def materialized_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the checkpoint when the block exits instead of waiting for garbage collection."""
    checkpointed_df = materialize(df)
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    try:
        yield checkpointed_df
    finally:
        if checkpoint_file.isDefined():
            Location(df.sparkSession, checkpoint_file.get()).delete()


def _register_checkpoint_cleanup(checkpointed_df: DataFrame) -> None:
    """Register this checkpoint with Spark's ContextCleaner, unless CLEAN_CHECKPOINTS_KEY already enables cleanup."""
    sc = checkpointed_df.sparkSession.sparkContext._jsc.sc()
    if sc.cleaner().isDefined() and not sc.conf().getBoolean(
        CLEAN_CHECKPOINTS_KEY, False
    ):
        rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
        sc.cleaner().get().registerRDDCheckpointDataForCleanup(rdd, rdd.id())
