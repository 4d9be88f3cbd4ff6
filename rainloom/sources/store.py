"""Partitioned Parquet tables with atomic commits for incremental jobs.

Overwriting a partition in place loses data if the job fails midway. Instead, each update writes to a new
folder and then publishes a small manifest listing the table's folders. A job that fails before publishing
leaves the table unchanged. Each table supports a single writer at a time.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rainloom.functions.sql import add_columns
from rainloom.sources.files import Location
from rainloom.sources.tables import create_local_dataframe

UNPARTITIONED = "0"

# Number of folders in the same partition and generation that triggers compaction into one next-generation folder.
FOLDERS_PER_COMPACTION = 8

# Target stored rows per task. Conflict resolution sorts, so tasks are sized by row count, not compressed file size.
ROWS_PER_TASK = 500_000

_QUARANTINE = "aside"


class _PartitionFolder(NamedTuple):
    name: str
    partition: int
    generation: int


class _TableVersion(NamedTuple):
    number: int
    batch: int
    schema: str | None
    folders: list[_PartitionFolder]

    @property
    def file(self) -> str:
        return f"versions/{self.number:012d}.json"


class StoredTable:
    """A versioned table in `folder`. `partition` is a low-cardinality integer expression, such as a row's month.

    Updates accept a streaming batch ID for idempotency: a batch that is already committed is skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition: str = UNPARTITIONED
    ):
        self._spark = spark
        self._root = Location(spark, folder)
        self._partition = partition
        self._written: set[str] = set()
        self._superseded: set[str] = set()

    def exists(self) -> bool:
        return self._current().number > 0

    def last_batch(self) -> int:
        return self._current().batch

    def partitions(self) -> set[int]:
        return {folder.partition for folder in self._current().folders}

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of `rows`."""
        return {row[0] for row in rows.selectExpr(self._partition).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._scan(self._folders(partitions))

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append `rows` without modifying existing data, and return them read back from storage."""
        return self._scan(self._commit(rows, [], batch))

    def create(
        self,
        rows: DataFrame,
        kept: str,
        pre_commit: Callable[[DataFrame], None],
        batch: int,
    ) -> DataFrame:
        """Create the table from the rows matching the predicate `kept`, and return them read back from storage.

        Rows are computed and written once, without a shuffle, so each task should span few table partitions.
        `pre_commit` is called with all rows, including those filtered out, before the first version is published.
        """
        data_dir = f"data/{uuid.uuid4().hex}"
        self._write(
            add_columns(
                rows,
                {
                    "partition": f"IF({kept}, string({self._partition}), '{_QUARANTINE}')"
                },
            ),
            data_dir,
        )
        reader = self._spark.read.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        pre_commit(reader.parquet((self._root / data_dir).uri))
        (self._root / f"{data_dir}/partition={_QUARANTINE}").delete()
        return self._scan(self._publish(rows, data_dir, [], batch))

    def replace(
        self, rows: DataFrame, partitions: Collection[int], batch: int | None = None
    ) -> None:
        """Atomically replace the contents of `partitions` with `rows`."""
        self._commit(rows, self._folders(partitions), batch)

    def _current(self) -> _TableVersion:
        manifest_files = (self._root / "versions").names()
        if not manifest_files:
            return _TableVersion(0, -1, None, [])
        version = _TableVersion(
            **json.loads((self._root / f"versions/{manifest_files[-1]}").read_text())
        )
        return version._replace(
            folders=[_PartitionFolder(*folder) for folder in version.folders]
        )

    def _folders(self, partitions: Collection[int] | None) -> list[_PartitionFolder]:
        return [
            f
            for f in self._current().folders
            if partitions is None or f.partition in partitions
        ]

    def _scan(self, folders: list[_PartitionFolder]) -> DataFrame:
        schema = self._current().schema
        root = self._root.uri
        if schema is None:
            raise FileNotFoundError(f"Cannot find a stored table at {root}")
        if not folders:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{root}/{folder.name}" for folder in folders)
        )

    def _commit(
        self,
        rows: DataFrame,
        replaced_folders: list[_PartitionFolder],
        batch: int | None,
        generation: int = 0,
    ) -> list[_PartitionFolder]:
        if batch is not None and batch <= self.last_batch():
            return []
        data_dir = f"data/{uuid.uuid4().hex}"
        partitioned_df = add_columns(rows, {"partition": self._partition})
        if self._partition != UNPARTITIONED:
            partitioned_df = partitioned_df.hint("rebalance", "partition")
        self._write(partitioned_df, data_dir)
        return self._publish(rows, data_dir, replaced_folders, batch, generation)

    def _write(self, partitioned_df: DataFrame, data_dir: str) -> None:
        partitioned_df.write.parquet(
            (self._root / data_dir).uri, partitionBy="partition", compression="zstd"
        )

    def _publish(
        self,
        rows: DataFrame,
        data_dir: str,
        replaced_folders: list[_PartitionFolder],
        batch: int | None,
        generation: int = 0,
    ) -> list[_PartitionFolder]:
        old_version = self._current()
        partition_dirs = (self._root / data_dir).names()
        added_folders = [
            _PartitionFolder(
                f"{data_dir}/{name}", int(name.partition("=")[2]), generation
            )
            for name in partition_dirs
        ]
        folders = sorted({*old_version.folders, *added_folders} - set(replaced_folders))
        schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
        new_version = _TableVersion(
            old_version.number + 1,
            old_version.batch if batch is None else batch,
            schema,
            folders,
        )
        (self._root / new_version.file).publish_text(json.dumps(new_version._asdict()))
        self._written |= {new_version.file, *(folder.name for folder in added_folders)}
        self._tidy({old_version.file, *(folder.name for folder in replaced_folders)})
        return added_folders

    def _tidy(self, superseded: set[str]) -> None:
        """Delete superseded files only if this instance wrote them, waiting one commit so active readers can finish."""
        for path in self._superseded & self._written:
            (self._root / path).delete()
        self._written -= self._superseded
        self._superseded = superseded


class UpsertTable(StoredTable):
    """A merge-on-read table. `resolve` picks among conflicting rows and must not depend on their order or grouping.

    Late data touches many months at once, and rewriting those partitions on every batch would cost far more than
    the batch itself. An upsert therefore writes only its own rows. Conflicts are resolved at read time, and the
    result is persisted once a partition has accumulated enough folders to compact.

    `keys` are the columns shared by conflicting rows. If given, rows are repartitioned by them to bound task size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition: str,
        resolve: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, folder, partition)
        self._resolve = resolve
        self._keys = keys

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        self._commit(self._resolve(rows), [], batch)
        while to_compact := self._due_for_compaction():
            self._commit(
                self._resolved(to_compact),
                to_compact,
                None,
                to_compact[0].generation + 1,
            )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        folders = self._folders(partitions)
        folder_counts = Counter(folder.partition for folder in folders)
        resolved_df = self._scan(
            [folder for folder in folders if folder_counts[folder.partition] == 1]
        )
        to_merge = [folder for folder in folders if folder_counts[folder.partition] > 1]
        return resolved_df.unionByName(self._resolved(to_merge))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys. Each key must determine its partition; conflicts must not span keys."""
        return self._resolved(self._folders(self.partitions_of(keys_df)), keys_df)

    def _resolved(
        self, folders: list[_PartitionFolder], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Resolve conflicts across `folders`. Each is already resolved, so a pre-shuffle sort would save nothing."""
        stored_df = self._scan(folders)
        df = (
            stored_df
            if keys_df is None
            else stored_df.join(keys_df, keys_df.columns, "left_semi")
        )
        if folders and self._keys:
            num_tasks = max(
                math.ceil(stored_df.count() / ROWS_PER_TASK),
                self._spark.sparkContext.defaultParallelism,
            )
            df = df.repartition(num_tasks, *self._keys)
        return self._resolve(df)

    def _due_for_compaction(self) -> list[_PartitionFolder]:
        folders = self._current().folders
        folder_counts = Counter(
            (folder.partition, folder.generation) for folder in folders
        )
        eligible = [
            folder
            for folder in folders
            if folder_counts[folder.partition, folder.generation]
            >= FOLDERS_PER_COMPACTION
        ]
        return [
            folder for folder in eligible if folder.generation == eligible[0].generation
        ]
