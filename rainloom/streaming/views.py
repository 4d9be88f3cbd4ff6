"""Incrementally maintained materialized views that handle duplicate, corrected and late-arriving rows."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rainloom.functions.sql import add_columns
from rainloom.operators.groups import latest_per_key
from rainloom.sources.store import UpsertTable
from rainloom.streaming.runner import for_each_batch


class IncrementalView(ABC):
    """Stores a projection of each row in `state` and recomputes the aggregates of the groups each batch affects.

    `keys` are the grouping columns, and `partition` is an expression over them. State rows conflict only if they
    have the same values for `row_keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partition: str,
        row_keys: Sequence[str] = (),
    ):
        self._folder = folder
        self.keys = list(keys)
        self.state = UpsertTable(
            spark, f"{folder}/state", partition, self.resolve, row_keys
        )
        keep_latest = partial(latest_per_key, keys=keys, version="batch")
        self._summaries = UpsertTable(
            spark, f"{folder}/summaries", partition, keep_latest, keys
        )

    @abstractmethod
    def project(self, df: DataFrame) -> DataFrame:
        """Project incoming rows to the columns stored in state, including the keys."""

    @abstractmethod
    def resolve(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain from the union of existing state and new rows."""

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate all state rows of each group into one row."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(self.project(stream_df), self._folder, self._apply)

    def read(self) -> DataFrame:
        return self._summaries.read().drop("batch")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.state.upsert(batch_df, batch_id)
        summaries_df = self.summarize(
            self.state.lookup(batch_df.select(*self.keys).distinct())
        )
        self._summaries.upsert(
            add_columns(summaries_df, {"batch": f"{batch_id}L"}), batch_id
        )
