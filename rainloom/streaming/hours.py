"""Streaming jobs over prepared hourly records, which arrive without duplicates but possibly out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rainloom.columns import CORE_MEASURES, RAIN_NEXT, SPLIT, STATION, TIME
from rainloom.functions.sql import aggregate, select
from rainloom.functions.times import ONE_HOUR, month_number
from rainloom.operators.labels import next_hour_targets
from rainloom.operators.spells import merge_spells, single_hour_spells
from rainloom.sources.store import StoredTable
from rainloom.streaming.runner import for_each_batch

_HOUR_KEY = [STATION, TIME, SPLIT]


class RainSpells:
    """Maintains each station's rain spells (consecutive rainy hours). A late record can merge two spells."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = StoredTable(spark, f"{folder}/spells", month_number("end_ts"))

    def writer(self, hourly_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(single_hour_spells(hourly_df), self._folder, self._apply)

    def read(self) -> DataFrame:
        return self._table.read()

    def _apply(self, spells_df: DataFrame, batch_id: int) -> None:
        bound_exprs = (
            month_number(f"min(start_ts) - {ONE_HOUR}"),
            f"string(max(end_ts) + {ONE_HOUR})",
        )
        first_month, latest_start = spells_df.selectExpr(*bound_exprs).first()
        affected_partitions: set[int] = set()
        if self._table.exists() and first_month is not None:
            # Only stored spells that overlap or are adjacent to the batch's time range can change.
            candidates_df = self._table.read(
                [month for month in self._table.partitions() if month >= first_month]
            )
            affected_partitions = self._table.partitions_of(
                candidates_df.filter(f"start_ts <= TIMESTAMP_NTZ'{latest_start}'")
            )
            spells_df = spells_df.unionByName(self._table.read(affected_partitions))
        self._table.replace(merge_spells(spells_df), affected_partitions, batch_id)


class LabelJoin:
    """Joins a stream of hourly records to the stream of next-hour rain labels.

    Either side may arrive arbitrarily late. A stream-stream join without a watermark would keep every row in
    state indefinitely; this join evicts rows once they match, so its state holds only unmatched rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = StoredTable(spark, f"{folder}/labelled")
        self.waiting = StoredTable(spark, f"{folder}/waiting", month_number(TIME))

    def writer(self, hourly_df: DataFrame, labels_df: DataFrame) -> DataStreamWriter:
        measures_df = select(
            hourly_df, _HOUR_KEY, {"measures": f"struct({', '.join(CORE_MEASURES)})"}
        )
        combined_df = measures_df.unionByName(
            next_hour_targets(labels_df), allowMissingColumns=True
        )
        return for_each_batch(combined_df, self._folder, self._apply)

    def read(self) -> DataFrame:
        return self._table.read()

    def _apply(self, combined_df: DataFrame, batch_id: int) -> None:
        affected_partitions = self.waiting.partitions_of(combined_df)
        if self.waiting.exists():
            combined_df = combined_df.unionByName(
                self.waiting.read(affected_partitions)
            )
        is_matched = f"measures IS NOT NULL AND {RAIN_NEXT} IS NOT NULL"
        agg_exprs = {
            column: f"any_value({column}, true)" for column in ("measures", RAIN_NEXT)
        }
        joined_df = aggregate(combined_df, _HOUR_KEY, agg_exprs)
        # Commit matches first: if the job fails between the two writes, the retried batch sees the same join state.
        self._table.append(
            joined_df.filter(is_matched).select(*_HOUR_KEY, "measures.*", RAIN_NEXT),
            batch_id,
        )
        self.waiting.replace(
            joined_df.filter(f"NOT ({is_matched})"), affected_partitions, batch_id
        )
