"""Streaming jobs over raw station messages.

Corrections can arrive months late and must still be applied, which rules out a watermark. State is therefore
kept in stored tables rather than executor memory, and each batch writes only its own rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rainloom.columns import CORE_MEASURES, MEASURES, STATION, TIME
from rainloom.functions.sql import add_columns, aggregate, over, select
from rainloom.functions.times import month_number
from rainloom.functions.values import any_null
from rainloom.operators.groups import latest_per_key
from rainloom.operators.labels import is_wet
from rainloom.operators.readings import (
    REJECTION_REASON,
    nullify_missing,
    filter_valid_messages,
    with_timestamp,
)
from rainloom.sources.store import StoredTable, UpsertTable
from rainloom.streaming.runner import for_each_batch
from rainloom.streaming.views import IncrementalView

ROLLING_ROWS = 12
STATION_BUCKETS = 8

_READING_KEY = (TIME, STATION)


def _deduplicate_readings(messages: DataFrame) -> DataFrame:
    return latest_per_key(messages, _READING_KEY, "obs_id")


class ReadingIngest:
    """Upserts clean readings and quarantines messages without a station or a valid timestamp."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._readings = UpsertTable(
            spark,
            f"{folder}/readings",
            month_number(TIME),
            _deduplicate_readings,
            _READING_KEY,
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def writer(self, observations: DataFrame) -> DataStreamWriter:
        messages = add_columns(
            with_timestamp(observations), {"reason": REJECTION_REASON}
        )
        return for_each_batch(messages, self._folder, self._apply)

    def read(self) -> DataFrame:
        return self._readings.read()

    def _apply(self, messages: DataFrame, batch_id: int) -> None:
        self.quarantine.append(
            messages.filter("reason IS NOT NULL").drop(TIME), batch_id
        )
        valid_df = messages.filter("reason IS NULL").select(
            STATION, TIME, "obs_id", *MEASURES
        )
        self._readings.upsert(nullify_missing(valid_df), batch_id)


class StationDays(IncrementalView):
    """Daily counts of total, incomplete and wet readings per station."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, [STATION, "obs_day"], month_number("obs_day"), _READING_KEY
        )

    def project(self, df: DataFrame) -> DataFrame:
        derived_columns = {
            "obs_day": f"date({TIME})",
            "incomplete": any_null(CORE_MEASURES),
            "wet": is_wet(),
        }
        return select(
            nullify_missing(filter_valid_messages(df)),
            [STATION, TIME, "obs_id"],
            derived_columns,
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        return _deduplicate_readings(df)

    def summarize(self, df: DataFrame) -> DataFrame:
        agg_exprs = {
            "n_readings": "count(*)",
            "incomplete": "count_if(incomplete)",
            "wet_readings": "count_if(wet)",
            "first_ts": f"min({TIME})",
            "last_ts": f"max({TIME})",
        }
        return aggregate(df, self.keys, agg_exprs)


class LatestFeatures(IncrementalView):
    """Each station's latest values, their deltas, and rolling statistics over the preceding readings.

    Readings can be updated but never deleted, so state only needs each station's most recent readings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = STATION_BUCKETS
    ):
        super().__init__(
            spark, folder, [STATION], f"pmod(hash({STATION}), {num_buckets})"
        )

    def project(self, df: DataFrame) -> DataFrame:
        readings_df = nullify_missing(filter_valid_messages(df))
        return select(
            readings_df,
            [STATION, TIME, "obs_id", *CORE_MEASURES],
            {"recency": "int(NULL)"},
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        # Spark applies the row_number limit within each task before the shuffle, so large stations do not cause skew.
        ranked_df = add_columns(
            _deduplicate_readings(df),
            {"recency": f"row_number() {over([STATION], f'{TIME} DESC')}"},
        )
        return ranked_df.filter(f"recency <= {ROLLING_ROWS + 1}")

    def summarize(self, df: DataFrame) -> DataFrame:
        agg_exprs = {TIME: f"max({TIME})"}
        for measure in CORE_MEASURES:
            latest, previous = (
                f"max(IF(recency = {n}, {measure}, NULL))" for n in (1, 2)
            )
            window_values = f"IF(recency > 1, {measure}, NULL)"
            agg_exprs |= {
                measure: latest,
                f"{measure}_diff": f"{latest} - {previous}",
                f"{measure}_roll_{ROLLING_ROWS}_mean": f"avg({window_values})",
                f"{measure}_roll_{ROLLING_ROWS}_std": f"stddev_samp({window_values})",
            }
        return aggregate(df, self.keys, agg_exprs)
