"""Convert raw station messages to readings: one row per station and timestamp, with missing values as nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.columns import MEASURES, NUMERIC_COLUMNS, STATION, TIME
from rainloom.functions.sql import add_columns, aggregate, select
from rainloom.functions.times import parse_timestamp
from rainloom.functions.values import valid_reading_or_null
from rainloom.operators.groups import latest_per_key

# SQL expression for the reason a message is rejected, or null if it is valid. Requires the `ts` column.
REJECTION_REASON = f"CASE WHEN {STATION} IS NULL THEN 'no_station' WHEN {TIME} IS NULL THEN 'invalid_time' END"


def filter_stations(df: DataFrame, stations: Sequence[str] | None) -> DataFrame:
    """Filter to the given stations, or return all rows if `stations` is None."""
    return df if stations is None else df.filter(F.col(STATION).isin(list(stations)))


def with_timestamp(observations: DataFrame) -> DataFrame:
    """Add the `ts` column if it is missing. Invalid dates or times produce null."""
    if TIME in observations.columns:
        return observations
    # The generator blocks predicate pushdown, so the strings are parsed once instead of once per filter.
    return add_columns(
        observations,
        {TIME: f"explode(array({parse_timestamp('obs_date', 'obs_time')}))"},
    )


def filter_valid_messages(observations: DataFrame) -> DataFrame:
    """Return messages that have a station and a valid timestamp, parsed into `ts`."""
    return with_timestamp(observations).filter(
        f"{STATION} IS NOT NULL AND {TIME} IS NOT NULL"
    )


def nullify_missing(df: DataFrame) -> DataFrame:
    """Replace the missing-value sentinel and non-finite values with null."""
    return add_columns(
        df,
        {
            name: valid_reading_or_null(name)
            for name in df.columns
            if name in NUMERIC_COLUMNS
        },
    )


def get_latest_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the latest message for each station and timestamp."""
    projected_df = messages.select(*dict.fromkeys([STATION, TIME, "obs_id", *columns]))
    return latest_per_key(projected_df, [TIME, STATION], "obs_id").select(
        STATION, TIME, *columns
    )


def to_readings(
    observations: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the station, timestamp and `columns` of each reading. A correction fully replaces the earlier message."""
    return nullify_missing(
        get_latest_messages(filter_valid_messages(observations), columns)
    )


def message_counts(observations: DataFrame) -> DataFrame:
    """Return the message count `n` for each station and timestamp, either of which may be null."""
    return aggregate(with_timestamp(observations), [TIME, STATION], {"n": "count(*)"})


def count_dropped_messages(counts_df: DataFrame) -> DataFrame:
    """Aggregate `message_counts` output into one row with the total count and the dropped count for each reason."""
    reasons_df = select(counts_df, ["n"], {"reason": REJECTION_REASON})
    count_exprs = {
        "messages": "n",
        "no_station": "IF(reason = 'no_station', n, 0)",
        "invalid_time": "IF(reason = 'invalid_time', n, 0)",
        "repeated_time": "IF(reason IS NULL, n - 1, 0)",
    }
    return aggregate(
        reasons_df,
        [],
        {name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()},
    )
