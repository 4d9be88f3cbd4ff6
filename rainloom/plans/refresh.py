"""Incrementally refresh the stored weather-memory feature matrix.

A small checkpoint table (`frontier`) is stored with the matrix. It holds computed feature rows: the latest of each
series, plus all that are still unlabelled. Each run writes its checkpoint under a new batch ID, then appends to the
matrix under the same ID. A run that fails between the two steps leaves the committed state unchanged.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from rainloom.columns import RAIN_NEXT, TIME
from rainloom.features.sets import (
    DRY_STREAK,
    WET_STREAK,
    build_memory_groups,
    build_memory_table,
)
from rainloom.functions.sql import add_columns, aggregate
from rainloom.functions.times import hours_between, month_number, plus_hours
from rainloom.operators.groups import attach
from rainloom.operators.labels import with_next_label
from rainloom.operators.series import PREPARED, Series, combine_features
from rainloom.sources.files import Location
from rainloom.sources.store import StoredTable
from rainloom.workspace import materialize

# Sized to fit in memory, since each task sorts its feature rows by month before writing.
HOURS_PER_TASK = 40_000

_STREAK_COLUMNS = (WET_STREAK, DRY_STREAK)
_HAS_LABEL = f"{RAIN_NEXT} IS NOT NULL"


def refresh_memory_features(
    hours: DataFrame,
    labels: DataFrame,
    folder: str,
    since: datetime | str | None = None,
    series: Series = PREPARED,
) -> DataFrame:
    """Append all hours labelled since the last run to the matrix in `folder`, however late their labels arrive.

    Returns the appended rows. Each series' hours must arrive in time order. By passing `since`, the caller guarantees
    that no new hour or label predates it, so hourly series are read only from two days before that timestamp.
    """
    spark = hours.sparkSession
    matrix = StoredTable(spark, folder, month_number(TIME))
    checkpoint_dir = Location(spark, f"{folder}/frontier")
    batch_id = 1 + max(map(int, checkpoint_dir.names()), default=0)

    def write_checkpoint(df: DataFrame) -> None:
        watermarks = aggregate(df, series.keys, {"_end": f"max({TIME})"})
        next_checkpoint_df = attach(df, watermarks, series.keys).filter(
            f"{TIME} = _end OR NOT {_HAS_LABEL}"
        )
        next_checkpoint_df.select(*df.columns).write.parquet(
            (checkpoint_dir / str(batch_id)).uri
        )

    if not matrix.exists():
        # Partition the input by time to avoid shuffling the features, which are about 40 times as large.
        num_tasks = max(
            hours.count() // HOURS_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )
        features_df = build_memory_table(
            hours, labels, replace(series, tasks=num_tasks), unlabelled_too=True
        )
        return matrix.create(features_df, _HAS_LABEL, write_checkpoint, batch_id)

    checkpoint_df = spark.read.parquet((checkpoint_dir / str(matrix.last_batch())).uri)
    labels = labels.filter(_since_predicate(since))
    pending_df = with_next_label(
        checkpoint_df.filter(f"NOT {_HAS_LABEL}").drop(RAIN_NEXT), labels, how="left"
    )
    batch_df = materialize(
        _features_after_watermark(
            checkpoint_df, hours, labels, since, series
        ).unionByName(pending_df)
    )
    write_checkpoint(batch_df.unionByName(checkpoint_df.filter(_HAS_LABEL)))
    return matrix.append(batch_df.filter(_HAS_LABEL), batch=batch_id)


def _since_predicate(since: datetime | str | None, lookback_hours: int = 0) -> str:
    start = f"TIMESTAMP_NTZ'{since}'"
    return (
        "true" if since is None else f"{TIME} >= {plus_hours(start, -lookback_hours)}"
    )


def _features_after_watermark(
    checkpoint_df: DataFrame,
    hours: DataFrame,
    labels: DataFrame,
    since: datetime | str | None,
    series: Series,
) -> DataFrame:
    """Return the feature rows, labelled or not, after each series' latest timestamp in `checkpoint_df`."""
    streak_columns = [name for name in _STREAK_COLUMNS if name in checkpoint_df.columns]
    watermark_exprs = {"_newest": f"max({TIME})"} | {
        f"_{name}": f"max_by({name}, {TIME})" for name in streak_columns
    }
    watermarks = aggregate(checkpoint_df, series.keys, watermark_exprs)

    def filter_after_watermark(df: DataFrame, lookback_hours: int) -> DataFrame:
        joined_df = attach(df, watermarks, series.keys, "left")
        return joined_df.filter(
            f"_newest IS NULL OR {TIME} > {plus_hours('_newest', -lookback_hours)}"
        )

    series = series.as_spaced_in(hours)
    if series.position is None:
        # When the series has gaps, the row-based lookback cannot be expressed as a time range.
        features_df = build_memory_table(hours, labels, series, unlabelled_too=True)
        return filter_after_watermark(features_df, 0).selectExpr(*features_df.columns)

    lookback = combine_features(build_memory_groups().values()).lookback
    history_df = filter_after_watermark(
        hours.filter(_since_predicate(since, lookback)), lookback
    ).select(*hours.columns)
    recent_df = build_memory_table(history_df, labels, series, unlabelled_too=True)
    # A streak that spans the watermark extends the checkpointed streak, even one longer than the lookback.
    elapsed = hours_between("_newest", TIME)
    streak_exprs = {
        name: f"IF({name} > {elapsed}, _{name} + {elapsed}, {name})"
        for name in streak_columns
    }
    return add_columns(filter_after_watermark(recent_df, 0), streak_exprs).selectExpr(
        *recent_df.columns
    )
