"""Sliding windows over time series. Each window is attached to the row that follows it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rainloom.features.lags import lag_helper_name, with_lag_helpers
from rainloom.functions.sql import array, select, stack
from rainloom.functions.values import all_known
from rainloom.operators.series import (
    BLOCK,
    POSITION,
    UNBOUNDED_FRAME,
    Features,
    Series,
    derive_features,
)

WINDOW_SIZE = 12
MEASURE = "measure_name"
WINDOW_BLOCK = "_window_block"


def value_columns(size: int) -> list[str]:
    """Return the names of the window value columns produced by `build_measure_windows`, oldest first."""
    return [f"_x{i}" for i in range(size)]


def _build_window_arrays(measures: Sequence[str], size: int) -> Features:
    """Build features that replace each measure with an array of its `size` previous values, oldest first."""
    lags = range(size, 0, -1)
    array_exprs = {
        name: array(lag_helper_name(name, lag) for lag in lags) for name in measures
    }
    return with_lag_helpers(
        array_exprs, ((name, lag) for name in measures for lag in lags)
    )


def build_sliding_windows(
    df: DataFrame, series: Series, measures: Sequence[str], size: int = WINDOW_SIZE
) -> DataFrame:
    """Replace each measure with an array of its `size` previous values, dropping rows with too little history.

    `window_no` is the zero-based index of the window within its series.
    """
    window_index = Features(
        columns={"window_no": f"{POSITION} - _series_start - {size}"},
        totals={"_start": f"min({POSITION})"},
        carried={"_series_start": ("min(_start)", UNBOUNDED_FRAME)},
        by_position=True,
    )
    return derive_features(
        df, series, _build_window_arrays(measures, size) + window_index
    ).filter("window_no >= 0")


def build_measure_windows(
    df: DataFrame,
    series: Series,
    measures: Sequence[str],
    size: int = WINDOW_SIZE,
    complete_only: bool = False,
) -> DataFrame:
    """Return one row per input row and measure, with the `size` previous values in `value_columns`.

    Windows with missing values are dropped. With `complete_only`, the window must be complete for every measure.
    The output stays partitioned by series and `WINDOW_BLOCK`, so grouping by a superset of those keys needs
    no shuffle.
    """
    passthrough_cols = [
        *(name for name in df.columns if name not in measures),
        WINDOW_BLOCK,
    ]
    windows_df = derive_features(
        df,
        series,
        _build_window_arrays(measures, size) + Features({WINDOW_BLOCK: BLOCK}),
    )
    if complete_only:
        windows_df = windows_df.filter(" AND ".join(map(all_known, measures)))
    windows_df = stack(
        windows_df,
        passthrough_cols,
        MEASURE,
        {name: {"_values": name} for name in measures},
    )
    # coalesce makes the columns non-nullable, so Spark generates far less code for the feature expressions.
    value_exprs = {
        column: f"coalesce(get(_values, {i}), 0D)"
        for i, column in enumerate(value_columns(size))
    }
    return select(
        windows_df.filter(all_known("_values")),
        [*passthrough_cols, MEASURE],
        value_exprs,
    )
