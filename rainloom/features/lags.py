"""Lag and difference features."""

import itertools
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.functions.sql import add_columns, select
from rainloom.operators.series import (
    N_ROWS,
    NO_FRAME,
    ROW_NO,
    Features,
    Series,
    combine_features,
    derive_features,
    number_rows,
)
from rainloom.workspace import materialize

log = logging.getLogger(__name__)

LAG_HOURS = (1, 2, 3, 6, 12, 24, 48)
DELTA_HOURS = (1, 3, 6)

# Longer lags use a self-join, because replicating that much history would multiply the row count.
LONGEST_COPIED_LAG = 256

# Each configured lag adds a column to the query plan, so their number is capped.
MAX_LAG_SETTINGS = 5000


def lag_helper_name(column: str, lag: int) -> str:
    """Return the name of the helper column, defined by `with_lag_helpers`, for `column` lagged by `lag` rows."""
    return f"_{column}_back_{lag}" if lag else column


def with_lag_helpers(
    columns: dict[str, str], required_lags: Iterable[tuple[str, int]]
) -> Features:
    """Build features whose SQL can reference `lag_helper_name(column, lag)` for each pair in `required_lags`."""
    required_lags = [(column, lag) for column, lag in required_lags if lag]
    return Features(
        columns=columns,
        frames={
            lag_helper_name(column, lag): (f"lag({column}, {lag})", NO_FRAME)
            for column, lag in required_lags
        },
        lookback=max((lag for _, lag in required_lags), default=0),
    )


def delta_expr(column: str, lag: int) -> str:
    return f"({column} - {lag_helper_name(column, lag)})"


def fixed_lags(measures: Sequence[str], hours: Sequence[int] = LAG_HOURS) -> Features:
    return combine_features(
        with_lag_helpers({f"{c}_lag_{k}h": lag_helper_name(c, k)}, [(c, k)])
        for k in hours
        for c in measures
    )


def deltas(measures: Sequence[str], hours: Sequence[int] = DELTA_HOURS) -> Features:
    return combine_features(
        with_lag_helpers({f"{c}_delta_{k}h": delta_expr(c, k)}, [(c, k)])
        for k in hours
        for c in measures
    )


def differences(measures: Sequence[str]) -> Features:
    """Build the first difference of each measure."""
    return combine_features(
        with_lag_helpers({f"{c}_diff": delta_expr(c, 1)}, [(c, 1)]) for c in measures
    )


def difference_products(measures: Sequence[str]) -> Features:
    """Build the product of first differences for each pair of measures, which is positive when they move together."""
    return combine_features(
        with_lag_helpers(
            {f"{a}_diff_x_{b}_diff": f"{delta_expr(a, 1)} * {delta_expr(b, 1)}"},
            [(a, 1), (b, 1)],
        )
        for a, b in itertools.combinations(measures, 2)
    )


def lag_name(measure: str, lag: int) -> str:
    return f"{measure}_lag_{lag}"


def selected_lags(lags: Mapping[str, Sequence[int]]) -> Features:
    """Build the given lags of each measure, ignoring duplicates and lags below 1."""
    required_lags = [(c, k) for c, offsets in lags.items() for k in offsets if k > 0]
    return with_lag_helpers(
        {lag_name(c, k): lag_helper_name(c, k) for c, k in required_lags}, required_lags
    )


def validate_lag_settings(settings_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the parsed `lag_rows` and a `problem` column holding the validation error, or null for valid rows."""
    parsed_lag = r"IF(lag_text RLIKE r'^ *\d{1,9} *\z', int(trim(lag_text)), NULL)"
    validation_error = (
        F.when(
            ~F.coalesce(F.col("measure_name").isin(list(measures)), F.lit(False)),
            "unknown_measure",
        )
        .when(F.col("lag_rows").isNull(), "malformed_lag")
        .when(F.col("lag_rows") == 0, "zero_lag")
    )
    return add_columns(settings_df, {"lag_rows": parsed_lag}).withColumn(
        "problem", validation_error
    )


def read_lag_settings(
    settings_df: DataFrame, measures: Sequence[str]
) -> dict[str, list[int]]:
    """Return the distinct valid lags of each measure. Invalid rows are logged with their error and skipped."""
    rows = validate_lag_settings(settings_df, measures).take(MAX_LAG_SETTINGS + 1)
    if len(rows) > MAX_LAG_SETTINGS:
        raise ValueError(f"The lag settings have more than {MAX_LAG_SETTINGS} entries")
    lags: dict[str, set[int]] = {}
    for row in rows:
        if row.problem:
            log.warning(
                "Skipping lag %r of %r: %s", row.lag_text, row.measure_name, row.problem
            )
        else:
            lags.setdefault(row.measure_name, set()).add(row.lag_rows)
    return {measure: sorted(lags[measure]) for measure in measures if measure in lags}


def add_lags(
    df: DataFrame, series: Series, lags: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add a column for each lag, with no limit on the offset. Measures missing from `df` are skipped."""
    lags = {
        measure: offsets for measure, offsets in lags.items() if measure in df.columns
    }
    short_lags = {
        measure: [k for k in offsets if k <= LONGEST_COPIED_LAG]
        for measure, offsets in lags.items()
    }
    long_lags = sorted(
        {k for offsets in lags.values() for k in offsets if k > LONGEST_COPIED_LAG}
    )
    if not long_lags:
        return derive_features(df, series, selected_lags(short_lags))

    numbered_df = materialize(number_rows(df, series))
    result_df = derive_features(
        numbered_df, replace(series, position=ROW_NO), selected_lags(short_lags)
    )
    for k in long_lags:
        lag_exprs = {
            lag_name(measure, k): measure
            for measure, offsets in lags.items()
            if k in offsets
        }
        source_df = numbered_df.filter(f"{ROW_NO} + {k} <= {N_ROWS}")
        shifted_df = select(
            source_df, series.keys, {ROW_NO: f"{ROW_NO} + {k}"} | lag_exprs
        )
        result_df = result_df.join(shifted_df, [*series.keys, ROW_NO], "left")
    return result_df.select(*df.columns, *selected_lags(lags).names)


def build_lag_table(
    df: DataFrame, series: Series, lags: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return lags in long format: one row per input row and lag, with `measure_name`, `lag_rows` and `lag_value`."""
    stack_args = [
        f"'{c}', {k}, {lag_name(c, k)}" for c, offsets in lags.items() for k in offsets
    ]
    if not stack_args:
        null_exprs = {
            "measure_name": "string(NULL)",
            "lag_rows": "int(NULL)",
            "lag_value": "double(NULL)",
        }
        return select(df.filter("false"), series.row_key, null_exprs)
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure_name, lag_rows, lag_value)"
    return add_lags(df, series, lags).selectExpr(*series.row_key, stack_expr)
