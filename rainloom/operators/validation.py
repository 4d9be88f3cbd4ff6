"""Schema and value validation, and data quality reports for raw observations."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType, TimestampNTZType

from rainloom.columns import CORE_MEASURES, NUMERIC_COLUMNS, STATION, TIME
from rainloom.functions.sql import add_columns, aggregate, select, stack
from rainloom.functions.times import HOUR_SECONDS, hours_between, second_number
from rainloom.functions.values import MISSING_CODE, is_finite, valid_reading_or_null
from rainloom.operators.readings import (
    get_latest_messages,
    filter_valid_messages,
    with_timestamp,
)
from rainloom.sources.tables import build_double_columns_ddl

_REQUIRED_OBSERVATION_COLUMNS = f"obs_id bigint, obs_date string, obs_time string, {STATION} string, {build_double_columns_ddl(NUMERIC_COLUMNS)}"

_DEFECTS = (
    "repeated_rows",
    "invalid_times",
    "superseded",
    "off_grid",
    "absent_hours",
    "incomplete",
    "dead_columns",
)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    exclude = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"The input lacks these columns: {', '.join(missing_columns)}")


def require_schema(df: DataFrame, schema: str) -> None:
    """Raise a ValueError listing any columns in `schema` that are missing or have the wrong type."""
    actual_types = dict(df.dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
    }
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is absent"
        )
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError(
            f"The input does not have the required columns: {'; '.join(errors)}"
        )


def require_time(df: DataFrame, time_column: str = TIME) -> None:
    if (
        time_column not in df.columns
        or df.schema[time_column].dataType != TimestampNTZType()
    ):
        raise ValueError(
            f"The input needs a time column {time_column} of type timestamp_ntz"
        )


def require_complete(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ValueError if any of `columns` is missing or contains a null or non-finite value."""
    require_columns(df, columns)
    counts = aggregate(
        df, [], {name: f"count_if(NOT {is_finite(name)})" for name in columns}
    ).first()
    errors = [f"{name} ({count})" for name, count in counts.asDict().items() if count]
    if errors:
        raise ValueError(f"The input has missing values in: {', '.join(errors)}")


def _bitmask_sql(conditions: Iterable[str]) -> str:
    """Build SQL that packs the conditions into an integer bitmask to reduce shuffle size."""
    return " | ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )


def station_defects(observations: DataFrame) -> DataFrame:
    """Return one row per station code with its time range and counts of defects that would break hourly features."""
    require_schema(observations, _REQUIRED_OBSERVATION_COLUMNS)
    valid_mask = _bitmask_sql(
        f"{valid_reading_or_null(name)} IS NOT NULL" for name in NUMERIC_COLUMNS
    )
    core_mask = sum(1 << NUMERIC_COLUMNS.index(name) for name in CORE_MEASURES)
    flagged_df = select(
        with_timestamp(observations), [STATION, TIME, "obs_id"], {"known": valid_mask}
    )
    messages_df = aggregate(flagged_df, flagged_df.columns, {"n_rows": "count(*)"})
    timestamp_stats_df = aggregate(
        messages_df,
        [STATION, TIME],
        {
            "n_rows": "sum(n_rows)",
            "messages": "count(*)",
            "known": "max_by(known, obs_id)",
        },
    )
    # Readings with the same offset within the hour share an hourly grid. A station's first reading defines its grid.
    grid_stats_df = aggregate(
        add_columns(
            timestamp_stats_df, {"phase": f"{second_number(TIME)} % {HOUR_SECONDS}"}
        ),
        [STATION, "phase"],
        {
            "n_rows": "sum(n_rows)",
            "messages": "sum(messages)",
            "readings": f"count({TIME})",
            "earliest": f"min({TIME})",
            "latest": f"max({TIME})",
            "incomplete": f"count_if({TIME} IS NOT NULL AND (known & {core_mask}) != {core_mask})",
            "known": f"bit_or(IF({TIME} IS NULL, 0, known))",
        },
    )
    on_grid_count = "coalesce(min_by(readings, earliest), 0)"
    report_df = aggregate(
        grid_stats_df,
        [STATION],
        {
            "n_rows": "sum(n_rows)",
            "repeated_rows": "sum(n_rows - messages)",
            "invalid_times": "sum(IF(phase IS NULL, messages, 0))",
            "superseded": "sum(IF(phase IS NULL, 0, messages - readings))",
            "n_readings": "sum(readings)",
            "first_ts": "min(earliest)",
            "last_ts": "max(latest)",
            "off_grid": f"sum(readings) - {on_grid_count}",
            "absent_hours": f"coalesce({hours_between('min(earliest)', 'max(latest)')} + 1, 0) - {on_grid_count}",
            "incomplete": "sum(incomplete)",
            "dead_columns": f"{len(NUMERIC_COLUMNS)} - bit_count(bit_or(known))",
        },
    )
    return add_columns(
        report_df, {"passed": f"{STATION} IS NOT NULL AND {' + '.join(_DEFECTS)} = 0"}
    )


def missing_counts(observations: DataFrame) -> DataFrame:
    """Count empty and sentinel-coded values for each station and numeric column that has missing values."""
    masks = {
        "empty": _bitmask_sql(f"NOT {is_finite(name)}" for name in NUMERIC_COLUMNS),
        "coded": _bitmask_sql(f"{name} = {MISSING_CODE}" for name in NUMERIC_COLUMNS),
    }
    readings_df = get_latest_messages(
        add_columns(filter_valid_messages(observations), masks), list(masks)
    )
    count_exprs = {
        f"{kind}_{name}": f"count_if(({kind} & {1 << bit}) != 0)"
        for kind in masks
        for bit, name in enumerate(NUMERIC_COLUMNS)
    }
    station_counts_df = aggregate(
        readings_df, [STATION], {"n_readings": "count(*)"} | count_exprs
    )
    unpivot_exprs = {
        name: {
            "n_readings": "n_readings",
            "empty_values": f"empty_{name}",
            "coded_values": f"coded_{name}",
        }
        for name in NUMERIC_COLUMNS
    }
    counts_df = stack(
        station_counts_df, [STATION], "column_name", unpivot_exprs
    ).filter("empty_values + coded_values > 0")
    return add_columns(
        counts_df, {"missing_share": "(empty_values + coded_values) / n_readings"}
    )


def null_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the number of null or non-finite values per group and column as `missing`."""
    counts_df = aggregate(
        df, keys, {name: f"count_if(NOT {is_finite(name)})" for name in columns}
    )
    return stack(
        counts_df, keys, "column_name", {name: {"missing": name} for name in columns}
    )
