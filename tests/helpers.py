"""Helpers for building small test inputs and comparing results."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rainloom.columns import NUMERIC_COLUMNS
from rainloom.sources.tables import SCHEMAS, create_local_dataframe

NAN, INF = float("nan"), float("inf")

# Daylight saving time starts on this day in the test session's time zone, so 02:00 is skipped.
START = datetime(2024, 3, 10)


def timestamp_at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_dataframe(spark, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts keyed by column name. Omitted columns are null."""
    schema = SCHEMAS.get(schema, schema)
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [[row.get(name) for name in columns] for row in rows], schema
    )


def make_observation(obs_id: int, station: str | None, hours: float, **fields) -> dict:
    """Build an observation whose numeric columns default to 1."""
    time_fields = {
        "obs_date": f"{timestamp_at(hours):%Y-%m-%d}",
        "obs_time": f"{timestamp_at(hours):%H:%M:%S}",
    }
    return (
        {"obs_id": obs_id, "station_code": station}
        | time_fields
        | dict.fromkeys(NUMERIC_COLUMNS, 1.0)
        | fields
    )


def make_series(
    spark, values: list, hours: list | None = None, column: str = "x"
) -> DataFrame:
    """Build a time series for one station, at consecutive hours unless `hours` specifies the offsets."""
    rows = [
        ("A", timestamp_at(hour), value)
        for hour, value in zip(hours or range(len(values)), values)
    ]
    return create_local_dataframe(
        spark, rows, f"station_code string, ts timestamp_ntz, {column} double"
    )


def collect_column(df: DataFrame, name: str, order_by: str = "ts") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def assert_close(actual, expected, tolerance: float = 1e-9, name: str = "") -> None:
    """Assert that values are equal within `tolerance`, treating None and NaN as equal."""
    actual = np.array(actual, float)
    expected = np.array(expected, float)
    np.testing.assert_allclose(
        actual, expected, rtol=tolerance, atol=tolerance, err_msg=name, strict=True
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Non-float, non-list columns must form a unique key."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other places"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        assert_close(actual.drop_null(), expected.drop_null(), name=name)
    else:
        np.testing.assert_array_equal(
            np.array(actual.drop_null()), np.array(expected.drop_null()), name
        )
