"""Tests for readers and writers. The malformed files and unusual station codes are synthetic."""

import csv
import math
import re

import pandas as pd
import pytest

from rainloom.columns import CORE_MEASURES
from rainloom.operators import readings, validation
from rainloom.operators.groups import latest_per_key
from rainloom.operators.labels import with_label
from rainloom.plans.ingest import ingest_files
from rainloom.queries import cleaning
from rainloom.sources import splits, store
from rainloom.sources.csv import write_csv
from rainloom.sources.tables import write_parquet
from tests.helpers import INF, NAN, timestamp_at, make_observation, make_dataframe


def _parse_number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) and value != -9999 else None


def test_upsert_compaction_deletes_only_files_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FOLDERS_PER_COMPACTION", 2)

    def open_table() -> store.UpsertTable:
        return store.UpsertTable(
            spark,
            str(tmp_path),
            "int(id % 2)",
            lambda df: latest_per_key(df, ["id"], "v"),
        )

    open_table().upsert(spark.range(4).selectExpr("id", "0 AS v"), batch=0)
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    table = open_table()
    for batch_id, key, version in [
        (1, 0, 5),
        (1, 0, 99),
        (2, 0, 3),
        (3, 4, 1),
        (4, 2, 1),
    ]:
        table.upsert(
            spark.range(key, key + 1).selectExpr("id", f"{version} AS v"), batch_id
        )
    assert sorted(table.read().collect()) == [(0, 5), (1, 0), (2, 1), (3, 0), (4, 1)]
    assert table.read([7]).isEmpty()
    files = set(tmp_path.rglob("*.parquet"))
    assert files >= previous_run_files
    assert [path.parent.name for path in files - previous_run_files] == [
        "partition=0"
    ] * 2


def test_prepared_splits_round_trip(spark, tmp_path):
    codes = [
        " padded ",
        "",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "car\r\nriage",
        "#1",
        "null",
        "007",
        "Môgi☂",
        '""',
    ]
    edge_case_floats = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -2e23,
        1 / 3,
        0.0,
        1e-5,
        -9999.0,
        7.0,
    ]
    values = dict(zip(CORE_MEASURES, edge_case_floats))
    hourly_rows = [
        {
            "station_code": code,
            "ts": timestamp_at(2 + i / 7),
            "split": "train" if i % 2 else "test",
            "rain": i % 2,
        }
        | values
        for i, code in enumerate(codes)
    ]
    labels_df = make_dataframe(spark, "rain_labels", hourly_rows[1:])
    splits.write_splits(
        make_dataframe(spark, "prepared_hours", hourly_rows), labels_df, str(tmp_path)
    )
    loaded_rows = (
        with_label(*splits.read_prepared(spark, str(tmp_path)), how="left")
        .sort("ts")
        .collect()
    )
    assert [row.asDict() for row in loaded_rows] == [
        hourly_rows[0] | {"rain": None},
        *hourly_rows[1:],
    ]
    assert (
        next((tmp_path / "test_labels").glob("*.csv"))
        .read_text()
        .startswith("ts,station_code,rain\n")
    )


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for write in (write_csv, write_parquet):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_missing_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train features"):
        splits.read_splits(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="delivered CSV files"):
        ingest_files(spark, str(tmp_path / "nowhere"), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="observations"):
        cleaning.preprocess_stations(spark, str(tmp_path))


def test_readings_deduplicate_to_latest_message_and_count_dropped_messages(spark):
    invalid_times = ["2:00", "02:00 ", "02:00\n", "02:60", "02:00:60", "٠٢:٠٠", None]
    messages = [
        make_observation(1, "A", 2),
        make_observation(2, "A", 2, pressure=-9999.0, humidity=NAN, dew_point=-INF),
    ]
    messages += [
        messages[0],
        make_observation(3, None, 2),
        make_observation(4, "A", 2, obs_date="2024-02-30"),
    ]
    messages += [
        make_observation(5 + i, "A", 2, obs_time=text)
        for i, text in enumerate(invalid_times)
    ]
    observations_df = make_dataframe(spark, "observations", messages)
    readings_df = readings.to_readings(
        observations_df, ["pressure", "humidity", "dew_point", "wind_gust"]
    )
    assert readings_df.collect() == [("A", timestamp_at(2), None, None, None, 1.0)]
    assert readings.count_dropped_messages(
        readings.message_counts(observations_df)
    ).first() == (12, 1, 8, 2)


def test_schema_validation_reports_all_invalid_columns(spark):
    observations_df = make_dataframe(
        spark, "observations", [make_observation(1, "A", 0)]
    )
    invalid_df = observations_df.drop("height").withColumn(
        "pressure", observations_df.pressure.cast("string")
    )
    with pytest.raises(
        ValueError, match="pressure is string, not double; height is absent"
    ):
        validation.station_defects(invalid_df)


def test_ingest_uses_per_file_headers_for_duplicate_filenames(spark, tmp_path):
    for day, columns, values in (
        (1, "latitude,longitude", "-3,-60"),
        (2, "longitude,latitude", "-60,-3"),
    ):
        (partition_dir := tmp_path / "inbox" / f"day={day}").mkdir(parents=True)
        (partition_dir / "north.csv").write_text(
            f"Data,Hora,station_code,{columns}\n2024-01-0{day},00:00,A,{values}\n"
        )
    rows = ingest_files(spark, str(tmp_path / "inbox"), str(tmp_path / "out")).collect()
    assert [(row.latitude, row.longitude) for row in rows] == [(-3, -60)] * 2
