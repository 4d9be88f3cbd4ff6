"""Tests that streaming jobs produce the same tables regardless of arrival order or a failure at any write."""

import pytest
from pyspark.errors import StreamingQueryException

from rainloom.columns import CORE_MEASURES
from rainloom.queries import streams
from rainloom.queries.common_sql import LABELLED
from rainloom.sources import store
from rainloom.sources.files import Location
from rainloom.sources.tables import SCHEMAS
from rainloom.streaming.forecasts import Forecaster, ModelMonitor
from rainloom.streaming.hours import LabelJoin, RainSpells
from rainloom.streaming.readings import LatestFeatures, ReadingIngest, StationDays
from rainloom.streaming.runner import run_available_now, read_landing_stream
from tests.helpers import assert_close, timestamp_at, make_observation, make_dataframe
from tests.learning_data import logistic_scores

# Hours from the tests' base timestamp to the start of the next calendar year.
NEW_YEAR_OFFSET_HOURS = 7128


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the landing tables and runs a new job instance to completion.

    If `fail_before` names a table, the job first fails just before committing to it and is then restarted.
    """

    def append_and_run(job_cls, fail_before: str | None = None, **rows_by_table):
        for table, rows in rows_by_table.items():
            make_dataframe(spark, table, rows).coalesce(1).write.parquet(
                str(tmp_path / table), mode="append"
            )

        def run_job():
            job = job_cls(spark, str(tmp_path / "job"))
            run_available_now(
                job.writer(
                    *(
                        read_landing_stream(spark, str(tmp_path / t), SCHEMAS[t], 1)
                        for t in rows_by_table
                    )
                )
            )
            return job

        if fail_before:
            original_publish = Location.publish_text

            def publish_or_fail(location, text):
                assert f"/job/{fail_before}/" not in location.uri, "stopped by the test"
                original_publish(location, text)

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped by the test"
            ):
                patch.setattr(Location, "publish_text", publish_or_fail)
                run_job()
        return run_job()

    return append_and_run


def _make_hourly_row(
    offset_hours: float, precipitation: float = 1.0, **overrides
) -> dict:
    values = dict.fromkeys(CORE_MEASURES, 0.0) | {"precipitation": precipitation}
    return (
        {"station_code": "A", "ts": timestamp_at(offset_hours), "split": "train"}
        | values
        | overrides
    )


def test_ingest_keeps_latest_correction_regardless_of_arrival_order(deliver):
    deliver(
        ReadingIngest,
        observations=[
            make_observation(9, "A", 0, pressure=None),
            make_observation(2, "A", 5000),
        ],
    )
    late_rows = [
        make_observation(1, "A", 0),
        make_observation(3, "A", 5000, pressure=7.0),
    ]
    late_rows += [
        make_observation(4, None, 0),
        make_observation(5, "A", 0, obs_time=""),
    ]
    job = deliver(ReadingIngest, fail_before="readings", observations=late_rows)
    assert job.read().sort("ts").select("obs_id", "pressure").collect() == [
        (9, None),
        (3, 7.0),
    ]
    assert dict(job.quarantine.read().select("obs_id", "reason").collect()) == {
        4: "no_station",
        5: "invalid_time",
    }


def test_correction_retracts_previous_value_from_daily_aggregates(deliver):
    deliver(
        StationDays,
        observations=[
            make_observation(1, "A", 2),
            make_observation(2, "A", 23),
            make_observation(3, "A", 5000),
        ],
    )
    late_rows = [
        make_observation(2, "A", 23),
        make_observation(4, "A", 2, precipitation=-9999.0),
    ]
    daily_df = deliver(
        StationDays, fail_before="summaries", observations=late_rows
    ).read()
    assert [row[1:] for row in sorted(daily_df.collect())] == [
        (timestamp_at(0).date(), 2, 1, 1, timestamp_at(2), timestamp_at(23)),
        (timestamp_at(5000).date(), 1, 0, 1, timestamp_at(5000), timestamp_at(5000)),
    ]


def test_late_readings_update_latest_features(deliver):
    deliver(
        LatestFeatures,
        observations=[
            make_observation(h, "A", h, pressure=float(h)) for h in range(20) if h != 18
        ],
    )
    late_rows = [
        make_observation(30, "A", 18, pressure=6.0),
        make_observation(31, "A", 1, pressure=1e6),
        make_observation(32, "B", 0),
    ]
    job = deliver(LatestFeatures, fail_before="state", observations=late_rows)
    features_df = (
        job.read()
        .sort("station_code")
        .select("ts", "pressure", "pressure_diff", "pressure_roll_12_mean")
    )
    assert features_df.collect() == [
        (timestamp_at(19), 19.0, 13.0, 11.5),
        (timestamp_at(0), 1.0, None, None),
    ]
    assert job.state.read().count() == 14


def test_late_row_merges_rain_spells_across_year_boundary(deliver):
    deliver(
        RainSpells, prepared_hours=[_make_hourly_row(NEW_YEAR_OFFSET_HOURS + 3, 0.0)]
    )
    deliver(
        RainSpells,
        prepared_hours=[
            _make_hourly_row(NEW_YEAR_OFFSET_HOURS + h)
            for h in (-3000, -9, -3, -2, 0, 1, 2, 4, 3000)
        ],
    )
    job = deliver(
        RainSpells,
        fail_before="spells",
        prepared_hours=[_make_hourly_row(NEW_YEAR_OFFSET_HOURS - 1, 4.0, split="test")],
    )
    expected = [
        (-3000, -3000, 1, 1),
        (-9, -9, 1, 1),
        (-3, 2, 9, 4),
        (4, 4, 1, 1),
        (3000, 3000, 1, 1),
    ]
    assert [row[1:] for row in sorted(job.read().collect())] == [
        (
            timestamp_at(NEW_YEAR_OFFSET_HOURS + start),
            timestamp_at(NEW_YEAR_OFFSET_HOURS + end),
            end - start + 1,
            total,
            peak,
        )
        for start, end, total, peak in expected
    ]


def test_label_join_handles_either_side_arriving_first(deliver):
    deliver(
        LabelJoin,
        prepared_hours=[_make_hourly_row(1), _make_hourly_row(9)],
        rain_labels=[_make_hourly_row(NEW_YEAR_OFFSET_HOURS, rain=1)],
    )
    labels = [_make_hourly_row(2, rain=0), _make_hourly_row(10, rain=1, split="test")]
    job = deliver(
        LabelJoin,
        fail_before="waiting",
        prepared_hours=[_make_hourly_row(NEW_YEAR_OFFSET_HOURS - 1)],
        rain_labels=labels,
    )
    assert sorted(job.read().select("ts", "rain_next").collect()) == [
        (timestamp_at(1), 0),
        (timestamp_at(NEW_YEAR_OFFSET_HOURS - 1), 1),
    ]
    assert job.waiting.read().count() == 2


def test_model_monitor_deduplicates_predictions(deliver):
    def make_prediction(prediction_id, actual):
        model_key = {"run_id": 1, "feature_set": "custom", "model_name": "knn"}
        return model_key | {
            "prediction_id": prediction_id,
            "ts": timestamp_at(23),
            "actual": actual,
            "predicted": 1,
        }

    deliver(ModelMonitor, predictions=[make_prediction(1, 1), make_prediction(2, None)])
    monitor = deliver(
        ModelMonitor,
        fail_before="summaries",
        predictions=[
            make_prediction(1, 1),
            make_prediction(3, 0),
            make_prediction(4, 0),
        ],
    )
    assert [row[3:] for row in monitor.read().collect()] == [
        (timestamp_at(0).date(), 1, 2, 0, 0, 1 / 3, 0.5)
    ]


def test_restarted_forecaster_loads_saved_model_and_scores_only_new_rows(
    spark, tmp_path, deliver
):
    training_rows = [_make_hourly_row(h, h % 2, rain=1 - h % 2) for h in range(30)]
    hourly_df, labels_df = (
        make_dataframe(spark, table, training_rows)
        for table in ("prepared_hours", "rain_labels")
    )
    (tmp_path / "job").mkdir()
    (tmp_path / "job" / ".draft").write_text('{"intercept": 0.')
    Forecaster(spark, str(tmp_path / "job")).train(hourly_df, labels_df)
    deliver(Forecaster, prepared_hours=[_make_hourly_row(100, 1.0)])
    Forecaster(spark, str(tmp_path / "job")).train(
        hourly_df, labels_df.withColumn("rain", 1 - labels_df.rain)
    )
    forecasts_df = deliver(Forecaster, prepared_hours=[_make_hourly_row(1, 0.0)]).read()
    assert sorted(forecasts_df.select("forecast_ts", "predicted").collect()) == [
        (timestamp_at(2), 0),
        (timestamp_at(101), 1),
    ]


def test_forecast_scores_match_reference_logistic_regression(spark, tables, duck):
    train = duck.sql(f"WITH {LABELLED} FROM labelled WHERE split = 'train'").df()
    test = duck.sql(
        "FROM prepared_hours WHERE split = 'test' ORDER BY station_code, ts"
    ).df()
    forecasts = sorted(streams.stream_score_hours(spark, tables).collect())
    expected = logistic_scores(
        train[list(CORE_MEASURES)], train.rain_next, test[list(CORE_MEASURES)]
    )
    assert_close([row.score for row in forecasts], expected, 2e-5)


def test_stored_readings_are_sorted_only_within_bounded_partitions(
    deliver, monkeypatch
):
    monkeypatch.setattr(store, "ROWS_PER_TASK", 20, raising=False)
    deliver(
        ReadingIngest,
        observations=[make_observation(hour, "A", hour) for hour in range(300)],
    )
    readings_df = deliver(
        ReadingIngest,
        observations=[make_observation(300 + hour, "A", hour) for hour in range(300)],
    ).read()
    result = readings_df.selectExpr("obs_id", "spark_partition_id() AS task").toPandas()
    assert (
        sorted(result.obs_id) == list(range(300, 600))
        and result.task.value_counts().max() <= 30
    )
    plan = readings_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.partition("Exchange")[2]
