"""Queries that replay a table through a streaming job and return its output once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from rainloom.columns import SPLIT, TEST
from rainloom.session import tuned
from rainloom.sources.splits import read_prepared
from rainloom.streaming.forecasts import Forecaster, ModelMonitor
from rainloom.streaming.hours import LabelJoin, RainSpells
from rainloom.streaming.readings import LatestFeatures, ReadingIngest, StationDays
from rainloom.streaming.runner import run_available_now, replay_table
from rainloom.workspace import new_scratch_path


def _run_streaming_job(
    spark: SparkSession, folder: str, job_class: type, *tables: str
) -> DataFrame:
    job = job_class(spark, new_scratch_path(spark, "stream"))
    run_available_now(
        job.writer(*(replay_table(spark, folder, table) for table in tables))
    )
    return job.read()


@tuned
def stream_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and clean readings, removing duplicates and applying late-arriving corrections."""
    return _run_streaming_job(spark, folder, ReadingIngest, "observations")


@tuned
def stream_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, incomplete and rainy readings per station and day."""
    return _run_streaming_job(spark, folder, StationDays, "observations")


@tuned
def stream_latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's latest values, first differences and rolling statistics for forecasting."""
    return _run_streaming_job(spark, folder, LatestFeatures, "observations")


@tuned
def stream_rain_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise each station's consecutive rainy hours into rain spells."""
    return _run_streaming_job(spark, folder, RainSpells, "prepared_hours")


@tuned
def stream_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Build labelled training rows with a stream-stream join of hourly records and rain labels."""
    return _run_streaming_job(spark, folder, LabelJoin, "prepared_hours", "rain_labels")


@tuned
def stream_model_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each logged model's daily confusion matrix and accuracy."""
    return _run_streaming_job(spark, folder, ModelMonitor, "predictions")


@tuned
def stream_score_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, then use it to forecast next-hour rain for each streamed test row."""
    forecaster = Forecaster(spark, new_scratch_path(spark, "stream"))
    forecaster.train(*read_prepared(spark, folder))
    run_available_now(
        forecaster.writer(
            replay_table(spark, folder, "prepared_hours").filter(f"{SPLIT} = '{TEST}'")
        )
    )
    return forecaster.read()
