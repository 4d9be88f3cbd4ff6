"""Streaming jobs for model inference and for monitoring logged predictions."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rainloom.columns import CORE_MEASURES, RAIN_NEXT, SPLIT, STATION, TIME, TRAIN
from rainloom.functions.sql import array, select
from rainloom.functions.times import ONE_HOUR, month_number
from rainloom.learning.examples import with_prediction
from rainloom.learning.linear import LinearModel, fit_logistic
from rainloom.matrix import FEATURES
from rainloom.operators import metrics
from rainloom.operators.labels import with_next_label
from rainloom.sources.files import Location, require_path
from rainloom.streaming.views import IncrementalView
from rainloom.workspace import materialize

_FORECAST_SCHEMA = f"{STATION} string, {TIME} timestamp_ntz, forecast_ts timestamp_ntz, predicted int, score double"


class Forecaster:
    """Trains and saves a logistic regression on the core measures once, then scores each incoming hourly record."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._model = Location(spark, f"{folder}/model.json")

    def train(self, hourly_df: DataFrame, labels_df: DataFrame) -> None:
        """Fit and save the model unless it already exists, so that a restart does not change the forecasts.

        The model file is written atomically, so a run that fails while saving can simply be retried.
        """
        if self._model.exists():
            return
        train_df = with_next_label(hourly_df.filter(f"{SPLIT} = '{TRAIN}'"), labels_df)
        train_df = materialize(
            select(train_df, [RAIN_NEXT], {FEATURES: array(CORE_MEASURES)})
        )
        if train_df.select(RAIN_NEXT).distinct().count() < 2:
            raise ValueError("Training needs hours of both classes")
        self._model.publish_text(
            json.dumps(asdict(fit_logistic(train_df, len(CORE_MEASURES))))
        )

    def writer(self, hourly_df: DataFrame) -> DataStreamWriter:
        """Build the forecast writer. Scoring is stateless, and Spark's file sink appends each batch exactly once."""
        require_path(self._spark, self._model.uri, "the trained model")
        score_expr = LinearModel(**json.loads(self._model.read_text())).probability(
            array(CORE_MEASURES)
        )
        forecasts_df = select(
            hourly_df,
            [STATION, TIME],
            {"forecast_ts": f"{TIME} + {ONE_HOUR}", "score": score_expr},
        )
        return (
            with_prediction(forecasts_df)
            .writeStream.format("parquet")
            .options(
                path=f"{self._folder}/forecasts",
                checkpointLocation=f"{self._folder}/checkpoint",
            )
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(_FORECAST_SCHEMA).parquet(
            f"{self._folder}/forecasts"
        )


class ModelMonitor(IncrementalView):
    """Daily confusion counts and accuracy per model. Duplicates are counted once, however late they arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, [*metrics.MODEL_KEY, "score_day"], month_number("score_day")
        )

    def project(self, df: DataFrame) -> DataFrame:
        columns = ["prediction_id", *metrics.MODEL_KEY, "actual", "predicted"]
        return select(
            df.filter("actual IS NOT NULL"), columns, {"score_day": f"date({TIME})"}
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def summarize(self, df: DataFrame) -> DataFrame:
        return metrics.confusion_metrics(df, self.keys).drop("mcc")
