"""Train/test data partitioned for iterative training, and helpers for extracting scores from MLlib models."""

import math

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame

from rainloom.columns import TRAIN
from rainloom.functions.sql import double, select
from rainloom.matrix import FEATURES, LABEL, ROW_ID, FeatureMatrix
from rainloom.workspace import materialize

# Training takes hundreds of passes, so partitions must be large enough to amortise task overhead. The minimum size
# applies only until the partition count reaches _SMALL_DATASET_PARTITIONS; after that, partitions grow.
_MIN_VALUES_PER_PARTITION = 500_000
_MAX_VALUES_PER_PARTITION = 16_000_000
_SMALL_DATASET_PARTITIONS = 8

# Each pass waits for its last task, so large datasets use a partition count that divides evenly across 6, 8, 12 or 24 cores.
_PARTITION_MULTIPLE = 24
_LARGE_DATASET_VALUES = 24_000_000


class TrainTestData:
    """Train and test splits of a finite feature matrix. The training split must contain both classes.

    `arrays` holds the ID, label and feature array of each training row. `train` and `test` use MLlib vectors instead.
    """

    def __init__(self, matrix: FeatureMatrix):
        self.matrix = matrix
        self.class_sizes = matrix.class_sizes()[TRAIN]
        if not all(self.class_sizes):
            raise ValueError(
                f"Training needs rows of both classes; there are {self.class_sizes}"
            )
        if not matrix.names:
            raise ValueError("Training needs at least one feature")
        self.n_train = sum(self.class_sizes)
        self.width = len(matrix.names)
        self.partitions = _choose_num_partitions(self.n_train * self.width)
        # Partitioning and row order depend only on the data, so seeded learners are reproducible across clusters.
        train_df = matrix.train.select(ROW_ID, LABEL, FEATURES)
        self.arrays = materialize(
            train_df.repartition(self.partitions, ROW_ID).sortWithinPartitions(ROW_ID)
        )
        mllib_cols = ROW_ID, LABEL, array_to_vector(FEATURES).alias(FEATURES)
        self.train = self.arrays.select(*mllib_cols)
        self.test = matrix.test.select(*mllib_cols)


def _choose_num_partitions(n_values: int) -> int:
    if n_values < _LARGE_DATASET_VALUES:
        return min(
            _SMALL_DATASET_PARTITIONS, math.ceil(n_values / _MIN_VALUES_PER_PARTITION)
        )
    return _PARTITION_MULTIPLE * math.ceil(
        n_values / (_PARTITION_MULTIPLE * _MAX_VALUES_PER_PARTITION)
    )


def positive_score(scored_df: DataFrame) -> Column:
    """Return the class 1 probability from an MLlib model's output, falling back to the raw prediction."""
    return vector_to_array(
        "probability" if "probability" in scored_df.columns else "rawPrediction"
    )[1]


def score_rows(model: Transformer, df: DataFrame) -> DataFrame:
    scored_df = model.transform(df)
    return scored_df.select(ROW_ID, LABEL, positive_score(scored_df).alias("score"))


def with_prediction(scored_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a binary `predicted` column before `score`, set to 1 where the score exceeds `threshold`."""
    other_cols = [column for column in scored_df.columns if column != "score"]
    return select(
        scored_df,
        other_cols,
        {"predicted": f"int(score > {double(threshold)})", "score": "score"},
    )
